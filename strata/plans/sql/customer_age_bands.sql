SELECT CASE WHEN age IS NOT NULL
            THEN CAST(CAST(floor(age / 10) * 10 AS INTEGER) AS VARCHAR) || '-'
                 || CAST(CAST(floor(age / 10) * 10 + 9 AS INTEGER) AS VARCHAR) END AS age_band,
       count(DISTINCT customer_id) AS customers,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       count(*) AS order_lines
FROM (SELECT c.customer_id, f.sales_amount,
             2025 - year(c.birthdate)
               - CASE WHEN month(c.birthdate) > 1 OR (month(c.birthdate) = 1 AND day(c.birthdate) > 1)
                      THEN 1 ELSE 0 END AS age
      FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key) aged
GROUP BY 1
