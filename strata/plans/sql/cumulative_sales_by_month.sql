SELECT order_month, monthly_sales,
       CAST(sum(monthly_sales) OVER (ORDER BY order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS running_sales
FROM (SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
             CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS monthly_sales
      FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1) m
