SELECT s.country, g.total_sales, g.customers, g.order_lines
FROM (SELECT upper(rtrim(c.country)) AS grp,
             CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
             count(DISTINCT f.customer_key) AS customers,
             count(*) AS order_lines
      FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
      GROUP BY 1) g
LEFT JOIN (SELECT upper(rtrim(country)) AS grp, min(country) AS country
           FROM dim_customers GROUP BY 1) s
       ON g.grp IS NOT DISTINCT FROM s.grp
