SELECT s.product_number, g.orders, g.customers, g.total_sales, g.total_quantity, g.avg_price,
       g.first_sale_date, g.last_sale_date
FROM (SELECT upper(rtrim(p.product_number)) AS grp,
             count(DISTINCT f.order_number) AS orders,
             count(DISTINCT f.customer_key) AS customers,
             CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
             CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
             avg(f.price) AS avg_price,
             min(f.order_date) AS first_sale_date, max(f.order_date) AS last_sale_date
      FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key
      GROUP BY 1) g
LEFT JOIN (SELECT upper(rtrim(product_number)) AS grp, min(product_number) AS product_number
           FROM dim_products GROUP BY 1) s
       ON g.grp IS NOT DISTINCT FROM s.grp
