SELECT category, total_sales, order_lines,
       CASE WHEN sum(total_sales) OVER () <> 0
            THEN CAST(total_sales AS DOUBLE) / CAST(sum(total_sales) OVER () AS DOUBLE) END AS share_of_sales
FROM (SELECT s.category, g.total_sales, g.order_lines
      FROM (SELECT upper(rtrim(p.category)) AS grp,
                   CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
                   count(*) AS order_lines
            FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
            GROUP BY 1) g
      LEFT JOIN (SELECT upper(rtrim(category)) AS grp, min(category) AS category
                 FROM dim_products GROUP BY 1) s
             ON g.grp IS NOT DISTINCT FROM s.grp) named
