SELECT CAST(rank AS INTEGER) AS rank, product_number, total_sales
FROM (SELECT row_number() OVER (ORDER BY total_sales DESC, product_number ASC) AS rank,
             product_number, total_sales
      FROM (SELECT s.product_number, g.total_sales
            FROM (SELECT upper(rtrim(p.product_number)) AS grp,
                         CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS total_sales
                  FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key
                  GROUP BY 1) g
            LEFT JOIN (SELECT upper(rtrim(product_number)) AS grp, min(product_number) AS product_number
                       FROM dim_products GROUP BY 1) s
                   ON g.grp IS NOT DISTINCT FROM s.grp) t) r
WHERE rank <= 10
