, costed AS (
  SELECT upper(rtrim(s.sls_prd_key)) AS product, year(s.sls_order_dt) AS order_year, s.sls_sales, s.sls_quantity,
         (SELECT p.prd_cost FROM silver_products p
          WHERE upper(rtrim(p.prd_key)) = upper(rtrim(s.sls_prd_key))
            AND (p.prd_start_dt IS NULL OR p.prd_start_dt <= s.sls_order_dt)
          ORDER BY p.prd_start_dt DESC NULLS LAST, p.prd_id DESC NULLS LAST, p.prd_cost DESC NULLS LAST LIMIT 1) AS cost
  FROM silver_sales s WHERE s.sls_prd_key IS NOT NULL AND s.sls_order_dt IS NOT NULL
), summed AS (
  SELECT product AS product_number, CAST(order_year AS INTEGER) AS order_year,
         CAST(sum(sls_sales) FILTER (ok) AS BIGINT) AS total_sales,
         CAST(sum(CAST(sls_quantity AS BIGINT) * cost) FILTER (ok) AS BIGINT) AS total_cost,
         count(*) FILTER (NOT ok) AS uncosted_lines
  FROM (SELECT *, sls_sales IS NOT NULL AND sls_quantity IS NOT NULL AND cost IS NOT NULL AS ok FROM costed)
  GROUP BY 1, 2
)
SELECT product_number, order_year, total_sales, total_cost, total_sales - total_cost AS margin,
       CAST(total_sales - total_cost AS DOUBLE) / nullif(total_sales, 0) AS margin_share, uncosted_lines
FROM summed
