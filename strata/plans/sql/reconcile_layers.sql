, paired AS (
  SELECT CAST(date_trunc('month', CASE WHEN sls_order_dt BETWEEN 10000000 AND 99999999
                                       THEN strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') END) AS DATE) AS m,
         sls_sales AS raw,
         CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> sls_quantity * abs(sls_price)
              THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS repaired
  FROM crm_sales_details
), before AS (
  SELECT m, count(*) AS raw_lines, CAST(coalesce(sum(raw), 0) AS BIGINT) AS raw_sales,
         count(*) FILTER (raw IS DISTINCT FROM repaired) AS repaired_lines,
         CAST(coalesce(sum(repaired), 0) AS BIGINT) AS silver_sales
  FROM paired GROUP BY m
), after AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS m, count(*) AS gold_rows,
         CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS gold_sales
  FROM fact_sales GROUP BY 1
)
SELECT b.m AS order_month, raw_lines, raw_sales, repaired_lines, silver_sales, gold_rows, gold_sales,
       gold_rows - raw_lines AS extra_rows, gold_sales - silver_sales AS extra_sales
FROM before b JOIN after a ON a.m IS NOT DISTINCT FROM b.m
