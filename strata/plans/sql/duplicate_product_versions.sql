SELECT min(prd_key) AS prd_key, prd_start_dt, count(*) AS duplicate_count
FROM silver_products GROUP BY upper(rtrim(prd_key)), prd_start_dt HAVING count(*) > 1
