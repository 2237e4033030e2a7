SELECT min(cst_key) AS cst_key, count(*) AS duplicate_count
FROM silver_customers WHERE cst_key IS NOT NULL
GROUP BY upper(rtrim(cst_key)) HAVING count(*) > 1
