SELECT min(sls_ord_num) AS sls_ord_num, min(sls_prd_key) AS sls_prd_key, sls_cust_id,
       count(*) AS duplicate_count
FROM silver_sales
GROUP BY upper(rtrim(sls_ord_num)), upper(rtrim(sls_prd_key)), sls_cust_id
HAVING count(*) > 1
