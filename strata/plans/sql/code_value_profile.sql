SELECT 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name,
       min(cst_marital_status) AS value, count(*) AS row_count
FROM silver_customers GROUP BY upper(rtrim(cst_marital_status))
UNION ALL
SELECT 'crm_cust_info', 'cst_gndr', min(cst_gndr), count(*)
FROM silver_customers GROUP BY upper(rtrim(cst_gndr))
UNION ALL
SELECT 'crm_prd_info', 'prd_line', min(prd_line), count(*)
FROM silver_products GROUP BY upper(rtrim(prd_line))
UNION ALL
SELECT 'erp_cust_az12', 'gen', min(gen), count(*)
FROM silver_demographics GROUP BY upper(rtrim(gen))
UNION ALL
SELECT 'erp_loc_a101', 'cntry', min(cntry), count(*)
FROM silver_locations GROUP BY upper(rtrim(cntry))
