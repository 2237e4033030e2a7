SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_sales, sls_quantity, sls_price, 'quantity' AS issue
FROM silver_sales WHERE sls_quantity IS NULL OR sls_quantity <= 0
UNION ALL
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_sales, sls_quantity, sls_price, 'price'
FROM silver_sales WHERE sls_price IS NULL OR sls_price <= 0
