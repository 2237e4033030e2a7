SELECT sls_ord_num, sls_sales, sls_quantity, sls_price,
       CAST(sls_quantity * abs(sls_price) AS INTEGER) AS expected_sales
FROM silver_sales
WHERE sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> sls_quantity * abs(sls_price)
