SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt,
       sls_sales, sls_quantity, sls_price
FROM silver_sales
WHERE sls_order_dt < DATE '1900-01-01' OR sls_order_dt > DATE '2025-01-01'
   OR sls_ship_dt < DATE '1900-01-01' OR sls_ship_dt > DATE '2025-01-01'
   OR sls_due_dt < DATE '1900-01-01' OR sls_due_dt > DATE '2025-01-01'
