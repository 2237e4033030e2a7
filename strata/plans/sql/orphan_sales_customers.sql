SELECT s.sls_ord_num, s.sls_prd_key, s.sls_cust_id, s.sls_order_dt, s.sls_ship_dt,
       s.sls_due_dt, s.sls_sales, s.sls_quantity, s.sls_price
FROM silver_sales s
WHERE NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.cst_id = s.sls_cust_id)
