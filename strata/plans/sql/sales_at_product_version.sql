SELECT s.sls_ord_num AS order_number, s.sls_prd_key, s.sls_order_dt AS order_date,
       s.sls_sales AS sales_amount, p.prd_id, p.cat_id, p.prd_cost, p.prd_line
FROM silver_sales s
LEFT JOIN silver_products p
  ON upper(rtrim(p.prd_key)) = upper(rtrim(s.sls_prd_key))
 AND p.prd_start_dt <= s.sls_order_dt
 AND (p.prd_end_dt IS NULL OR p.prd_end_dt >= s.sls_order_dt)
