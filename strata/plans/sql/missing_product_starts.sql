SELECT prd_id, prd_key, prd_cost, prd_line, prd_start_dt, prd_end_dt
FROM silver_products WHERE prd_start_dt IS NULL
