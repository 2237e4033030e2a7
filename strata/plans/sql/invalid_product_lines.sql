SELECT prd_id, prd_key, prd_cost, prd_line, prd_start_dt, prd_end_dt
FROM silver_products
WHERE prd_line IS NULL
   OR upper(rtrim(prd_line)) NOT IN ('MOUNTAIN', 'ROAD', 'OTHER SALES', 'TOURING', 'N/A')
