SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month,
       count(*) AS lines,
       avg(sls_ship_dt - sls_order_dt) AS avg_days,
       CAST(min(sls_ship_dt - sls_order_dt) AS INTEGER) AS min_days,
       CAST(max(sls_ship_dt - sls_order_dt) AS INTEGER) AS max_days
FROM silver_sales WHERE sls_order_dt IS NOT NULL AND sls_ship_dt IS NOT NULL GROUP BY 1
