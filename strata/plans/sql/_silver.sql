-- The six silver tables, derived from the raw tables of the same names.
silver_customers AS (
  SELECT cst_id, cst_key,
         trim(cst_firstname) AS cst_firstname,
         trim(cst_lastname) AS cst_lastname,
         CASE upper(trim(cst_marital_status)) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single'
              ELSE 'n/a' END AS cst_marital_status,
         CASE upper(trim(cst_gndr)) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female'
              ELSE 'n/a' END AS cst_gndr,
         cst_create_date,
         TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
  FROM (
    SELECT r.*, row_number() OVER (
             PARTITION BY r.cst_id
             ORDER BY r.cst_create_date DESC NULLS LAST, r.cst_key ASC NULLS FIRST,
                      r.cst_firstname ASC NULLS FIRST, r.cst_lastname ASC NULLS FIRST,
                      r.cst_marital_status ASC NULLS FIRST, r.cst_gndr ASC NULLS FIRST,
                      r.cst_create_date ASC NULLS FIRST) AS newest
    FROM crm_cust_info r
    WHERE r.cst_id IS NOT NULL
  ) ranked
  WHERE newest = 1
),
silver_products AS (
  SELECT p.prd_id,
         replace(substring(p.prd_key, 1, 5), '-', '_') AS cat_id,
         substring(p.prd_key, 7) AS prd_key,
         p.prd_nm,
         coalesce(p.prd_cost, 0) AS prd_cost,
         CASE upper(trim(p.prd_line)) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
              WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
         CAST(p.prd_start_dt AS DATE) AS prd_start_dt,
         CAST(lead(p.prd_start_dt) OVER (
                PARTITION BY upper(rtrim(p.prd_key))
                ORDER BY p.prd_start_dt ASC NULLS FIRST, p.prd_id ASC NULLS FIRST,
                         p.prd_key ASC NULLS FIRST, p.prd_nm ASC NULLS FIRST,
                         p.prd_cost ASC NULLS FIRST, p.prd_line ASC NULLS FIRST) AS DATE) - 1
           AS prd_end_dt,
         TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
  FROM crm_prd_info p
),
silver_sales AS (
  SELECT s.sls_ord_num, s.sls_prd_key, s.sls_cust_id,
         CASE WHEN s.sls_order_dt BETWEEN 10000000 AND 99999999
              THEN CAST(strptime(CAST(s.sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt,
         CASE WHEN s.sls_ship_dt BETWEEN 10000000 AND 99999999
              THEN CAST(strptime(CAST(s.sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_ship_dt,
         CASE WHEN s.sls_due_dt BETWEEN 10000000 AND 99999999
              THEN CAST(strptime(CAST(s.sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_due_dt,
         CAST(CASE WHEN s.sls_sales IS NULL OR s.sls_sales <= 0
                        OR s.sls_sales <> s.sls_quantity * abs(s.sls_price)
                   THEN s.sls_quantity * abs(s.sls_price) ELSE s.sls_sales END AS INTEGER) AS sls_sales,
         s.sls_quantity,
         CAST(CASE WHEN s.sls_price IS NULL OR s.sls_price <= 0
                   THEN s.sls_sales // nullif(s.sls_quantity, 0) ELSE s.sls_price END AS INTEGER)
           AS sls_price,
         TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
  FROM crm_sales_details s
),
silver_demographics AS (
  SELECT CASE WHEN upper(substring(d.cid, 1, 3)) = 'NAS' THEN substring(d.cid, 4) ELSE d.cid END AS cid,
         CASE WHEN d.bdate > DATE '2025-01-01' THEN NULL ELSE d.bdate END AS bdate,
         CASE WHEN d.gen IS NULL OR rtrim(d.gen) = '' THEN 'n/a'
              WHEN upper(rtrim(d.gen)) = 'M' THEN 'Male'
              WHEN upper(rtrim(d.gen)) = 'F' THEN 'Female'
              ELSE d.gen END AS gen,
         TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
  FROM erp_cust_az12 d
),
silver_locations AS (
  SELECT replace(l.cid, '-', '') AS cid,
         CASE WHEN trim(l.cntry) IS NULL OR trim(l.cntry) = '' THEN 'n/a'
              WHEN upper(trim(l.cntry)) IN ('US', 'USA') THEN 'United States'
              WHEN upper(trim(l.cntry)) = 'DE' THEN 'Germany'
              ELSE trim(l.cntry) END AS cntry,
         TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
  FROM erp_loc_a101 l
),
silver_categories AS (
  SELECT id, cat, subcat, maintenance, TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
  FROM erp_px_cat_g1v2
)
