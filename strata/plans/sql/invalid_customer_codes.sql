SELECT cst_id, cst_marital_status, cst_gndr
FROM silver_customers
WHERE cst_marital_status IS NULL
   OR upper(rtrim(cst_marital_status)) NOT IN ('MARRIED', 'SINGLE', 'N/A')
   OR cst_gndr IS NULL
   OR upper(rtrim(cst_gndr)) NOT IN ('MALE', 'FEMALE', 'N/A')
