SELECT d.cid, d.bdate, d.gen FROM silver_demographics d
WHERE NOT EXISTS (SELECT 1 FROM silver_customers c WHERE upper(rtrim(c.cst_key)) = upper(rtrim(d.cid)))
