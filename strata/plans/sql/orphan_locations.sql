SELECT l.cid, l.cntry FROM silver_locations l
WHERE NOT EXISTS (SELECT 1 FROM silver_customers c WHERE upper(rtrim(c.cst_key)) = upper(rtrim(l.cid)))
