SELECT cid, cntry, 'hyphen' AS issue FROM silver_locations WHERE cid LIKE '%-%'
UNION ALL
SELECT cid, cntry, 'blank' FROM silver_locations WHERE cntry IS NULL OR rtrim(cntry) = ''
UNION ALL
SELECT cid, cntry, 'code' FROM silver_locations WHERE upper(rtrim(cntry)) IN ('USA', 'US', 'DE')
