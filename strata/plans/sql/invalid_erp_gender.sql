SELECT cid, gen FROM silver_demographics
WHERE gen IS NULL OR upper(rtrim(gen)) NOT IN ('MALE', 'FEMALE', 'N/A')
