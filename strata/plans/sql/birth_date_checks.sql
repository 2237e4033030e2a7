SELECT cid, bdate, 'future' AS issue FROM silver_demographics WHERE bdate > DATE '2025-01-01'
UNION ALL
SELECT cid, bdate, 'too_old' FROM silver_demographics WHERE bdate < DATE '1924-01-01'
