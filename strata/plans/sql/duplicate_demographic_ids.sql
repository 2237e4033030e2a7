SELECT min(cid) AS cid, count(*) AS duplicate_count
FROM silver_demographics GROUP BY upper(rtrim(cid)) HAVING count(*) > 1
