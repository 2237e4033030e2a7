SELECT min(cid) AS cid, count(*) AS duplicate_count
FROM silver_locations GROUP BY upper(rtrim(cid)) HAVING count(*) > 1
