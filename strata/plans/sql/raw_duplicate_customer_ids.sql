SELECT cst_id, count(*) AS duplicate_count, count(cst_create_date) AS dated_rows
FROM crm_cust_info GROUP BY cst_id HAVING count(*) > 1
