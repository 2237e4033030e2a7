SELECT cst_id, cst_firstname, cst_lastname
FROM crm_cust_info
WHERE cst_firstname LIKE ' %' OR cst_firstname LIKE '% '
   OR cst_lastname LIKE ' %' OR cst_lastname LIKE '% '
