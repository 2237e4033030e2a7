SELECT sls_ord_num AS order_number, count(*) AS lines,
       CAST(sum(sls_sales) AS BIGINT) AS total_sales,
       CAST(sum(sls_quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT upper(rtrim(sls_prd_key))) AS products,
       min(sls_order_dt) AS order_date,
       count(DISTINCT sls_cust_id) AS customers
FROM silver_sales GROUP BY sls_ord_num
