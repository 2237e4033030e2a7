SELECT s.sls_ord_num AS order_number, s.sls_prd_key AS product_number,
       s.sls_cust_id AS customer_id, count(*) AS silver_rows,
       CAST(sum(coalesce(pm.n, 1) * coalesce(cm.n, 1)) AS BIGINT) AS fact_rows
FROM silver_sales s
LEFT JOIN (SELECT upper(rtrim(product_number)) AS k, count(*) AS n FROM dim_products GROUP BY 1) pm
       ON upper(rtrim(s.sls_prd_key)) = pm.k
LEFT JOIN (SELECT customer_id AS k, count(*) AS n FROM dim_customers GROUP BY 1) cm
       ON s.sls_cust_id = cm.k
WHERE coalesce(pm.n, 1) * coalesce(cm.n, 1) > 1
GROUP BY 1, 2, 3
