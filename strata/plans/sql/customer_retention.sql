SELECT c.cohort_month, CAST(datediff('month', c.cohort_month, date_trunc('month', s.sls_order_dt)) AS INTEGER)
         AS months_since,
       count(DISTINCT s.sls_cust_id) AS customers, any_value(z.cohort_size) AS cohort_size,
       CAST(count(DISTINCT s.sls_cust_id) AS DOUBLE) / any_value(z.cohort_size) AS retention,
       CAST(sum(s.sls_sales) AS BIGINT) AS total_sales
FROM silver_sales s
JOIN (SELECT sls_cust_id, CAST(date_trunc('month', min(sls_order_dt)) AS DATE) AS cohort_month
      FROM silver_sales WHERE sls_order_dt IS NOT NULL GROUP BY sls_cust_id) c ON s.sls_cust_id = c.sls_cust_id
JOIN (SELECT cohort_month, count(*) AS cohort_size
      FROM (SELECT sls_cust_id, CAST(date_trunc('month', min(sls_order_dt)) AS DATE) AS cohort_month
            FROM silver_sales WHERE sls_order_dt IS NOT NULL AND sls_cust_id IS NOT NULL GROUP BY sls_cust_id)
      GROUP BY cohort_month) z ON z.cohort_month = c.cohort_month
WHERE s.sls_order_dt IS NOT NULL
GROUP BY 1, 2
