, buyers AS (
  SELECT sls_cust_id AS customer_id, max(sls_order_dt) AS last_order_date,
         count(DISTINCT upper(rtrim(sls_ord_num))) AS orders,
         CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS total_sales
  FROM silver_sales WHERE sls_cust_id IS NOT NULL GROUP BY sls_cust_id
)
SELECT *,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_order_date ASC NULLS FIRST) - 1) // count(*) OVER () AS INTEGER)
         AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_sales) - 1) // count(*) OVER () AS INTEGER) AS revenue_score
FROM buyers
