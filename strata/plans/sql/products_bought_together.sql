, held AS (
  SELECT DISTINCT upper(rtrim(sls_ord_num)) AS ord, upper(rtrim(sls_prd_key)) AS product
  FROM silver_sales WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
), alone AS (SELECT product, count(*) AS orders FROM held GROUP BY product)
SELECT p.product_a, p.product_b, p.orders, a.orders AS orders_a, b.orders AS orders_b,
       CAST(p.orders AS DOUBLE) * (SELECT count(DISTINCT ord) FROM held) / (CAST(a.orders AS DOUBLE) * b.orders) AS lift
FROM (SELECT x.product AS product_a, y.product AS product_b, count(*) AS orders
      FROM held x JOIN held y ON x.ord = y.ord AND x.product < y.product GROUP BY 1, 2) p
JOIN alone a ON a.product = p.product_a JOIN alone b ON b.product = p.product_b
