SELECT 'repeated_customer_key' AS check_name, count(*) AS issue_count
FROM (SELECT customer_key FROM dim_customers GROUP BY 1 HAVING count(*) > 1 AND customer_key IS NOT NULL)
UNION ALL SELECT 'repeated_product_key', count(*)
FROM (SELECT product_key FROM dim_products GROUP BY 1 HAVING count(*) > 1 AND product_key IS NOT NULL)
UNION ALL SELECT 'repeated_customer_id', count(*)
FROM (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'repeated_product_number', count(*)
FROM (SELECT upper(rtrim(product_number)) FROM dim_products WHERE product_number IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'unknown_customer_key', count(*) FROM fact_sales
WHERE customer_key IS NOT NULL AND customer_key NOT IN (SELECT customer_key FROM dim_customers)
UNION ALL SELECT 'unknown_product_key', count(*) FROM fact_sales
WHERE product_key IS NOT NULL AND product_key NOT IN (SELECT product_key FROM dim_products)
UNION ALL SELECT 'missing_customer_key', count(*) FROM fact_sales WHERE customer_key IS NULL
UNION ALL SELECT 'missing_product_key', count(*) FROM fact_sales WHERE product_key IS NULL
UNION ALL SELECT 'extra_fact_rows', (SELECT count(*) FROM fact_sales) - (SELECT count(*) FROM silver_sales)
