SELECT count(*) AS fact_rows,
       count(*) FILTER (WHERE product_key IS NULL) AS missing_product_key,
       count(*) FILTER (WHERE customer_key IS NULL) AS missing_customer_key,
       count(*) FILTER (WHERE product_key IS NULL AND customer_key IS NULL) AS missing_both,
       CASE WHEN count(*) > 0
            THEN CAST(count(*) FILTER (WHERE product_key IS NULL) AS DOUBLE) / count(*) ELSE 0.0 END
         AS missing_product_share
FROM fact_sales
