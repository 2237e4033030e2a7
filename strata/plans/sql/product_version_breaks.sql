SELECT prd_id, prd_key, prd_start_dt, prd_end_dt, next_start_dt
FROM (
  SELECT prd_id, prd_key, prd_start_dt, prd_end_dt,
         lead(prd_start_dt) OVER (PARTITION BY upper(rtrim(prd_key))
                                  ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST,
                                           cat_id ASC NULLS FIRST, prd_end_dt ASC NULLS FIRST)
           AS next_start_dt
  FROM silver_products
) chained
WHERE next_start_dt IS NOT NULL AND prd_end_dt IS NOT NULL AND prd_end_dt <> next_start_dt - 1
