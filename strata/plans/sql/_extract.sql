-- Raw sales extract lines parsed and validated.
sales_extract_lines AS (
SELECT file_name, line_no,
       CASE WHEN reason IS NULL THEN 'loaded' ELSE 'rejected' END AS status, reason,
       CASE WHEN reason IS NULL THEN f[1] END AS sls_ord_num,
       CASE WHEN reason IS NULL THEN f[2] END AS sls_prd_key,
       CASE WHEN reason IS NULL THEN TRY_CAST(trim(f[3]) AS BIGINT) END AS sls_cust_id,
       CASE WHEN reason IS NULL THEN TRY_CAST(trim(f[4]) AS INTEGER) END AS sls_order_dt,
       CASE WHEN reason IS NULL THEN TRY_CAST(trim(f[5]) AS INTEGER) END AS sls_ship_dt,
       CASE WHEN reason IS NULL THEN TRY_CAST(trim(f[6]) AS INTEGER) END AS sls_due_dt,
       CASE WHEN reason IS NULL THEN TRY_CAST(trim(f[7]) AS INTEGER) END AS sls_sales,
       CASE WHEN reason IS NULL THEN TRY_CAST(trim(f[8]) AS INTEGER) END AS sls_quantity,
       CASE WHEN reason IS NULL THEN TRY_CAST(trim(f[9]) AS INTEGER) END AS sls_price
FROM (
  SELECT file_name, line_no, f,
         nullif(concat_ws('; ',
           CASE WHEN len(f) <> 9 THEN 'expected 9 fields, found ' || CAST(len(f) AS VARCHAR) END,
           CASE WHEN length(f[1]) > 50 THEN 'sls_ord_num longer than 50 characters' END,
           CASE WHEN length(f[2]) > 50 THEN 'sls_prd_key longer than 50 characters' END,
           CASE WHEN f[3] <> '' AND (NOT regexp_full_match(trim(f[3]), '[+-]?[0-9]+') OR TRY_CAST(trim(f[3]) AS BIGINT) IS NULL) THEN 'sls_cust_id is not a bigint integer' END,
           CASE WHEN f[4] <> '' AND (NOT regexp_full_match(trim(f[4]), '[+-]?[0-9]+') OR TRY_CAST(trim(f[4]) AS INTEGER) IS NULL) THEN 'sls_order_dt is not an int integer' END,
           CASE WHEN f[5] <> '' AND (NOT regexp_full_match(trim(f[5]), '[+-]?[0-9]+') OR TRY_CAST(trim(f[5]) AS INTEGER) IS NULL) THEN 'sls_ship_dt is not an int integer' END,
           CASE WHEN f[6] <> '' AND (NOT regexp_full_match(trim(f[6]), '[+-]?[0-9]+') OR TRY_CAST(trim(f[6]) AS INTEGER) IS NULL) THEN 'sls_due_dt is not an int integer' END,
           CASE WHEN f[7] <> '' AND (NOT regexp_full_match(trim(f[7]), '[+-]?[0-9]+') OR TRY_CAST(trim(f[7]) AS INTEGER) IS NULL) THEN 'sls_sales is not an int integer' END,
           CASE WHEN f[8] <> '' AND (NOT regexp_full_match(trim(f[8]), '[+-]?[0-9]+') OR TRY_CAST(trim(f[8]) AS INTEGER) IS NULL) THEN 'sls_quantity is not an int integer' END,
           CASE WHEN f[9] <> '' AND (NOT regexp_full_match(trim(f[9]), '[+-]?[0-9]+') OR TRY_CAST(trim(f[9]) AS INTEGER) IS NULL) THEN 'sls_price is not an int integer' END
         ), '') AS reason
  FROM (SELECT file_name, line_no,
               string_split(regexp_replace(line, '\r$', ''), ',') AS f
        FROM extract_lines WHERE line_no > 1) split_lines
) checked
)
