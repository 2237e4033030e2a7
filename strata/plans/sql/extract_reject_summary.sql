SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE status = 'loaded') AS loaded_lines,
       count(*) FILTER (WHERE status = 'rejected') AS rejected_lines,
       CAST(count(*) FILTER (WHERE status = 'rejected') AS DOUBLE) / count(*) AS rejected_share
FROM sales_extract_lines GROUP BY file_name
