SELECT * FROM sales_extract_lines
