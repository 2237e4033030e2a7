SELECT file_name, line_no, sls_ord_num, sls_prd_key, order_date, latest_before,
       CAST(latest_before - order_date AS INTEGER) AS days_late
FROM (SELECT *, max(order_date) OVER (PARTITION BY file_name ORDER BY line_no
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
      FROM (SELECT *, CASE WHEN sls_order_dt BETWEEN 10000000 AND 99999999
                           THEN CAST(strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS order_date
            FROM crm_sales_arrivals))
WHERE order_date < latest_before
