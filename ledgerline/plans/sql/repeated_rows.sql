-- Per source table: rows, distinct rows, exact repeats and first-column keys with more than one distinct row.
WITH t AS (
  SELECT 'crm_accounts' AS table_name, (SELECT count(*) FROM crm_accounts) AS total_rows,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM crm_accounts)) AS distinct_rows,
         (SELECT count(*) FROM (SELECT account_id FROM (SELECT DISTINCT * FROM crm_accounts) GROUP BY account_id HAVING count(*) > 1)) AS keys_changed
  UNION ALL
  SELECT 'erp_customers', (SELECT count(*) FROM erp_customers), (SELECT count(*) FROM (SELECT DISTINCT * FROM erp_customers)),
         (SELECT count(*) FROM (SELECT kunnr FROM (SELECT DISTINCT * FROM erp_customers) GROUP BY kunnr HAVING count(*) > 1))
  UNION ALL
  SELECT 'product_master', (SELECT count(*) FROM product_master), (SELECT count(*) FROM (SELECT DISTINCT * FROM product_master)),
         (SELECT count(*) FROM (SELECT product_id FROM (SELECT DISTINCT * FROM product_master) GROUP BY product_id HAVING count(*) > 1))
  UNION ALL
  SELECT 'order_headers', (SELECT count(*) FROM order_headers), (SELECT count(*) FROM (SELECT DISTINCT * FROM order_headers)),
         (SELECT count(*) FROM (SELECT order_id FROM (SELECT DISTINCT * FROM order_headers) GROUP BY order_id HAVING count(*) > 1))
  UNION ALL
  SELECT 'order_lines', (SELECT count(*) FROM order_lines), (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)),
         (SELECT count(*) FROM (SELECT order_id FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id HAVING count(*) > 1))
)
SELECT table_name, total_rows, distinct_rows, total_rows - distinct_rows AS repeated_rows, keys_changed FROM t
