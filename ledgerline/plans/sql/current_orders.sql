-- Latest header of each order with its extract count, current distinct line count and extract span.
WITH cur AS (
  SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) = 1
), stats AS (
  SELECT order_id, count(DISTINCT extracted_at) AS extract_count, min(extracted_at) AS first_extracted_at,
         max(extracted_at) AS last_extracted_at
  FROM order_headers GROUP BY order_id
), lc AS (
  SELECT l.order_id, count(*) AS n
  FROM (SELECT DISTINCT * FROM order_lines) l JOIN cur c ON l.order_id = c.order_id AND l.extracted_at >= c.extracted_at
  GROUP BY l.order_id
)
SELECT c.order_id, c.order_number, c.cust_id, c.order_date, c.order_status, c.payment_type, c.discount_pct,
       s.extract_count, coalesce(lc.n, 0) AS current_line_count, s.first_extracted_at, s.last_extracted_at
FROM cur c JOIN stats s USING (order_id) LEFT JOIN lc USING (order_id)
