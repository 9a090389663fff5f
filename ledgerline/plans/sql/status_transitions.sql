-- Moves between the standard statuses of consecutive extracts of each order.
WITH v AS (
  SELECT DISTINCT order_id, extracted_at, order_status FROM order_headers
), s AS (
  SELECT order_id, extracted_at,
         CASE
           WHEN upper(trim(order_status)) IN ('PENDING', 'NEW', 'SUBMITTED', 'HELD') THEN 'PENDING'
           WHEN upper(trim(order_status)) IN ('PROCESSING', 'IN PROGRESS') THEN 'PROCESSING'
           WHEN upper(trim(order_status)) IN ('SHIPPED', 'IN TRANSIT') THEN 'SHIPPED'
           WHEN upper(trim(order_status)) IN ('COMPLETED', 'DELIVERED', 'DONE') THEN 'COMPLETED'
           WHEN upper(trim(order_status)) IN ('CANCELLED', 'CANCEL', 'REFUNDED') THEN 'CANCELLED'
           WHEN upper(trim(order_status)) IN ('FAILED', 'ERROR') THEN 'FAILED'
           ELSE 'UNKNOWN'
         END AS status
  FROM v
), p AS (
  SELECT order_id, lag(status) OVER (PARTITION BY order_id ORDER BY extracted_at) AS from_status, status AS to_status,
         lag(extracted_at) OVER (PARTITION BY order_id ORDER BY extracted_at) AS prev_at
  FROM s
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS orders
FROM p WHERE prev_at IS NOT NULL GROUP BY from_status, to_status
