-- Each distinct order status spelling and its standard status.
SELECT order_status,
       CASE
         WHEN upper(trim(order_status)) IN ('PENDING', 'NEW', 'SUBMITTED', 'HELD') THEN 'PENDING'
         WHEN upper(trim(order_status)) IN ('PROCESSING', 'IN PROGRESS') THEN 'PROCESSING'
         WHEN upper(trim(order_status)) IN ('SHIPPED', 'IN TRANSIT') THEN 'SHIPPED'
         WHEN upper(trim(order_status)) IN ('COMPLETED', 'DELIVERED', 'DONE') THEN 'COMPLETED'
         WHEN upper(trim(order_status)) IN ('CANCELLED', 'CANCEL', 'REFUNDED') THEN 'CANCELLED'
         WHEN upper(trim(order_status)) IN ('FAILED', 'ERROR') THEN 'FAILED'
         ELSE 'UNKNOWN'
       END AS status_standardized
FROM (SELECT DISTINCT order_status FROM order_headers)
