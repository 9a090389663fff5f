-- Orders whose first extract landed more than 30 days after the order date (taken from that first extract).
WITH first AS (
  SELECT order_id, order_date, extracted_at AS first_extracted_at
  FROM order_headers
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at, order_date NULLS FIRST) = 1
)
SELECT order_id, order_date, first_extracted_at,
       CAST(date_diff('day', CAST(order_date AS DATE), CAST(first_extracted_at AS DATE)) AS INTEGER) AS lag_days
FROM first
WHERE order_date IS NOT NULL AND date_diff('day', CAST(order_date AS DATE), CAST(first_extracted_at AS DATE)) > 30
