-- Distinct order lines priced more than 50% away from the list price in force when the line was extracted.
WITH versions AS (
  SELECT product_code, extracted_at, max(list_price) AS list_price FROM product_master
  WHERE product_code IS NOT NULL GROUP BY product_code, extracted_at
), l AS (
  SELECT DISTINCT * FROM order_lines WHERE unit_price IS NOT NULL AND sku IS NOT NULL
), matched AS (
  SELECT l.*, (SELECT v.list_price FROM versions v WHERE v.product_code = l.sku AND v.extracted_at <= l.extracted_at
               ORDER BY v.extracted_at DESC LIMIT 1) AS list_price,
         (SELECT count(*) FROM versions v WHERE v.product_code = l.sku AND v.extracted_at <= l.extracted_at) AS n
  FROM l
)
SELECT order_id, sku, quantity, unit_price, extracted_at, list_price,
       CAST(round((unit_price - list_price) * 10000 / list_price) / 100 AS DECIMAL(22,2)) AS drift_percent
FROM matched
WHERE n > 0 AND list_price IS NOT NULL AND list_price <> 0
  AND abs(round((unit_price - list_price) * 10000 / list_price) / 100) > 50
