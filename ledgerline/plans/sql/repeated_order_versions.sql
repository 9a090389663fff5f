-- Every stageable extract of every order with the final amount it stages to, flagged when an earlier extract of the
-- same order has the same customer, date and final amount (all present). Written by pairing versions with lines.
WITH v AS (
  SELECT DISTINCT order_id, order_number, cust_id, order_date, discount_pct, extracted_at AS ts FROM order_headers
  WHERE order_status IS NOT NULL AND order_status NOT IN ('DRAFT', 'DELETED')
), l AS (
  SELECT DISTINCT * FROM order_lines
), p AS (
  SELECT v.*, l.sku, l.quantity, l.unit_price,
         round(l.quantity * l.unit_price * (100 - coalesce(v.discount_pct, 0)) * 0.01, 2) AS total,
         round(l.quantity * l.unit_price * 0.08, 2) AS tax
  FROM v JOIN l ON l.order_id = v.order_id AND l.extracted_at >= v.ts
), ok AS (
  SELECT * FROM p
  WHERE (total IS NULL OR abs(total) < 10000000000) AND (tax IS NULL OR abs(tax) < 10000000000)
  QUALIFY row_number() OVER (PARTITION BY order_id, ts ORDER BY sku DESC NULLS LAST, quantity DESC NULLS LAST, unit_price DESC NULLS LAST) = 1
), r AS (
  SELECT order_number AS order_id, ts AS extracted_at, cust_id AS customer_id, CAST(order_date AS DATE) AS order_date,
         CAST(coalesce(total, 0) + coalesce(tax, 0) AS DECIMAL(12,2)) AS final_amount
  FROM ok
)
SELECT order_id, extracted_at, customer_id, order_date, final_amount,
       CASE WHEN customer_id IS NOT NULL AND order_date IS NOT NULL AND final_amount IS NOT NULL
                 AND row_number() OVER (PARTITION BY order_id, customer_id, order_date, final_amount ORDER BY extracted_at) > 1
            THEN 'Y' ELSE 'N' END AS is_duplicate
FROM r
