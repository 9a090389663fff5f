-- Profit per distinct (quantity, price, current product cost) of the order lines; NULLs or overflow give 0.
WITH cost AS (
  SELECT product_code, standard_cost FROM product_master
  QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY extracted_at DESC, product_id) = 1
), t AS (
  SELECT DISTINCT l.quantity, l.unit_price, c.standard_cost AS unit_cost
  FROM order_lines l LEFT JOIN cost c ON c.product_code = l.sku
)
SELECT quantity, unit_price, unit_cost,
       CAST(CASE WHEN quantity IS NULL OR unit_price IS NULL OR unit_cost IS NULL THEN 0
                 WHEN abs(round((unit_price - unit_cost) * quantity, 2)) >= 10000000000000 THEN 0
                 ELSE round((unit_price - unit_cost) * quantity, 2) END AS DECIMAL(15,2)) AS profit_amount
FROM t
