-- The ten SKUs with most revenue per month over current kept orders; ties go to the smaller SKU.
WITH cur AS (
  SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) = 1
), kept AS (
  SELECT * FROM cur
  WHERE order_date IS NOT NULL
    AND CASE
          WHEN upper(trim(order_status)) IN ('PENDING', 'NEW', 'SUBMITTED', 'HELD', 'PROCESSING', 'IN PROGRESS', 'SHIPPED',
                                             'IN TRANSIT', 'COMPLETED', 'DELIVERED', 'DONE') THEN TRUE
          ELSE FALSE
        END
),
kl AS (
  SELECT l.order_id, l.sku, l.quantity, l.unit_price, k.cust_id, k.order_date,
         CAST(date_trunc('month', k.order_date) AS DATE) AS month,
         round(l.quantity * l.unit_price * (100 - coalesce(k.discount_pct, 0)) * 0.01, 2) AS line_revenue
  FROM (SELECT DISTINCT * FROM order_lines) l JOIN kept k ON l.order_id = k.order_id AND l.extracted_at >= k.extracted_at
  WHERE l.quantity IS NOT NULL AND l.unit_price IS NOT NULL
),
per AS (
  SELECT month, sku, sum(line_revenue) AS revenue, sum(quantity) AS units FROM kl WHERE sku IS NOT NULL GROUP BY month, sku
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY revenue DESC, sku) AS rank FROM per
)
SELECT month, CAST(rank AS INTEGER) AS rank, sku, CAST(revenue AS DECIMAL(22,2)) AS revenue, CAST(units AS DECIMAL(20,0)) AS units
FROM ranked WHERE rank <= 10
