-- Monthly lines, units and revenue per standard category over current kept orders; unknown SKUs are UNMATCHED.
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
prod AS (
  SELECT product_code,
         CASE
           WHEN upper(trim(product_category)) IN ('ELECTRONICS', 'ELEC', 'PHONES', 'COMPUTERS') THEN 'ELECTRONICS'
           WHEN upper(trim(product_category)) IN ('APPAREL', 'CLOTHING', 'CLOTHES', 'FASHION') THEN 'APPAREL'
           WHEN upper(trim(product_category)) IN ('FURNITURE', 'HOME') THEN 'FURNITURE'
           WHEN upper(trim(product_category)) IN ('FOOD & BEVERAGE', 'FOOD', 'BEVERAGE', 'GROCERIES') THEN 'FOOD & BEVERAGE'
           WHEN upper(trim(product_category)) IN ('SPORTS', 'OUTDOOR', 'OUTDOORS') THEN 'SPORTS & OUTDOORS'
           ELSE 'OTHER'
         END AS category
  FROM product_master
  QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY extracted_at DESC, product_id) = 1
)
SELECT kl.month, coalesce(prod.category, 'UNMATCHED') AS category, count(*) AS lines,
       CAST(sum(kl.quantity) AS DECIMAL(20,0)) AS units, CAST(sum(kl.line_revenue) AS DECIMAL(22,2)) AS revenue
FROM kl LEFT JOIN prod ON kl.sku = prod.product_code
GROUP BY kl.month, coalesce(prod.category, 'UNMATCHED')
