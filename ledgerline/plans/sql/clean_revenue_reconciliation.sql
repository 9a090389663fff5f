-- Non-duplicate clean orders against facts of the default batch: counts, revenue and the excluded revenue.
WITH crm_cur AS (
  SELECT * FROM crm_accounts QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY extracted_at DESC) = 1
), erp_cur AS (
  SELECT * FROM erp_customers QUALIFY row_number() OVER (PARTITION BY kunnr ORDER BY extracted_at DESC) = 1
), stg_customers AS (
  SELECT nullif(trim(name), '') AS customer_name, nullif(trim(lower(email)), '') AS email, nullif(trim(phone), '') AS phone,
         nullif(trim(address), '') AS address, nullif(trim(city), '') AS city, nullif(trim(state), '') AS state,
         nullif(trim(postal_code), '') AS zip_code, nullif(trim(country), '') AS country,
         nullif(trim(customer_segment), '') AS customer_type, 'CRM_SALESFORCE' AS source_system, account_id AS source_id
  FROM crm_cur WHERE is_active = 1 AND created_date >= TIMESTAMP '2025-12-02 00:00:00'
  UNION ALL
  SELECT nullif(trim(kunnm), ''), nullif(trim(lower(smtp_addr)), ''), nullif(trim(telf1), ''), nullif(trim(stras), ''),
         nullif(trim(ort01), ''), nullif(trim(land1), ''), nullif(trim(pstlz), ''), nullif(trim(land1), ''),
         CASE WHEN trim(ktokd) IN ('0001', '0002') THEN 'RETAIL' WHEN trim(ktokd) = '0003' THEN 'WHOLESALE' ELSE 'ENTERPRISE' END,
         'ERP_SAP', kunnr
  FROM erp_cur WHERE loevm IS NULL OR trim(loevm) = ''
), clean_customers AS (
  SELECT DISTINCT source_id AS source_customer_id FROM stg_customers WHERE customer_name IS NOT NULL AND source_id IS NOT NULL
), pm_cur AS (
  SELECT * FROM product_master QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY extracted_at DESC) = 1
), clean_products AS (
  SELECT product_code AS product_id, arg_max(coalesce(standard_cost, 0), product_id) AS unit_cost
  FROM pm_cur WHERE (active_flag = 'Y' OR discontinued_flag = 'N') AND product_code IS NOT NULL
  GROUP BY product_code
), oh_cur AS (
  SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) = 1
), staged AS (
  SELECT h.order_number AS order_id, h.cust_id AS customer_id, l.sku AS product_id, CAST(h.order_date AS DATE) AS order_date,
         l.quantity AS order_quantity, l.unit_price,
         round(l.quantity * l.unit_price * (100 - coalesce(h.discount_pct, 0)) * 0.01, 2) AS total_amount,
         h.discount_pct AS discount_percent, round(l.quantity * l.unit_price * 0.08, 2) AS tax_amount,
         h.order_status AS status, h.payment_type AS payment_method
  FROM oh_cur h JOIN (SELECT DISTINCT * FROM order_lines) l ON l.order_id = h.order_id AND l.extracted_at >= h.extracted_at
  WHERE h.order_date >= TIMESTAMP '2025-12-02 00:00:00' AND h.order_status IS NOT NULL AND h.order_status NOT IN ('DRAFT', 'DELETED')
), staged_ok AS (
  SELECT * FROM staged
  WHERE (total_amount IS NULL OR abs(total_amount) < 10000000000) AND (tax_amount IS NULL OR abs(tax_amount) < 10000000000)
), deduped AS (
  SELECT * FROM staged_ok WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY product_id DESC NULLS LAST, order_quantity DESC NULLS LAST,
                                                            unit_price DESC NULLS LAST) = 1
), cleansed AS (
  SELECT order_id, customer_id, product_id, order_date,
         coalesce(order_quantity, 0) AS order_quantity, coalesce(unit_price, 0) AS unit_price,
         coalesce(total_amount, 0) AS total_amount, coalesce(discount_percent, 0) AS discount_percent,
         coalesce(tax_amount, 0) AS tax_amount,
         CASE WHEN upper(trim(status)) IN ('COMPLETE', 'COMPLETED', 'SHIPPED') THEN 'COMPLETED'
              WHEN upper(trim(status)) IN ('CANCELLED', 'CANCELED') THEN 'CANCELLED'
              WHEN status IS NULL OR trim(status) = '' THEN 'UNKNOWN'
              ELSE trim(status) END AS status,
         trim(payment_method) AS payment_method
  FROM deduped
), clean_orders AS (
  SELECT c.*, round(order_quantity * unit_price, 2) AS gross, total_amount AS net_amount,
         round(order_quantity * unit_price, 2) - total_amount AS discount_amount, total_amount + tax_amount AS final_amount,
         CASE
           WHEN upper(trim(status)) IN ('PENDING', 'NEW', 'SUBMITTED', 'HELD') THEN 'PENDING'
           WHEN upper(trim(status)) IN ('PROCESSING', 'IN PROGRESS') THEN 'PROCESSING'
           WHEN upper(trim(status)) IN ('SHIPPED', 'IN TRANSIT') THEN 'SHIPPED'
           WHEN upper(trim(status)) IN ('COMPLETED', 'DELIVERED', 'DONE') THEN 'COMPLETED'
           WHEN upper(trim(status)) IN ('CANCELLED', 'CANCEL', 'REFUNDED') THEN 'CANCELLED'
           WHEN upper(trim(status)) IN ('FAILED', 'ERROR') THEN 'FAILED'
           ELSE 'UNKNOWN'
         END AS status_description,
         cc.source_customer_id
  FROM cleansed c LEFT JOIN clean_customers cc ON cc.source_customer_id = c.customer_id
  WHERE abs(round(order_quantity * unit_price, 2)) < 10000000000
    AND abs(round(order_quantity * unit_price, 2) - total_amount) < 10000000000
    AND abs(total_amount + tax_amount) < 10000000000
), candidates AS (
  SELECT o.*, p.unit_cost AS dim_cost, p.product_id IS NOT NULL AS has_product,
         o.order_date BETWEEN DATE '2024-01-01' AND DATE '2026-12-31' AS has_date,
         round(p.unit_cost * o.order_quantity, 2) AS cost_amount,
         CASE WHEN abs(round((o.unit_price - p.unit_cost) * o.order_quantity, 2)) < 10000000000000
              THEN round((o.unit_price - p.unit_cost) * o.order_quantity, 2) ELSE 0 END AS profit_amount
  FROM clean_orders o LEFT JOIN clean_products p ON p.product_id = o.product_id
  WHERE o.status_description NOT IN ('CANCELLED', 'FAILED')
), classified AS (
  SELECT *,
         CASE WHEN source_customer_id IS NULL THEN 'NO_CUSTOMER'
              WHEN NOT has_product THEN 'NO_PRODUCT'
              WHEN order_date IS NULL OR NOT has_date THEN 'NO_DATE'
              WHEN abs(cost_amount) >= 10000000000 OR abs(profit_amount) >= 10000000000 THEN 'AMOUNT_OVERFLOW'
         END AS reason
  FROM candidates
), facts AS (
  SELECT * FROM classified WHERE reason IS NULL
), totals AS (
  SELECT (SELECT count(*) FROM clean_orders) AS clean_count, (SELECT count(*) FROM facts) AS fact_count,
         (SELECT CAST(coalesce(sum(final_amount), 0) AS DECIMAL(15,2)) FROM clean_orders) AS clean_revenue,
         (SELECT CAST(coalesce(sum(final_amount), 0) AS DECIMAL(15,2)) FROM facts) AS fact_revenue,
         (SELECT CAST(coalesce(sum(final_amount), 0) AS DECIMAL(15,2)) FROM clean_orders WHERE status_description IN ('CANCELLED', 'FAILED')) AS excluded_revenue
)
SELECT clean_count, fact_count, abs(clean_count - fact_count) AS count_difference, clean_revenue, fact_revenue,
       CAST(abs(clean_revenue - fact_revenue) AS DECIMAL(15,2)) AS revenue_difference, excluded_revenue,
       CASE WHEN abs(clean_revenue - fact_revenue) * 100 > clean_revenue THEN 'Y' ELSE 'N' END AS alert
FROM totals
