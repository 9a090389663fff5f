-- Monthly share of current orders by standard payment method.
WITH cur AS (
  SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) = 1
), m AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
         CASE
           WHEN upper(trim(payment_type)) IN ('CC', 'CREDIT', 'CREDIT CARD', 'VISA', 'MASTERCARD', 'AMEX') THEN 'CREDIT_CARD'
           WHEN upper(trim(payment_type)) IN ('ACH', 'BANK', 'WIRE', 'BANK TRANSFER') THEN 'BANK_TRANSFER'
           WHEN upper(trim(payment_type)) = 'CASH' THEN 'CASH'
           WHEN upper(trim(payment_type)) = 'CHECK' THEN 'CHECK'
           WHEN upper(trim(payment_type)) IN ('PAYPAL', 'DIGITAL') THEN 'DIGITAL_WALLET'
           ELSE 'OTHER'
         END AS method
  FROM cur WHERE order_date IS NOT NULL
)
SELECT month, method, count(*) AS orders,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY month) AS share
FROM m GROUP BY month, method
