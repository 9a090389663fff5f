-- Each distinct payment type spelling and its standard payment method.
SELECT payment_type,
       CASE
         WHEN upper(trim(payment_type)) IN ('CC', 'CREDIT', 'CREDIT CARD', 'VISA', 'MASTERCARD', 'AMEX') THEN 'CREDIT_CARD'
         WHEN upper(trim(payment_type)) IN ('ACH', 'BANK', 'WIRE', 'BANK TRANSFER') THEN 'BANK_TRANSFER'
         WHEN upper(trim(payment_type)) = 'CASH' THEN 'CASH'
         WHEN upper(trim(payment_type)) = 'CHECK' THEN 'CHECK'
         WHEN upper(trim(payment_type)) IN ('PAYPAL', 'DIGITAL') THEN 'DIGITAL_WALLET'
         ELSE 'OTHER'
       END AS payment_method_standardized
FROM (SELECT DISTINCT payment_type FROM order_headers)
