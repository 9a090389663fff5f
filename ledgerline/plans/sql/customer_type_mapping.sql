-- Each distinct CRM segment spelling and its standard customer type.
SELECT customer_segment,
       CASE
         WHEN upper(trim(customer_segment)) IN ('RETAIL', 'B2C', 'CONSUMER') THEN 'RETAIL'
         WHEN upper(trim(customer_segment)) IN ('WHOLESALE', 'BUSINESS', 'B2B') THEN 'WHOLESALE'
         WHEN upper(trim(customer_segment)) IN ('ENTERPRISE', 'CORP', 'CORPORATE') THEN 'ENTERPRISE'
         WHEN upper(trim(customer_segment)) IN ('GOVERNMENT', 'GOVT') THEN 'GOVERNMENT'
         ELSE 'UNKNOWN'
       END AS customer_type_standardized
FROM (SELECT DISTINCT customer_segment FROM crm_accounts)
