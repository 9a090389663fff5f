-- Type 2 history of CRM accounts over email, phone, city and segment (NULL-safe), one version per day at most.
WITH r AS (
  SELECT DISTINCT account_id, extracted_at, nullif(trim(lower(email)), '') AS email, nullif(trim(phone), '') AS phone, nullif(trim(city), '') AS city, nullif(trim(customer_segment), '') AS customer_segment FROM crm_accounts
), m AS (
  SELECT *, row_number() OVER w AS rn, (email IS DISTINCT FROM lag(email) OVER w OR phone IS DISTINCT FROM lag(phone) OVER w OR city IS DISTINCT FROM lag(city) OVER w OR customer_segment IS DISTINCT FROM lag(customer_segment) OVER w) AS changed FROM r
  WINDOW w AS (PARTITION BY account_id ORDER BY extracted_at)
), v AS (
  SELECT *, CAST(extracted_at AS DATE) AS effective_date FROM m WHERE rn = 1 OR changed
  QUALIFY row_number() OVER (PARTITION BY account_id, CAST(extracted_at AS DATE) ORDER BY extracted_at DESC) = 1
)
SELECT account_id, email, phone, city, customer_segment, effective_date,
       coalesce(lead(effective_date) OVER (PARTITION BY account_id ORDER BY effective_date), DATE '9999-12-31') AS end_date,
       CASE WHEN lead(effective_date) OVER (PARTITION BY account_id ORDER BY effective_date) IS NULL THEN 'Y' ELSE 'N' END AS is_current
FROM v
