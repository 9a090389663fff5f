-- Each distinct customer email of both sources, valid when the whole value matches the address pattern.
SELECT email,
       CASE WHEN regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z|]{2,}') THEN 'Y' ELSE 'N' END AS email_valid
FROM (SELECT email FROM crm_accounts UNION SELECT smtp_addr FROM erp_customers)
