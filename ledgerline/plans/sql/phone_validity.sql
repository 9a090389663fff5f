-- Each distinct phone of both sources with its digits; valid when exactly ten digits remain.
SELECT phone,
       regexp_replace(phone, '[^0-9]', '', 'g') AS digits,
       CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) = 10 THEN 'Y' ELSE 'N' END AS phone_valid
FROM (SELECT phone FROM crm_accounts UNION SELECT telf1 FROM erp_customers)
