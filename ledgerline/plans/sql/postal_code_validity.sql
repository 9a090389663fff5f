-- Each distinct (postal code, country) pair of both sources checked by the country's rule.
SELECT zip_code, country,
       CASE
         WHEN zip_code IS NULL THEN 'N'
         WHEN country = 'US' THEN CASE WHEN regexp_full_match(zip_code, '[0-9]{5}(-[0-9]{4})?') THEN 'Y' ELSE 'N' END
         WHEN country = 'CA' THEN CASE WHEN regexp_full_match(zip_code, '[A-Z][0-9][A-Z] ?[0-9][A-Z][0-9]') THEN 'Y' ELSE 'N' END
         WHEN country = 'UK' THEN CASE WHEN length(zip_code) BETWEEN 6 AND 8 THEN 'Y' ELSE 'N' END
         ELSE 'Y'
       END AS zip_valid
FROM (SELECT postal_code AS zip_code, country FROM crm_accounts UNION SELECT pstlz, land1 FROM erp_customers)
