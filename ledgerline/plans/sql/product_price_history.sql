-- Type 2 history of products over cost, list price and discontinued flag (NULL-safe), one version per day at most.
WITH r AS (
  SELECT DISTINCT product_code, extracted_at, standard_cost, list_price, CASE WHEN discontinued_flag = 'Y' THEN 'Y' ELSE 'N' END AS is_discontinued FROM product_master
), m AS (
  SELECT *, row_number() OVER w AS rn, (standard_cost IS DISTINCT FROM lag(standard_cost) OVER w OR list_price IS DISTINCT FROM lag(list_price) OVER w OR is_discontinued IS DISTINCT FROM lag(is_discontinued) OVER w) AS changed FROM r
  WINDOW w AS (PARTITION BY product_code ORDER BY extracted_at)
), v AS (
  SELECT *, CAST(extracted_at AS DATE) AS effective_date FROM m WHERE rn = 1 OR changed
  QUALIFY row_number() OVER (PARTITION BY product_code, CAST(extracted_at AS DATE) ORDER BY extracted_at DESC) = 1
)
SELECT product_code, standard_cost, list_price, is_discontinued, effective_date,
       coalesce(lead(effective_date) OVER (PARTITION BY product_code ORDER BY effective_date), DATE '9999-12-31') AS end_date,
       CASE WHEN lead(effective_date) OVER (PARTITION BY product_code ORDER BY effective_date) IS NULL THEN 'Y' ELSE 'N' END AS is_current
FROM v
