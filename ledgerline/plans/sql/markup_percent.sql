-- Markup of list price over standard cost per distinct price pair, in integer hundredths so that
-- halves round away from zero exactly; floored at 0, and 0 for NULLs, zero cost or 1000% and more.
WITH p AS (
  SELECT DISTINCT standard_cost, list_price FROM product_master
), m AS (
  SELECT standard_cost, list_price,
         CAST(round(standard_cost * 100) AS HUGEINT) AS c,
         CAST(round((list_price - standard_cost) * 1000000) AS HUGEINT) AS num
  FROM p
), r AS (
  SELECT standard_cost, list_price,
         CASE WHEN c IS NULL OR num IS NULL OR c = 0 THEN NULL
              ELSE sign(num) * sign(c) * ((2 * abs(num) + abs(c)) // (2 * abs(c))) END AS hundredths
  FROM m
)
SELECT standard_cost, list_price,
       CAST(CASE WHEN hundredths IS NULL OR hundredths < 0 OR hundredths >= 100000 THEN 0
                 ELSE hundredths / 100.0 END AS DECIMAL(5,2)) AS profit_percent
FROM r
