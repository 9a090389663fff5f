-- Each distinct (cost, list price) pair: valid when 0 < cost < price and the markup, rounded to
-- hundredths of a percent (halves away from zero), is at least 10 and below 1000.
WITH p AS (
  SELECT DISTINCT standard_cost, list_price FROM product_master
), m AS (
  SELECT standard_cost, list_price,
         CAST(round(standard_cost * 100) AS HUGEINT) AS c,
         CAST(round((list_price - standard_cost) * 1000000) AS HUGEINT) AS num
  FROM p
)
SELECT standard_cost, list_price,
       CASE WHEN standard_cost > 0 AND standard_cost < list_price
                 AND (2 * num + c) // (2 * c) >= 1000
                 AND (2 * num + c) // (2 * c) < 100000 THEN 'Y' ELSE 'N' END AS pricing_valid
FROM m
