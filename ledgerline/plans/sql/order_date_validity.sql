-- Each distinct order date: valid when present and not after midnight at the start of the run day (2026-01-01).
SELECT order_date,
       CASE WHEN order_date IS NOT NULL AND order_date <= TIMESTAMP '2026-01-01 00:00:00' THEN 'Y' ELSE 'N' END AS date_valid
FROM (SELECT DISTINCT order_date FROM order_headers)
