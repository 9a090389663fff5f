-- Each distinct order-line quantity: valid when present and not zero.
SELECT quantity, CASE WHEN quantity IS NOT NULL AND quantity <> 0 THEN 'Y' ELSE 'N' END AS value_valid
FROM (SELECT DISTINCT quantity FROM order_lines)
