-- Each distinct order date and the yyyymmdd key of its day within the 2020-2030 calendar, else -1.
SELECT order_date,
       CAST(CASE WHEN order_date IS NOT NULL AND year(order_date) BETWEEN 2020 AND 2030
                 THEN CAST(strftime(order_date, '%Y%m%d') AS BIGINT) ELSE -1 END AS BIGINT) AS date_sk
FROM (SELECT DISTINCT order_date FROM order_headers)
