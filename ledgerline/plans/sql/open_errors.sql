-- Unresolved errors (PENDING or ACTIVE after trimming and upper-casing) at or before 2026-01-01, per step and code.
SELECT procedure_name, error_code, count(*) AS open_errors, min(error_timestamp) AS oldest_open,
       CAST(date_diff('day', CAST(min(error_timestamp) AS DATE), DATE '2026-01-01') AS INTEGER) AS oldest_age_days
FROM etl_errors
WHERE upper(trim(status)) IN ('PENDING', 'ACTIVE') AND error_timestamp <= TIMESTAMP '2026-01-01 00:00:00'
GROUP BY procedure_name, error_code
