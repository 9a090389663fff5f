-- The failure feed as error-log rows: text cut to declared lengths, status PENDING, a note stamped with the run time.
SELECT error_id, substr(procedure_name, 1, 100) AS procedure_name, substr(error_code, 1, 20) AS error_code,
       substr(error_message, 1, 1000) AS error_message, substr(error_context, 1, 500) AS error_context,
       record_count, error_timestamp, 'PENDING' AS status, 'Logged at 2026-01-01 00:00:00' AS notes
FROM etl_errors
