-- The error log after resolving every TIMEOUT error as of 2026-01-01 with the note 'retried'.
SELECT error_id, procedure_name, error_code, error_message,
       CASE WHEN error_code = 'TIMEOUT' THEN TIMESTAMP '2026-01-01 00:00:00' ELSE error_timestamp END AS error_timestamp,
       CASE WHEN error_code = 'TIMEOUT' THEN 'RESOLVED' ELSE status END AS status,
       CASE WHEN error_code = 'TIMEOUT' THEN 'retried' ELSE notes END AS notes
FROM etl_errors
