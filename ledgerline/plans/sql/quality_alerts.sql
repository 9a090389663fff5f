-- Active alert rows for failed quality checks: HIGH for completeness checks, MEDIUM otherwise.
SELECT quality_id,
       'ALERT_' || CASE WHEN check_name = 'COMPLETENESS_CHECK' THEN 'HIGH' ELSE 'MEDIUM' END AS procedure_name,
       'ALERT' AS error_code,
       'Quality check failed: ' || coalesce(table_name, '') || ' at ' || coalesce(CAST(pass_percentage AS VARCHAR), 'n/a') || '%' AS error_message,
       coalesce(check_name, '') || ' on ' || coalesce(table_name, '') || ': ' || coalesce(CAST(records_passed AS VARCHAR), '?') || ' of '
         || coalesce(CAST(records_checked AS VARCHAR), '?') || ' records passed' AS notes,
       'ACTIVE' AS status, check_date AS alert_date
FROM quality_checks WHERE status = 'FAIL'
