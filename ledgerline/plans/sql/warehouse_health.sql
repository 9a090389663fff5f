-- Health verdict as of 2026-01-01: latest run and its age, pending errors of the last day, tables failing their latest check.
WITH latest AS (
  SELECT batch_id, execution_start FROM etl_audit
  WHERE procedure_name = 'SP_MASTER_ETL' AND action LIKE 'START\_%' ESCAPE '\' AND execution_start <= TIMESTAMP '2026-01-01 00:00:00'
  ORDER BY execution_start DESC LIMIT 1
), run AS (
  SELECT l.batch_id AS last_batch_id,
         (SELECT max(status) FROM etl_audit a WHERE a.procedure_name = 'SP_MASTER_ETL' AND a.action LIKE 'END\_%' ESCAPE '\'
            AND a.batch_id = l.batch_id) AS last_run_status,
         CAST(round(CAST(epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(l.execution_start) AS DECIMAL(24,0)) / 3600000000, 1)
              AS DECIMAL(10,1)) AS hours_since_last_run
  FROM latest l
), pending AS (
  SELECT count(*) AS pending_errors FROM etl_errors
  WHERE status = 'PENDING' AND error_timestamp BETWEEN TIMESTAMP '2025-12-31 00:00:00' AND TIMESTAMP '2026-01-01 00:00:00'
), failing AS (
  SELECT count(*) AS failing_tables FROM (
    SELECT table_name, arg_max(status, quality_id) AS status FROM quality_checks
    WHERE check_date <= DATE '2026-01-01' GROUP BY table_name) WHERE status = 'FAIL'
)
SELECT r.last_batch_id, r.last_run_status, r.hours_since_last_run,
       CASE WHEN r.hours_since_last_run > 25 THEN 'Y' ELSE 'N' END AS stale_alert,
       p.pending_errors, f.failing_tables,
       CASE WHEN p.pending_errors = 0 AND f.failing_tables = 0 THEN 'HEALTHY' ELSE 'UNHEALTHY' END AS health_status
FROM pending p CROSS JOIN failing f LEFT JOIN run r ON TRUE
