-- Per table: its latest check, and the failures after its most recent PASS.
WITH last_pass AS (
  SELECT table_name, max(quality_id) FILTER (WHERE status = 'PASS') AS pass_id, count(*) AS checks, max(quality_id) AS last_id
  FROM quality_checks GROUP BY table_name
)
SELECT q.table_name, q.check_date AS latest_check_date, q.status AS latest_status, q.pass_percentage AS latest_pass_percentage,
       (SELECT count(*) FROM quality_checks f WHERE f.table_name = q.table_name AND f.status = 'FAIL'
          AND (p.pass_id IS NULL OR f.quality_id > p.pass_id)) AS consecutive_failures,
       p.checks
FROM quality_checks q JOIN last_pass p ON q.table_name = p.table_name AND q.quality_id = p.last_id
