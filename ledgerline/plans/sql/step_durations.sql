-- Per ETL step (all but the master procedure): executions, failures, failure rate, mean and maximum duration.
SELECT procedure_name,
       count(*) AS executions,
       count(*) FILTER (WHERE upper(status) = 'FAILED') AS failures,
       CAST(count(*) FILTER (WHERE upper(status) = 'FAILED') AS DOUBLE) / count(*) AS failure_rate,
       avg(CAST(duration_seconds AS DOUBLE)) AS mean_seconds,
       max(duration_seconds) AS max_seconds
FROM etl_audit
WHERE procedure_name <> 'SP_MASTER_ETL'
GROUP BY procedure_name
