-- One row per recorded run: staged and fact rows, errors during the run, minutes, status and the next 02:00 run.
WITH starts AS (
  SELECT batch_id, arg_min(action, execution_start) AS action, min(execution_start) AS run_time
  FROM etl_audit WHERE procedure_name = 'SP_MASTER_ETL' AND action LIKE 'START\_%' ESCAPE '\' GROUP BY batch_id
), ends AS (
  SELECT batch_id, arg_max(execution_end, execution_start) AS run_end, arg_max(status, execution_start) AS status
  FROM etl_audit WHERE procedure_name = 'SP_MASTER_ETL' AND action LIKE 'END\_%' ESCAPE '\' GROUP BY batch_id
), steps AS (
  SELECT batch_id,
         max(records_affected) FILTER (WHERE table_name = 'STG_CUSTOMERS') AS stg_customers_loaded,
         max(records_affected) FILTER (WHERE table_name = 'STG_ORDERS') AS stg_orders_loaded,
         max(records_affected) FILTER (WHERE table_name = 'STG_PRODUCTS') AS stg_products_loaded,
         max(records_affected) FILTER (WHERE table_name = 'FACT_SALES') AS fact_sales_records
  FROM etl_audit WHERE procedure_name <> 'SP_MASTER_ETL' GROUP BY batch_id
)
SELECT s.batch_id, substr(s.action, 7) AS run_type, s.run_time,
       st.stg_customers_loaded, st.stg_orders_loaded, st.stg_products_loaded, st.fact_sales_records,
       CASE WHEN e.run_end IS NULL THEN 0
            ELSE (SELECT count(*) FROM etl_errors x WHERE x.error_timestamp BETWEEN s.run_time AND e.run_end) END AS total_errors,
       CAST(round(CAST(epoch_us(e.run_end) - epoch_us(s.run_time) AS DECIMAL(24,0)) / 60000000, 2) AS DECIMAL(8,2)) AS total_duration_minutes,
       coalesce(e.status, 'RUNNING') AS pipeline_status,
       CAST(CAST(s.run_time AS DATE) + INTERVAL 1 DAY + INTERVAL 2 HOUR AS TIMESTAMP) AS next_run_date
FROM starts s LEFT JOIN ends e USING (batch_id) LEFT JOIN steps st USING (batch_id)
