"""Operational tables: error log, alerts, audit rows, run statistics and health.

These turn tables of failures, checks and step records into log rows and
reports. Text cut to declared lengths counts Unicode characters.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.ranges import count_events_in_ranges

MASTER_PROCEDURE = "SP_MASTER_ETL"
# Declared lengths of the error-log text columns.
ERROR_LOG_LENGTHS = {"procedure_name": 100, "error_code": 20, "error_message": 1000, "error_context": 500}
STALE_HOURS = 25


def log_errors(failures: DataFrame, as_of: datetime) -> DataFrame:
    """Error-log rows for a feed of failures: text cut to declared lengths, status PENDING, a stamped note."""
    stamp = as_of.strftime("%Y-%m-%d %H:%M:%S")
    return failures.select(
        "error_id",
        *[F.substring(F.col(c), 1, n).alias(c) for c, n in ERROR_LOG_LENGTHS.items()],
        F.col("record_count").cast("long").alias("record_count"),
        "error_timestamp",
        F.lit("PENDING").alias("status"),
        F.lit(f"Logged at {stamp}").alias("notes"),
    )


def derive_alerts(checks: DataFrame) -> DataFrame:
    """Active alert rows for failed quality checks: HIGH for completeness checks, MEDIUM otherwise."""
    failed = checks.where(F.col("status") == "FAIL")
    severity = F.when(F.col("check_name") == "COMPLETENESS_CHECK", "HIGH").otherwise("MEDIUM")
    pct = F.coalesce(F.col("pass_percentage").cast("string"), F.lit("n/a"))
    return failed.select(
        "quality_id",
        F.concat(F.lit("ALERT_"), severity).alias("procedure_name"),
        F.lit("ALERT").alias("error_code"),
        F.concat_ws("", F.lit("Quality check failed: "), F.col("table_name"), F.lit(" at "), pct, F.lit("%")).alias("error_message"),
        F.concat_ws("", F.col("check_name"), F.lit(" on "), F.col("table_name"), F.lit(": "),
                    F.coalesce(F.col("records_passed").cast("string"), F.lit("?")), F.lit(" of "),
                    F.coalesce(F.col("records_checked").cast("string"), F.lit("?")), F.lit(" records passed")).alias("notes"),
        F.lit("ACTIVE").alias("status"),
        F.col("check_date").alias("alert_date"),
    )


def resolve_errors(errors: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Apply resolutions (error_id, notes, resolved_at): status RESOLVED, notes replaced, timestamp overwritten.

    Resolutions for unknown ids match nothing; applying the same resolutions
    again gives the same log.
    """
    res = resolutions.select("error_id", F.col("notes").alias("_note"), F.col("resolved_at").alias("_at")).dropDuplicates(["error_id"])
    j = errors.join(res, "error_id", "left")
    hit = F.col("_at").isNotNull()
    return j.select(
        "error_id", "procedure_name", "error_code", "error_message",
        F.when(hit, F.col("_at")).otherwise(F.col("error_timestamp")).alias("error_timestamp"),
        F.when(hit, F.lit("RESOLVED")).otherwise(F.col("status")).alias("status"),
        F.when(hit, F.col("_note")).otherwise(F.col("notes")).alias("notes"),
    )


def _master_rows(audit: DataFrame, prefix: str) -> DataFrame:
    return audit.where((F.col("procedure_name") == MASTER_PROCEDURE) & F.col("action").startswith(prefix))


def run_statistics(audit: DataFrame, errors: DataFrame) -> DataFrame:
    """One row per recorded run: staged and fact rows, errors during the run, minutes, status, next run."""
    starts = _master_rows(audit, "START_").groupBy("batch_id").agg(
        F.min_by("action", "execution_start").alias("_action"), F.min("execution_start").alias("run_time"))
    ends = _master_rows(audit, "END_").groupBy("batch_id").agg(
        F.max_by("execution_end", "execution_start").alias("run_end"), F.max_by("status", "execution_start").alias("pipeline_status"))
    tables = {"STG_CUSTOMERS": "stg_customers_loaded", "STG_ORDERS": "stg_orders_loaded",
              "STG_PRODUCTS": "stg_products_loaded", "FACT_SALES": "fact_sales_records"}
    steps = audit.where((F.col("procedure_name") != MASTER_PROCEDURE) & F.col("table_name").isin(list(tables))).groupBy("batch_id").agg(
        *[F.max(F.when(F.col("table_name") == t, F.col("records_affected"))).alias(c) for t, c in tables.items()])
    runs = starts.join(ends, "batch_id", "left")
    errs = count_events_in_ranges(errors, "error_timestamp", runs, "batch_id", "run_time", "run_end")
    out = runs.join(steps, "batch_id", "left").join(errs, "batch_id", "left")
    minutes = F.round(F.timestamp_diff("MICROSECOND", F.col("run_time"), F.col("run_end")).cast("decimal(24,0)") / F.lit(60_000_000), 2)
    return out.select(
        "batch_id",
        F.expr("substring(_action, 7)").alias("run_type"),
        "run_time",
        *[F.col(c).cast("long").alias(c) for c in tables.values() if c != "fact_sales_records"],
        F.col("fact_sales_records").cast("long").alias("fact_sales_records"),
        F.when(F.col("run_end").isNull(), F.lit(0)).otherwise(F.coalesce("events_in_range", F.lit(0))).cast("long").alias("total_errors"),
        minutes.cast("decimal(8,2)").alias("total_duration_minutes"),
        F.coalesce(F.col("pipeline_status"), F.lit("RUNNING")).alias("pipeline_status"),
        (F.to_timestamp(F.date_add(F.to_date("run_time"), 1)) + F.expr("INTERVAL 2 HOURS")).cast("timestamp_ntz").alias("next_run_date"),
    )


def health_check(audit: DataFrame, errors: DataFrame, checks: DataFrame, as_of: datetime) -> DataFrame:
    """One-row verdict: latest run and its age, pending errors of the last day, tables failing their latest check."""
    now = F.lit(as_of)
    latest = _master_rows(audit, "START_").where(F.col("execution_start") <= now).agg(
        F.max_by("batch_id", "execution_start").alias("last_batch_id"), F.max("execution_start").alias("_started"))
    ends = _master_rows(audit, "END_").select("batch_id", "status")
    last = latest.join(ends, latest["last_batch_id"] == ends["batch_id"], "left").groupBy("last_batch_id", "_started").agg(
        F.max("status").alias("last_run_status"))
    hours = F.round(F.timestamp_diff("MICROSECOND", F.col("_started"), now).cast("decimal(24,0)") / F.lit(3_600_000_000), 1).cast("decimal(10,1)")
    run_part = last.select(
        "last_batch_id", "last_run_status", hours.alias("hours_since_last_run"),
        F.when(hours > STALE_HOURS, "Y").otherwise("N").alias("stale_alert"))
    pending = errors.where((F.col("status") == "PENDING") & (F.col("error_timestamp") >= F.lit(as_of - timedelta(hours=24)))
                           & (F.col("error_timestamp") <= now)).agg(F.count(F.lit(1)).alias("pending_errors"))
    latest_check = checks.where(F.col("check_date") <= F.lit(as_of.date())).groupBy("table_name").agg(
        F.max_by("status", "quality_id").alias("_status"))
    failing = latest_check.agg(F.sum(F.when(F.col("_status") == "FAIL", 1).otherwise(0)).alias("failing_tables"))
    parts = run_part.unionByName(pending, allowMissingColumns=True).unionByName(failing, allowMissingColumns=True)
    one = parts.agg(
        F.max("last_batch_id").alias("last_batch_id"), F.max("last_run_status").alias("last_run_status"),
        F.max("hours_since_last_run").alias("hours_since_last_run"), F.max("stale_alert").alias("stale_alert"),
        F.coalesce(F.max("pending_errors"), F.lit(0)).cast("long").alias("pending_errors"),
        F.coalesce(F.max("failing_tables"), F.lit(0)).cast("long").alias("failing_tables"),
    )
    return one.select(
        "*",
        F.when((F.col("pending_errors") == 0) & (F.col("failing_tables") == 0), "HEALTHY").otherwise("UNHEALTHY").alias("health_status"),
    ).select("last_batch_id", "last_run_status", "hours_since_last_run",
             F.coalesce("stale_alert", F.lit("N")).alias("stale_alert"), "pending_errors", "failing_tables", "health_status")


def step_duration_stats(audit: DataFrame) -> DataFrame:
    """Per ETL step: executions, failures, failure rate, mean and maximum duration."""
    steps = audit.where(F.col("procedure_name") != MASTER_PROCEDURE)
    agg = steps.groupBy("procedure_name").agg(
        F.count(F.lit(1)).alias("executions"),
        F.sum(F.when(F.upper(F.col("status")) == "FAILED", 1).otherwise(0)).cast("long").alias("failures"),
        F.avg(F.col("duration_seconds").cast("double")).alias("mean_seconds"),
        F.max("duration_seconds").alias("max_seconds"),
    )
    return agg.select("procedure_name", "executions", "failures",
                      (F.col("failures") / F.col("executions")).cast("double").alias("failure_rate"),
                      "mean_seconds", "max_seconds")


def open_error_backlog(errors: DataFrame, as_of: datetime) -> DataFrame:
    """Unresolved (PENDING or ACTIVE) errors per step and code: count, oldest and its age in days."""
    st = F.upper(F.trim(F.col("status")))
    open_ = errors.where(st.isin("PENDING", "ACTIVE") & (F.col("error_timestamp") <= F.lit(as_of)))
    agg = open_.groupBy("procedure_name", "error_code").agg(
        F.count(F.lit(1)).alias("open_errors"), F.min("error_timestamp").alias("oldest_open"))
    return agg.select("procedure_name", "error_code", "open_errors", "oldest_open",
                      F.datediff(F.lit(as_of.date()), F.to_date("oldest_open")).alias("oldest_age_days"))


def latest_quality_status(checks: DataFrame) -> DataFrame:
    """Per table: latest check's status, percentage and date; failures since the last PASS; check count.

    A first aggregation (partially combined before its shuffle) finds each
    table's latest row and last PASS; a second counts the FAIL rows after it.
    """
    per_table = checks.groupBy("table_name").agg(
        F.max_by(F.struct("check_date", "status", "pass_percentage"), "quality_id").alias("_latest"),
        F.max(F.when(F.col("status") == "PASS", F.col("quality_id"))).alias("_last_pass"),
        F.count(F.lit(1)).alias("checks"),
    )
    fails = checks.join(per_table.select("table_name", "_last_pass"), "table_name").groupBy("table_name").agg(
        F.sum(F.when((F.col("status") == "FAIL") & (F.col("_last_pass").isNull() | (F.col("quality_id") > F.col("_last_pass"))), 1)
              .otherwise(0)).cast("long").alias("consecutive_failures"))
    out = per_table.join(fails, "table_name")
    return out.select(
        "table_name",
        F.col("_latest.check_date").alias("latest_check_date"),
        F.col("_latest.status").alias("latest_status"),
        F.col("_latest.pass_percentage").alias("latest_pass_percentage"),
        "consecutive_failures", F.col("checks").cast("long").alias("checks"),
    )
