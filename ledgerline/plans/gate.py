"""The gate after a run: completeness of its tables, reconciliation of its layers, and the health that follows from both.

Each check records one alert per failure in the error log that holds the run's errors too. A check of a batch that runs again
replaces what it recorded before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.context import RunContext
from ledgerline.operators import quality as Q
from ledgerline.plans import runs
from ledgerline.plans.warehouse import Warehouse


def raise_alerts(wh: Warehouse, ctx: RunContext, severity: str, failed: DataFrame, message: Column, notes: Column, source: str) -> None:
    runs.record_alerts(wh, ctx, runs.alert_rows(severity, failed.select(message.alias("error_message"), notes.alias("notes")), ctx), source)


def check_completeness(wh: Warehouse, ctx: RunContext, threshold_percent: float = 95) -> DataFrame:
    """Whether the rows of five tables have their required values; the results become data-quality records, each FAIL a HIGH alert."""
    b = ctx.batch_id
    tables = {
        "STG_CUSTOMERS": wh.batches("stg_customers", batch_id=b), "STG_ORDERS": wh.batches("stg_orders", batch_id=b),
        "STG_PRODUCTS": wh.batches("stg_products", batch_id=b), "CLEAN_CUSTOMERS": wh.current("clean_customers"),
        "FACT_SALES": wh.facts(),
    }
    recorded = runs.record_quality_checks(wh, ctx, Q.check_completeness_all(tables, threshold_percent), "COMPLETENESS_CHECK")
    raise_alerts(wh, ctx, "HIGH", recorded.where("status = 'FAIL'"),
                  F.format_string("Batch %d: %s lacks required values", F.lit(b), "table_name"),
                  F.format_string("%s of %s rows are incomplete. Look for columns that the source left empty.", "records_failed", "records_checked"),
                  "COMPLETENESS_CHECK")
    return recorded.select("table_name", "check_name", "records_checked", "records_passed", "records_failed", "pass_percentage", "status")


def reconcile_staging_clean(wh: Warehouse, ctx: RunContext) -> DataFrame:
    """Staging against clean counts; a customer difference above 5% raises a MEDIUM alert."""
    b = ctx.batch_id
    out = Q.reconcile_staging_clean(
        wh.batches("stg_customers", batch_id=b), wh.current("clean_customers"),
        wh.batches("stg_orders", batch_id=b), wh.batches("clean_orders"),
        wh.batches("stg_products", batch_id=b), wh.current("clean_products")).checkpoint()
    raise_alerts(wh, ctx, "MEDIUM", out.where("alert = 'Y'"), F.format_string("Batch %d: customers went missing in cleansing", F.lit(b)),
                  F.format_string("%s staged, %s apart from the clean layer. Look for customers without a name or id.", "staging_count", "difference"),
                  "RECONCILE_STAGING")
    return out


def reconcile_clean_reporting(wh: Warehouse, ctx: RunContext) -> DataFrame:
    """Clean orders against facts; a revenue difference above 1% raises a CRITICAL alert."""
    out = Q.reconcile_clean_reporting(wh.batches("clean_orders"), wh.facts()).checkpoint()
    raise_alerts(wh, ctx, "CRITICAL", out.where("alert = 'Y'"),
                  F.format_string("Batch %d: the sales facts miss revenue of clean orders", F.lit(ctx.batch_id)),
                  F.format_string("%s in clean orders, %s in facts. fact_rejects names the orders and why they failed.",
                                  F.col("clean_revenue").cast("string"), F.col("fact_revenue").cast("string")), "RECONCILE_REPORTING")
    return out


def run_quality_gate(wh: Warehouse, ctx: RunContext, threshold_percent: float = 95) -> DataFrame:
    """All checks of a batch with what they found, and whether the batch is healthy.

    It is unhealthy while its log holds pending errors or a table is incomplete. Reconciliation only raises alerts.
    """
    def judged(name: str, results: DataFrame, subject: Column, failed: Column, severity: str) -> DataFrame:
        return results.select(F.lit(name).alias("check_name"), subject.alias("subject"), F.when(failed, "Y").otherwise("N").alias("failed"),
                              F.when(failed, severity).alias("severity"))

    checks = reduce(DataFrame.unionByName, [
        judged("COMPLETENESS_CHECK", check_completeness(wh, ctx, threshold_percent), F.col("table_name"), F.col("status") == "FAIL", "HIGH"),
        judged("RECONCILE_STAGING_CLEAN", reconcile_staging_clean(wh, ctx), F.col("entity"), F.col("alert") == "Y", "MEDIUM"),
        judged("RECONCILE_CLEAN_REPORTING", reconcile_clean_reporting(wh, ctx), F.lit("FACT_SALES"), F.col("alert") == "Y", "CRITICAL"),
    ])
    log = wh.batches("error_log", batch_id=ctx.batch_id).agg(
        F.count_if((F.col("error_code") == "ALERT") & (F.col("status") == "ACTIVE")).alias("active_alerts"),
        F.count_if(F.col("status") == "PENDING").alias("pending_errors"))
    incomplete = checks.agg(F.count_if((F.col("check_name") == "COMPLETENESS_CHECK") & (F.col("failed") == "Y")).alias("incomplete"))
    verdict = log.crossJoin(incomplete).select(  # one row each
        "active_alerts", "pending_errors",
        F.when((F.col("pending_errors") == 0) & (F.col("incomplete") == 0), "HEALTHY").otherwise("UNHEALTHY").alias("health_status"))
    return checks.crossJoin(F.broadcast(verdict))
