"""Repeating a batch after a night on which a source failed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.context import RunContext
from ledgerline.plans import runs
from ledgerline.plans.warehouse import Warehouse


def loaded_tables(wh: Warehouse, ctx: RunContext) -> dict[str, int]:
    """How many rows each table of a full run holds: of this batch in staging and clean orders, else all current ones."""
    b = ctx.batch_id
    counts = {t.upper(): wh.batches(t, batch_id=b).count() for t in ("stg_customers", "stg_products", "stg_orders", "clean_orders")}
    counts |= {t.upper(): wh.current(t).count() for t in ("clean_customers", "clean_products", "dim_customer", "dim_product", "agg_daily_sales")}
    return counts | {"FACT_SALES": wh.fact_count()}


def run_attempts(spark: SparkSession, source_dirs: list[str | tuple[str, ...]], wh: Warehouse, ctx: RunContext, all_desks: bool = False) -> DataFrame:
    """Run one batch once for each state of its sources (a folder, or several), and report what every attempt left behind.

    An attempt goes on without a customer source that can't be read and logs it. The next one replaces the batch's rows, audit rows
    and errors, so the warehouse ends as if only the last attempt had run.
    """
    report = []
    for attempt, source_dir in enumerate(source_dirs, 1):
        run = runs.run_full_etl(spark, source_dir, wh, ctx, all_desks=all_desks).first()
        status = {r["table_name"]: r["status"] for r in wh.batches("audit_log", batch_id=ctx.batch_id).where("table_name is not null").collect()}
        failed = wh.batches("error_log", batch_id=ctx.batch_id).where(F.col("error_context").startswith(runs.FAILED_SOURCE)).count()
        report += [(attempt, table, rows, status.get(table), run["pipeline_status"], failed) for table, rows in loaded_tables(wh, ctx).items()]
    return spark.createDataFrame(
        report, "attempt int, table_name string, row_count bigint, load_status string, run_status string, logged_errors bigint")
