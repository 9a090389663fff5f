"""Warehouse runs: staging, cleansing, reporting and the master run.

Each run is a plain composition of the operators that writes its tables into
a ``Warehouse`` and records one audit row per table load and one error-log
row per failure. A failed step fails its phase; later phases are skipped.
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.context import RunContext
from ledgerline.operators import aggregates as A
from ledgerline.operators import cleansing as C
from ledgerline.operators import dimensions as W
from ledgerline.operators import facts as FX
from ledgerline.operators import history as H
from ledgerline.operators import staging as S
from ledgerline.operators.oplog import ERROR_LOG_LENGTHS
from ledgerline.operators.orders import kept_lines
from ledgerline.plans.warehouse import Warehouse
from ledgerline.sources.extracts import Extracts, latest_per_key
from ledgerline.sources.sinks import SNAPSHOT_TABLES, snapshot_of

STAGING_REPORT = "table_name string, rows_loaded bigint, status string, batch_id bigint"
CLEANSING_REPORT = "table_name string, rows_written bigint, status string"
REPORTING_REPORT = "table_name string, row_count bigint"


def _now() -> datetime:
    return datetime.now().replace(tzinfo=None)


@dataclass
class RunLog:
    """Audit and error records a run collects, written once per phase."""

    ctx: RunContext
    audit: list = field(default_factory=list)
    errors: list = field(default_factory=list)

    def step(self, procedure: str, action: str, table: str, rows, start: datetime, status: str = "SUCCESS") -> None:
        end = _now()
        self.audit.append((procedure, action, table, None if rows is None else int(rows), start, end,
                           round((end - start).total_seconds(), 3), status, self.ctx.user, self.ctx.batch_id))

    def error(self, procedure: str, exc: BaseException, context: str, records=None) -> None:
        msg = f"{type(exc).__name__}: {exc}"
        self.errors.append((procedure[: ERROR_LOG_LENGTHS["procedure_name"]], type(exc).__name__[: ERROR_LOG_LENGTHS["error_code"]],
                            msg[: ERROR_LOG_LENGTHS["error_message"]], context[: ERROR_LOG_LENGTHS["error_context"]],
                            records, _now(), "PENDING", None, self.ctx.user))

    def flush(self, wh: Warehouse, source: str, whole_batch: bool = False) -> None:
        """Write the audit and error rows in place of those that ``source``, or with ``whole_batch`` anyone, wrote for this batch."""
        audit = wh.spark.createDataFrame(
            [(i, *r) for i, r in enumerate(self.audit, 1)],
            "audit_id bigint, procedure_name string, action string, table_name string, records_affected bigint, "
            "execution_start timestamp_ntz, execution_end timestamp_ntz, duration_seconds double, status string, created_by string, batch_id bigint")
        audit = audit.withColumn("duration_seconds", F.col("duration_seconds").cast("decimal(18,3)"))
        wh.write_log("audit_log", audit, self.ctx.batch_id, source, whole_batch)
        errors = wh.spark.createDataFrame(
            [(i, *r) for i, r in enumerate(self.errors, 1)],
            "error_id bigint, procedure_name string, error_code string, error_message string, error_context string, "
            "record_count bigint, error_timestamp timestamp_ntz, status string, notes string, created_by string")
        wh.write_log("error_log", errors, self.ctx.batch_id, source, whole_batch)


@contextmanager
def phase_log(wh: Warehouse, ctx: RunContext, phase: str):
    """The log of a phase that runs on its own, written when the phase ends, also if it fails."""
    log = RunLog(ctx)
    try:
        yield log
    except Exception as exc:
        log.error(phase, exc, "Phase stopped")
        raise
    finally:
        log.flush(wh, phase)


# ---- staging -----------------------------------------------------------------

STAGED = ("STG_CUSTOMERS", "STG_PRODUCTS", "STG_ORDERS")
CLEANSED = ("CLEAN_CUSTOMERS", "CLEAN_PRODUCTS", "CLEAN_ORDERS")
FAILED_SOURCE = "Loading from"  # how the context of an error begins that names the source at fault


def run_staging(spark: SparkSession, source_dir: str, wh: Warehouse, ctx: RunContext, visible_until: datetime | None = None,
                tables: tuple = STAGED) -> DataFrame:
    """Stage customers (both sources), products and the order window under one batch id, or only some of ``tables``.

    A source that cannot be read is logged and its target reports FAILED with
    0 rows; one failed customer source still loads the other (PARTIAL).
    """
    with phase_log(wh, ctx, "STAGING") as log:
        return _stage(Extracts(spark, source_dir, visible_until), wh, ctx, log, tables)


def load_customers(ex: Extracts, wh: Warehouse, ctx: RunContext, log: RunLog, names: tuple = ("crm_accounts", "erp_customers")) -> tuple:
    """Stage the customers of the sources that can be read."""
    def write(sources: dict) -> int:
        return wh.write_batch("stg_customers", S.stage_customers(sources.get("crm_accounts"), sources.get("erp_customers"), ctx), ctx.batch_id)

    return _load("STG_CUSTOMERS", "SP_LOAD_STAGING_CUSTOMERS", ex, names, write, log, any_source=True)


def _stage(ex: Extracts, wh: Warehouse, ctx: RunContext, log: RunLog, tables: tuple = STAGED) -> DataFrame:
    b = ctx.batch_id

    def products(sources: dict) -> int:
        return wh.write_batch("stg_products", S.stage_products(sources["product_master"], ctx), b)

    def orders(sources: dict) -> int:
        staged, quarantined = S.stage_orders_with_quarantine(sources["order_headers"], sources["order_lines"], ctx, materialize=True)
        wh.write_batch("stg_orders_quarantine", quarantined, b)
        return wh.write_batch("stg_orders", staged, b)

    loads = {
        "STG_CUSTOMERS": lambda: load_customers(ex, wh, ctx, log),
        "STG_PRODUCTS": lambda: _load("STG_PRODUCTS", "SP_LOAD_STAGING_PRODUCTS", ex, ("product_master",), products, log),
        "STG_ORDERS": lambda: _load("STG_ORDERS", "SP_LOAD_STAGING_ORDERS", ex, ("order_headers", "order_lines"), orders, log),
    }
    return ex.spark.createDataFrame([load() for table, load in loads.items() if table in tables], STAGING_REPORT)


def _load(table: str, procedure: str, ex: Extracts, names: tuple, write, log: RunLog, any_source: bool = False) -> tuple:
    """Fill a staging table with ``write`` from the extracts ``names`` and report on it.

    Only after a failure, each extract is read to its end to tell which ones are at fault. With ``any_source``, the
    others are then loaded without them.
    """
    start = _now()
    rows, status = 0, "FAILED"
    try:
        rows, status = write({name: ex.table(name) for name in names}), "SUCCESS"
    except Exception as failure:
        readable = {}
        for name in names:
            try:
                ex.table(name).write.format("noop").mode("overwrite").save()
                readable[name] = ex.table(name)
            except Exception as exc:
                log.error(procedure, exc, f"{FAILED_SOURCE} {name}")
        if len(readable) == len(names):
            log.error(procedure, failure, f"Loading {table}")
        elif readable and any_source:
            try:
                rows, status = write(readable), "PARTIAL"
            except Exception as exc:
                log.error(procedure, exc, f"Loading {table}")
    log.step(procedure, "INSERT", table, rows, start, status)
    return table, rows, status, log.ctx.batch_id


# ---- cleansing ---------------------------------------------------------------

def run_cleansing(spark: SparkSession, wh: Warehouse, ctx: RunContext, match_status: bool = True, tables: tuple = CLEANSED) -> DataFrame:
    """Cleanse the staged batch into the clean layer, or only into some of ``tables``, stopping at the first failed step.

    Clean customers and products are upserted on their business key; the
    batch's clean orders replace that batch's partition. A batch that was
    never staged is an error.
    """
    with phase_log(wh, ctx, "CLEANSING") as log:
        return _cleanse(spark, wh, ctx, log, match_status, tables)


def _cleanse(spark: SparkSession, wh: Warehouse, ctx: RunContext, log: RunLog, match_status: bool = True, tables: tuple = CLEANSED) -> DataFrame:
    b = ctx.batch_id
    if not any(wh.has_batch(t, b) for t in ("stg_customers", "stg_products", "stg_orders")):
        raise ValueError(f"batch {b} has not been staged")
    report, failed = [], False

    def step(table: str, fn) -> None:
        nonlocal failed
        if failed:
            report.append((table, 0, "SKIPPED"))
            return
        start = _now()
        try:
            rows = fn()
            log.step("SP_CLEANSE_ALL", "INSERT", table, rows, start)
            report.append((table, rows, "SUCCESS"))
        except Exception as exc:  # a failed step is logged and stops the phase
            failed = True
            log.error("SP_CLEANSE_ALL", exc, f"Cleansing {table}")
            log.step("SP_CLEANSE_ALL", "INSERT", table, None, start, "FAILED")
            report.append((table, 0, "FAILED"))

    def customers() -> int:
        stg = wh.batches("stg_customers", batch_id=b)
        existing = wh.previous("clean_customers", b)
        batch = C.build_clean_customers(C.cleanse_customers(stg), existing)
        table = C.upsert(existing, batch, "source_customer_id")
        return int(wh.write_version("clean_customers", table, b, extra_metrics={"batch_rows": F.sum(F.when(F.col("batch_id") == b, 1).otherwise(0))})["batch_rows"] or 0)

    def products() -> int:
        stg = wh.batches("stg_products", batch_id=b)
        existing = wh.previous("clean_products", b)
        batch = C.build_clean_products(C.cleanse_products(stg), existing)
        table = C.upsert(existing, batch, "source_product_id")
        return int(wh.write_version("clean_products", table, b, extra_metrics={"batch_rows": F.sum(F.when(F.col("batch_id") == b, 1).otherwise(0))})["batch_rows"] or 0)

    def orders() -> int:
        stg = wh.batches("stg_orders", batch_id=b)
        customers_now = wh.version("clean_customers", b)
        prior = wh.batches("clean_orders", before=b)
        others = wh.batches("clean_orders").where(F.col("batch_id") != b)
        top = others.agg(F.coalesce(F.max("clean_order_id"), F.lit(0))).first()[0]
        clean, quarantined = C.build_clean_orders(C.cleanse_orders(stg), customers_now, prior, match_status=match_status, last_key=top)
        wh.write_batch("clean_orders_quarantine", quarantined, b)
        return wh.write_batch("clean_orders", clean, b)

    for table, fill in zip(CLEANSED, (customers, products, orders)):
        if table in tables:
            step(table, fill)
    return spark.createDataFrame(report, CLEANSING_REPORT)


# ---- reporting ---------------------------------------------------------------

def latest_order_rows(clean_orders: DataFrame) -> DataFrame:
    """Each order's latest non-duplicate clean row (greatest batch, then clean key)."""
    rows = clean_orders.where(F.col("is_duplicate") == "N")
    return latest_per_key(rows, ["source_order_id"], [F.col("batch_id").desc(), F.col("clean_order_id").desc()])


def run_reporting(spark: SparkSession, wh: Warehouse, ctx: RunContext) -> DataFrame:
    """Calendar, customer and product dimensions, sales facts and the daily aggregate from the clean layer.

    Facts of every order the batch loaded are replaced by the fact of its
    latest non-duplicate clean row (or removed when it is no longer
    eligible), so running the same batch twice changes nothing, and running
    an older one again leaves what newer batches loaded.
    """
    with phase_log(wh, ctx, "REPORTING") as log:
        return _report(spark, wh, ctx, log)


def _report(spark: SparkSession, wh: Warehouse, ctx: RunContext, log: RunLog) -> DataFrame:
    b = ctx.batch_id
    report = []

    dim_date = W.build_dim_date(spark, ctx.calendar_start_year, ctx.calendar_end_year)
    rows = wh.write_version("dim_date", dim_date, b)["rows"]
    report.append(("DIM_DATE", rows))
    dim_date = wh.version("dim_date", b)

    clean_customers = wh.current("clean_customers", upto=b)
    clean_products = wh.current("clean_products", upto=b)
    batch_orders = wh.batches("clean_orders", batch_id=b)

    start = _now()
    batch_customers = clean_customers.where(F.col("batch_id") == b)
    lifetime = W.customer_lifetime_metrics(batch_customers, batch_orders)
    dim_c = W.merge_dim_customer(wh.previous("dim_customer", b), W.dim_customer_source(batch_customers, lifetime), ctx.as_of)
    m = wh.write_version("dim_customer", dim_c, b, extra_metrics=_merge_metrics(dim_c), drop=("_change",))
    log.step("SP_BUILD_DIM_CUSTOMER", "MERGE", "DIM_CUSTOMER", m["changed"], start)
    report.append(("DIM_CUSTOMER", m["current"]))

    report.append(("DIM_PRODUCT", load_dim_product(wh, clean_products.where(F.col("batch_id") == b), ctx, log)))

    start = _now()
    loaded = batch_orders.select(F.col("source_order_id").alias("order_id")).distinct()
    latest = latest_order_rows(wh.batches("clean_orders")).join(
        loaded.withColumnRenamed("order_id", "source_order_id"), "source_order_id", "left_semi")
    cand = FX.fact_candidates(latest, wh.current("dim_customer"), wh.current("dim_product"), dim_date)
    days, rows = load_facts(wh, loaded, cand, b)
    log.step("SP_BUILD_FACT_SALES", "INSERT", "FACT_SALES", rows, start)
    report.append(("FACT_SALES", wh.fact_count()))

    start = _now()
    rows, changed = refresh_daily_sales(wh, days, dim_date, b)
    log.step("SP_BUILD_AGG_DAILY_SALES", "MERGE", "AGG_DAILY_SALES", changed, start)
    report.append(("AGG_DAILY_SALES", rows))
    return spark.createDataFrame(report, REPORTING_REPORT)


def load_dim_product(wh: Warehouse, clean_products: DataFrame, ctx: RunContext, log: RunLog) -> int:
    """Merge a batch's products into the dimension; its audit row counts inserts and real updates. Returns the current rows."""
    start = _now()
    merged = W.merge_dim_product(wh.previous("dim_product", ctx.batch_id), W.dim_product_source(clean_products), ctx.as_of)
    m = wh.write_version("dim_product", merged, ctx.batch_id, extra_metrics=_merge_metrics(merged), drop=("_change",))
    log.step("SP_BUILD_DIM_PRODUCT", "MERGE", "DIM_PRODUCT", m["changed"], start)
    return m["current"]


def load_facts(wh: Warehouse, orders: DataFrame, candidates: DataFrame, run_id: int) -> tuple[list, int]:
    """Replace the facts of ``orders`` and keep the candidates that cannot load; returns the days touched and the facts written."""
    candidates = candidates.checkpoint()  # facts and rejects both come from them
    new_facts = FX.build_fact_sales(candidates, wh.last_fact_key()).checkpoint()
    days = wh.replace_facts(orders, new_facts, run_id)
    wh.write_version("fact_rejects", FX.fact_rejects(candidates), run_id)
    return days, new_facts.count()


def refresh_daily_sales(wh: Warehouse, days: list, dim_date: DataFrame, run_id: int) -> tuple[int, int]:
    """Bring the daily totals of ``days`` in line with the facts; returns how many days there are and how many changed.

    The newest totals are the ones in use, also when an older batch runs again.
    """
    newest = wh.latest_run("agg_daily_sales")
    before = wh.version("agg_daily_sales", newest)
    fresh = A.agg_daily_sales(wh.facts(days), dim_date).checkpoint()
    changed = (fresh if before is None else fresh.join(before, fresh.columns, "left_anti")).count()
    m = wh.write_version("agg_daily_sales", A.merge_daily_sales(before, fresh).checkpoint(), max(run_id, newest or run_id))
    return m["rows"], changed


def _merge_metrics(df: DataFrame) -> dict:
    return {
        "changed": F.sum(F.when(F.col("_change").isNotNull(), 1).otherwise(0)),
        "current": F.sum(F.when(F.col("is_current") == "Y", 1).otherwise(0)),
    }


# ---- master run --------------------------------------------------------------

RUN_STATISTICS = (
    "batch_id bigint, run_type string, stg_customers_loaded bigint, stg_orders_loaded bigint, stg_products_loaded bigint, "
    "clean_customers_transformed bigint, clean_orders_transformed bigint, clean_products_transformed bigint, "
    "fact_sales_records bigint, dim_customer_records bigint, dim_product_records bigint, total_errors bigint, "
    "pipeline_status string, next_run_date timestamp_ntz"
)


def run_full_etl(spark: SparkSession, source_dir: str | tuple[str, ...], wh: Warehouse, ctx: RunContext,
                 visible_until: datetime | None = None, all_desks: bool = False) -> DataFrame:
    """Staging, then cleansing, then reporting; later phases are skipped after a failed phase.

    Records one run-statistics row and the run's audit and error rows.
    SUCCESS when no phase fails, FAILURE when staging fails, else PARTIAL.
    """
    log = RunLog(ctx)
    start = _now()
    log.step("SP_MASTER_ETL", f"START_{ctx.run_type}", None, None, start, "RUNNING")
    stg = {r["table_name"]: r for r in _stage(Extracts(spark, source_dir, visible_until, all_desks), wh, ctx, log).collect()}
    counts = {k: 0 for k in ["stg_customers_loaded", "stg_orders_loaded", "stg_products_loaded", "clean_customers_transformed",
                             "clean_orders_transformed", "clean_products_transformed", "fact_sales_records",
                             "dim_customer_records", "dim_product_records"]}
    counts["stg_customers_loaded"] = stg["STG_CUSTOMERS"]["rows_loaded"]
    counts["stg_orders_loaded"] = stg["STG_ORDERS"]["rows_loaded"]
    counts["stg_products_loaded"] = stg["STG_PRODUCTS"]["rows_loaded"]
    staging_failed = any(r["status"] == "FAILED" for r in stg.values())
    partial = any(r["status"] == "PARTIAL" for r in stg.values())
    status = "FAILURE" if staging_failed else None
    if status is None:
        try:
            cl = {r["table_name"]: r for r in _cleanse(spark, wh, ctx, log).collect()}
            counts["clean_customers_transformed"] = cl["CLEAN_CUSTOMERS"]["rows_written"]
            counts["clean_products_transformed"] = cl["CLEAN_PRODUCTS"]["rows_written"]
            counts["clean_orders_transformed"] = cl["CLEAN_ORDERS"]["rows_written"]
            cleansing_failed = any(r["status"] != "SUCCESS" for r in cl.values())
        except Exception as exc:  # a failed phase is logged; later phases are skipped
            log.error("SP_CLEANSE_ALL", exc, "Cleansing phase")
            cleansing_failed = True
        if cleansing_failed:
            status = "PARTIAL"
        else:
            try:
                rp = {r["table_name"]: r for r in _report(spark, wh, ctx, log).collect()}
                counts["fact_sales_records"] = rp["FACT_SALES"]["row_count"]
                counts["dim_customer_records"] = rp["DIM_CUSTOMER"]["row_count"]
                counts["dim_product_records"] = rp["DIM_PRODUCT"]["row_count"]
                status = "PARTIAL" if partial else "SUCCESS"
            except Exception as exc:  # a failed phase is logged and makes the run PARTIAL
                log.error("SP_BUILD_REPORTING_LAYER", exc, "Reporting phase")
                status = "PARTIAL"
    log.step("SP_MASTER_ETL", f"END_{ctx.run_type}", None, None, start, status)
    row = (ctx.batch_id, ctx.run_type, *counts.values(), len(log.errors), status, ctx.next_run)
    stats = spark.createDataFrame([row], RUN_STATISTICS)
    wh.write_batch("run_statistics", stats, ctx.batch_id)
    log.flush(wh, "RUN", whole_batch=True)
    return wh.batches("run_statistics", batch_id=ctx.batch_id).select(*[c.split()[0] for c in RUN_STATISTICS.split(", ")])


# ---- history, replay and restore ---------------------------------------------------

def run_sales_history(ex: Extracts, wh: Warehouse, ctx: RunContext) -> DataFrame:
    """Write the customer and product versions, each with a key that later runs keep, and the sales fact of the whole history."""
    b = ctx.batch_id
    for table, versions, key, surrogate in (
            ("customer_versions", H.customer_versions(ex.crm_accounts, ex.erp_customers), "customer_id", "customer_sk"),
            ("product_versions", H.product_versions(ex.product_master), "product_code", "product_sk")):
        wh.write_version(table, H.with_version_keys(versions, wh.previous(table, b), key, surrogate), b)
    lines = kept_lines(ex.order_headers, ex.order_lines)
    wh.write_version("fact_sales_history", H.sales_history(lines, wh.version("customer_versions", b), wh.version("product_versions", b)), b)
    return wh.version("fact_sales_history", b)


def replay_rejects(wh: Warehouse, ctx: RunContext) -> DataFrame:
    """Try every order again that a run rejected, with the dimensions as they now stand, and load the facts that were missing.

    One row per order whose latest clean row still counts as a sale. Orders that have a fact already keep it, so a second
    replay changes nothing. What stays rejected is kept in ``open_rejects``.
    """
    b = ctx.batch_id
    rejects = wh.history("fact_rejects").groupBy("order_id").agg(F.min_by("reason", "run_id").alias("first_reason"))
    orders = latest_order_rows(wh.batches("clean_orders").join(rejects.select(F.col("order_id").alias("source_order_id")), "source_order_id", "left_semi"))
    # An order whose customer was unknown when it was cleansed finds it by the source's id
    orders = orders.withColumn("clean_customer_id", F.coalesce("clean_customer_id", F.when(F.col("source_customer_id").isNotNull(), F.lit(0))))
    dim_date = wh.current("dim_date")
    tried = FX.fact_candidates(orders, wh.current("dim_customer"), wh.current("dim_product"), dim_date).join(rejects, "order_id").checkpoint()
    loaded = wh.facts_of(tried.select("order_id")).select("order_id").distinct().withColumn("loaded", F.lit(True)).checkpoint()
    missing = tried.join(loaded, "order_id", "left_anti").drop("first_reason")
    new_facts = FX.build_fact_sales(missing, wh.last_fact_key()).checkpoint()
    if not new_facts.isEmpty():
        days = wh.replace_facts(new_facts.select("order_id"), new_facts, b)
        refresh_daily_sales(wh, days, dim_date, b)
    reason = F.when(F.col("loaded").isNull(), F.col("reason"))
    result = tried.join(loaded, "order_id", "left").select(
        "order_id", "customer_id", "product_id", F.col("load_date").alias("order_date"), "first_reason",
        F.when(reason.isNull(), "LOADED").otherwise("REJECTED").alias("outcome"), reason.alias("reason")).checkpoint()
    wh.write_version("open_rejects", result.where("outcome = 'REJECTED'").drop("outcome"), b)
    return result


def restore_reporting_tables(wh: Warehouse, taken: datetime) -> DataFrame:
    """Put the sales fact and both dimensions back to the snapshot of ``taken``, and the daily totals in line with the facts.

    Nothing is replaced before all three copies are found whole and the new daily totals are computed. Every write replaces whole
    partitions by the same rows however often it runs, so a restore that was interrupted is completed by running it again.
    """
    copies = {name: snapshot_of(wh.spark, name, wh.root, taken) for name in SNAPSHOT_TABLES}
    dim_date = wh.current("dim_date")
    facts = copies["FACT_SALES"][1]
    daily = A.agg_daily_sales(facts, dim_date).checkpoint()
    report = []
    days = wh.days_with_facts().unionByName(facts.select(F.col("load_date").alias("day"))).distinct().checkpoint()
    before = wh.fact_count()
    wh.rewrite_fact_days(facts, days)
    report.append(("FACT_SALES", copies["FACT_SALES"][0], before, wh.fact_count()))
    for name, rows in (("DIM_CUSTOMER", copies["DIM_CUSTOMER"]), ("DIM_PRODUCT", copies["DIM_PRODUCT"]), ("AGG_DAILY_SALES", (None, daily))):
        table = name.lower()
        before = wh.current(table).count()
        report.append((name, rows[0], before, wh.write_version(table, rows[1], wh.latest_run(table))["rows"]))
    return wh.spark.createDataFrame(report, "table_name string, snapshot_name string, rows_before bigint, rows_restored bigint")


# ---- quality records and alerts ----------------------------------------------------

ALERT_COLUMNS = ["procedure_name", "error_code", "error_message", "error_context", "record_count", "error_timestamp",
                 "status", "notes", "created_by"]


def alert_rows(severity: str, subject: DataFrame, ctx: RunContext) -> DataFrame:
    """Error-log rows for alerts: ``subject`` holds ``error_message`` (the subject) and ``notes`` (the body)."""
    return subject.select(
        F.lit(f"ALERT_{severity}").alias("procedure_name"), F.lit("ALERT").alias("error_code"), "error_message",
        F.lit(None).cast("string").alias("error_context"), F.lit(None).cast("long").alias("record_count"),
        F.lit(ctx.as_of).alias("error_timestamp"), F.lit("ACTIVE").alias("status"), "notes", F.lit(ctx.user).alias("created_by"))


def record_alerts(wh: Warehouse, ctx: RunContext, alerts: DataFrame, source: str) -> int:
    """Replace this batch's alerts from ``source`` in the error log; returns how many were raised."""
    rows = alerts.select(F.row_number().over(Window.orderBy("error_message")).cast("long").alias("error_id"), *ALERT_COLUMNS)
    return wh.write_log("error_log", rows, ctx.batch_id, source)


def record_quality_checks(wh: Warehouse, ctx: RunContext, results: DataFrame, source: str) -> DataFrame:
    """Append check results to data_quality_metrics (replacing this batch's rows from ``source``) and return them."""
    rows = results.select(
        F.row_number().over(Window.orderBy("table_name")).cast("long").alias("quality_id"),
        F.lit(ctx.as_of.date()).alias("check_date"), "table_name", "check_name", "records_checked", "records_passed",
        "records_failed", "pass_percentage", "status", F.lit(None).cast("string").alias("notes"))
    wh.write_log("data_quality_metrics", rows, ctx.batch_id, source)
    return wh.logged("data_quality_metrics", ctx.batch_id, source)


def append_error_log(wh: Warehouse, ctx: RunContext, rows: DataFrame, source: str) -> DataFrame:
    """Append rows to the error log under this batch and ``source`` (re-running the batch replaces them); returns them as written."""
    wh.write_log("error_log", rows, ctx.batch_id, source)
    return wh.logged("error_log", ctx.batch_id, source).select(*rows.columns)
