"""Jobs over a folder of landed extracts: each takes ``(spark, source_dir)`` and returns a DataFrame.

Parameters default to the warehouse's reporting day (``DEFAULT_AS_OF``) and
its standard thresholds; jobs that write tables do so under a fresh folder in
the session's checkpoint location.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.context import RunContext, configure, work_root
from ledgerline.functions import rules as R
from ledgerline.operators import aggregates as A
from ledgerline.operators import buying as B
from ledgerline.operators import cleansing as C
from ledgerline.operators import dimensions as W
from ledgerline.operators import facts as FX
from ledgerline.operators import history as H
from ledgerline.operators import matching as M
from ledgerline.operators import orders as O
from ledgerline.operators import oplog as L
from ledgerline.operators import quality as Q
from ledgerline.operators import staging as S
from ledgerline.plans import gate, runs
from ledgerline.plans.batch import DEFAULT_AS_OF, BatchFlow, context
from ledgerline.plans.warehouse import Warehouse
from ledgerline.sources import schemas
from ledgerline.sources.conform import conform_to_schema
from ledgerline.sources.extracts import Extracts, current_headers, current_lines, current_rows
from ledgerline.sources.sinks import load_daily_batches, purge_tables, snapshot_tables, write_by_year


def _ex(spark: SparkSession, source_dir: str, visible_until: datetime | None = None) -> Extracts:
    configure(spark)
    return Extracts(spark, source_dir, visible_until)


def _flow(spark: SparkSession, source_dir: str, **kw) -> BatchFlow:
    configure(spark)
    return BatchFlow(spark, source_dir, context(**kw))


def _warehouse(spark: SparkSession, label: str) -> Warehouse:
    configure(spark)
    return Warehouse(spark, work_root(spark, label))


def _loaded(spark: SparkSession, source_dir: str, ctx: RunContext, staging: tuple, clean: tuple = ()) -> Warehouse:
    """A fresh warehouse with only some tables of a batch loaded; a table that fails to load is an error."""
    wh = _warehouse(spark, "tables")
    done = runs.run_staging(spark, source_dir, wh, ctx, tables=staging).collect()
    if clean:
        done += runs.run_cleansing(spark, wh, ctx, tables=clean).collect()
    failed = [r["table_name"] for r in done if r["status"] != "SUCCESS"]
    if failed:
        raise RuntimeError(f"{failed} did not load: {[r['error_message'] for r in wh.batches('error_log', batch_id=ctx.batch_id).collect()]}")
    return wh


# ---- rules over distinct source values ----------------------------------------

def validate_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    ex = _ex(spark, source_dir)
    values = ex.crm_accounts.select(F.col("email")).unionByName(ex.erp_customers.select(F.col("smtp_addr").alias("email"))).distinct()
    return values.select("email", R.email_valid(F.col("email")).alias("email_valid"))


def validate_phones(spark: SparkSession, source_dir: str) -> DataFrame:
    ex = _ex(spark, source_dir)
    values = ex.crm_accounts.select("phone").unionByName(ex.erp_customers.select(F.col("telf1").alias("phone"))).distinct()
    return values.select("phone", R.phone_digits(F.col("phone")).alias("digits"), R.phone_valid(F.col("phone")).alias("phone_valid"))


def validate_postal_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    ex = _ex(spark, source_dir)
    pairs = ex.crm_accounts.select(F.col("postal_code").alias("zip_code"), "country").unionByName(
        ex.erp_customers.select(F.col("pstlz").alias("zip_code"), F.col("land1").alias("country"))).distinct()
    return pairs.select("zip_code", "country", R.postal_code_valid(F.col("zip_code"), F.col("country")).alias("zip_valid"))


def validate_date_ranges(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                         min_date=None, max_date=None, not_future: str = "Y") -> DataFrame:
    values = _ex(spark, source_dir).order_headers.select("order_date").distinct()
    return values.select("order_date", R.date_in_range(F.col("order_date"), as_of, min_date, max_date, not_future).alias("date_valid"))


def validate_numeric_ranges(spark: SparkSession, source_dir: str, min_value=None, max_value=None, exclude_zero: str = "Y") -> DataFrame:
    values = _ex(spark, source_dir).order_lines.select("quantity").distinct()
    return values.select("quantity", R.number_in_range(F.col("quantity"), min_value, max_value, exclude_zero).alias("value_valid"))


def validate_pricing(spark: SparkSession, source_dir: str, min_margin_percent=10) -> DataFrame:
    pairs = _ex(spark, source_dir).product_master.select("standard_cost", "list_price").distinct()
    return pairs.select("standard_cost", "list_price",
                        R.pricing_valid(F.col("standard_cost"), F.col("list_price"), min_margin_percent).alias("pricing_valid"))


def standardize_customer_types(spark: SparkSession, source_dir: str) -> DataFrame:
    values = _ex(spark, source_dir).crm_accounts.select("customer_segment").distinct()
    return values.select("customer_segment", R.standard_customer_type(F.col("customer_segment")).alias("customer_type_standardized"))


def standardize_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    values = _ex(spark, source_dir).product_master.select("product_category").distinct()
    return values.select("product_category", R.standard_category(F.col("product_category")).alias("category_standardized"))


def standardize_payment_methods(spark: SparkSession, source_dir: str) -> DataFrame:
    values = _ex(spark, source_dir).order_headers.select("payment_type").distinct()
    return values.select("payment_type", R.standard_payment_method(F.col("payment_type")).alias("payment_method_standardized"))


def standardize_order_statuses(spark: SparkSession, source_dir: str) -> DataFrame:
    values = _ex(spark, source_dir).order_headers.select("order_status").distinct()
    return values.select("order_status", R.standard_order_status(F.col("order_status")).alias("status_standardized"))


def compute_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profit per distinct (quantity, price, cost) triple of order lines priced at the product's current cost."""
    ex = _ex(spark, source_dir)
    cost = current_rows(ex.product_master, ["product_code"]).select(F.col("product_code").alias("sku"), F.col("standard_cost").alias("unit_cost"))
    sold = ex.order_lines.select("sku", "quantity", "unit_price").distinct()  # a SKU sold very often joins once per quantity and price
    triples = sold.join(cost, "sku", "left").select("quantity", "unit_price", "unit_cost").distinct()
    return triples.select("quantity", "unit_price", "unit_cost",
                          R.profit_amount(F.col("quantity"), F.col("unit_price"), F.col("unit_cost")).alias("profit_amount"))


def compute_profit_percent(spark: SparkSession, source_dir: str) -> DataFrame:
    pairs = _ex(spark, source_dir).product_master.select("standard_cost", "list_price").distinct()
    return pairs.select("standard_cost", "list_price",
                        R.profit_percent(F.col("standard_cost"), F.col("list_price")).alias("profit_percent"))


def score_record_quality(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, batch_id: int | None = None) -> DataFrame:
    stg = _flow(spark, source_dir, as_of=as_of, batch_id=batch_id).stg_customers
    email_ok, phone_ok = R.email_valid(F.col("email")), R.phone_valid(F.col("phone"))
    addr = R.flag(F.col("address").isNotNull())
    nulls = sum((F.when(F.col(c).isNull(), 1).otherwise(0) for c in C.SCORED_FIELDS), F.lit(0))
    return stg.select(
        "source_system", "source_id", email_ok.alias("email_valid"), phone_ok.alias("phone_valid"), addr.alias("address_filled"),
        nulls.cast("int").alias("null_count"),
        R.quality_score(email_ok, phone_ok, addr, nulls, len(C.SCORED_FIELDS)).alias("quality_score"),
    )


def lookup_date_keys(spark: SparkSession, source_dir: str, start_year: int = 2020, end_year: int = 2030) -> DataFrame:
    values = _ex(spark, source_dir).order_headers.select("order_date").distinct()
    return W.lookup_date_keys(values, "order_date", W.build_dim_date(spark, start_year, end_year)).select("order_date", "date_sk")


# ---- staging and cleansing ------------------------------------------------------

def stage_customers_crm(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, batch_id: int | None = None) -> DataFrame:
    return S.stage_customers_crm(_ex(spark, source_dir).crm_accounts, context(as_of, batch_id))


def stage_customers_erp(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, batch_id: int | None = None) -> DataFrame:
    return S.stage_customers_erp(_ex(spark, source_dir).erp_customers, context(as_of, batch_id))


CUSTOMER_SOURCES = {"ALL": ("crm_accounts", "erp_customers"), "CRM": ("crm_accounts",), "ERP": ("erp_customers",),
                    S.CRM_SYSTEM: ("crm_accounts",), S.ERP_SYSTEM: ("erp_customers",)}


def stage_customers(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, batch_id: int | None = None, source: str = "ALL") -> DataFrame:
    """Customers of both sources, or of one; a source that cannot be read is logged and the other one staged."""
    wh, ctx = _warehouse(spark, "customers"), context(as_of, batch_id)
    with runs.phase_log(wh, ctx, "STAGING") as log:
        runs.load_customers(_ex(spark, source_dir), wh, ctx, log, CUSTOMER_SOURCES[source.upper()])
    return conform_to_schema(wh.batches("stg_customers", batch_id=ctx.batch_id), schemas.STG_CUSTOMERS)


def stage_orders(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, days_back: int = 30, batch_id: int | None = None) -> DataFrame:
    """The batch's order lines as staged; those with an amount too large for its column are written to the quarantine."""
    ctx = context(as_of, batch_id, days_back)
    wh = _loaded(spark, source_dir, ctx, ("STG_ORDERS",))
    return conform_to_schema(wh.batches("stg_orders", batch_id=ctx.batch_id), schemas.STG_ORDERS)


def stg_orders_quarantine(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, days_back: int = 30, batch_id: int | None = None) -> DataFrame:
    """Order lines that staging holds back for an amount too large for its column, those of the bulk-contract desk included.

    They are written under the batch, in place of what it held back before.
    """
    ex, wh, ctx = _ex(spark, source_dir), _warehouse(spark, "quarantine"), context(as_of, batch_id, days_back)
    headers, lines = (ex.table(name).unionByName(ex.table(f"bulk_{name}")) for name in ("order_headers", "order_lines"))
    held = S.stage_orders_with_quarantine(headers, lines, ctx)[1]
    wh.write_batch("stg_orders_quarantine", held, ctx.batch_id)
    return wh.batches("stg_orders_quarantine", batch_id=ctx.batch_id).select(*held.columns, F.col("batch_id").cast("long").alias("batch_id"))


def stage_products(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, batch_id: int | None = None) -> DataFrame:
    return S.stage_products(_ex(spark, source_dir).product_master, context(as_of, batch_id))


def conform_staged_orders(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Raw header and line columns under staging names, cast to the declared staging schema.

    Decimal casts round to the column's scale; columns the extracts lack take
    their declared default or NULL; the column order becomes the table's.
    """
    ex = _ex(spark, source_dir)
    cur = current_headers(ex.order_headers)
    lines = current_lines(cur.select("order_id", "extracted_at", "order_number", "cust_id", "order_date", "order_status",
                                     "payment_type", "discount_pct"), ex.order_lines)
    raw = lines.select(
        F.col("order_number").alias("order_id"), F.col("cust_id").alias("customer_id"), F.col("sku").alias("product_id"),
        F.col("order_date"), F.col("quantity").alias("order_quantity"), "unit_price",
        F.col("discount_pct").alias("discount_percent"), F.col("order_status").alias("status"),
        F.col("payment_type").alias("payment_method"), F.lit(S.ORDER_SYSTEM).alias("source_system"),
        F.col("order_number").alias("source_id"), F.lit(as_of).alias("load_timestamp"),
    )
    return conform_to_schema(raw, schemas.STG_ORDERS)


def cleanse_customers(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, batch_id: int | None = None) -> DataFrame:
    return _flow(spark, source_dir, as_of=as_of, batch_id=batch_id).int_customers


def cleanse_products(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, batch_id: int | None = None) -> DataFrame:
    return _flow(spark, source_dir, as_of=as_of, batch_id=batch_id).int_products


def dedup_latest(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, days_back: int = 30,
                 batch_id: int | None = None, by_product: bool = False) -> DataFrame:
    stg = _flow(spark, source_dir, as_of=as_of, batch_id=batch_id, days_back=days_back).stg_orders
    return C.dedup_latest(stg, ["order_id", "product_id"] if by_product else None)


def cleanse_orders(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, days_back: int = 30, batch_id: int | None = None) -> DataFrame:
    return _flow(spark, source_dir, as_of=as_of, batch_id=batch_id, days_back=days_back).int_orders


def build_clean_customers(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, batch_id: int | None = None) -> DataFrame:
    """The clean customer table after the batch was merged into it."""
    ctx = context(as_of, batch_id)
    wh = _loaded(spark, source_dir, ctx, ("STG_CUSTOMERS",), ("CLEAN_CUSTOMERS",))
    return wh.current("clean_customers").select(*schemas.CLEAN_CUSTOMER_COLUMNS)


def build_clean_products(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, batch_id: int | None = None) -> DataFrame:
    """The clean product table after the batch was merged into it."""
    ctx = context(as_of, batch_id)
    wh = _loaded(spark, source_dir, ctx, ("STG_PRODUCTS",), ("CLEAN_PRODUCTS",))
    return wh.current("clean_products").select(*schemas.CLEAN_PRODUCT_COLUMNS)


def build_clean_orders(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, days_back: int = 30, batch_id: int | None = None) -> DataFrame:
    """The batch's clean orders as written in place of what it had; those whose amounts overflow go to the quarantine."""
    ctx = context(as_of, batch_id, days_back)
    wh = _loaded(spark, source_dir, ctx, ("STG_CUSTOMERS", "STG_ORDERS"), ("CLEAN_CUSTOMERS", "CLEAN_ORDERS"))
    return wh.batches("clean_orders", batch_id=ctx.batch_id).select(*schemas.CLEAN_ORDER_COLUMNS)


def customer_lifetime_metrics(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, days_back: int = 30, batch_id: int | None = None) -> DataFrame:
    return _flow(spark, source_dir, as_of=as_of, batch_id=batch_id, days_back=days_back).lifetime


def flag_duplicate_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every extracted version of every order, flagged when an earlier version repeats it.

    Each distinct header extract is staged with its lines (those extracted at
    or after it), de-duplicated and cleansed exactly as a batch would, then
    compared with the order's earlier versions by customer, date and final
    amount.
    """
    ex = _ex(spark, source_dir)
    return C.flag_repeated_versions(C.order_versions(ex.order_headers, ex.order_lines))


# ---- warehouse ----------------------------------------------------------------------

def build_fact_sales(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, days_back: int = 30,
                     batch_id: int | None = None, start_year: int = 2024, end_year: int = 2026) -> DataFrame:
    """The fact table after the facts of every order in the batch were replaced; orders that cannot load are written with the reason."""
    flow = _flow(spark, source_dir, as_of=as_of, batch_id=batch_id, days_back=days_back, start_year=start_year, end_year=end_year)
    wh = _warehouse(spark, "facts")
    runs.load_facts(wh, flow.clean_orders.select(F.col("source_order_id").alias("order_id")).distinct(), flow.candidates, flow.ctx.batch_id)
    return wh.facts()


def fact_rejects(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, days_back: int = 30,
                 batch_id: int | None = None, start_year: int = 2024, end_year: int = 2026) -> DataFrame:
    return _flow(spark, source_dir, as_of=as_of, batch_id=batch_id, days_back=days_back, start_year=start_year, end_year=end_year).rejects


def agg_daily_sales(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, days_back: int = 30,
                    batch_id: int | None = None, start_year: int = 2024, end_year: int = 2026) -> DataFrame:
    flow = _flow(spark, source_dir, as_of=as_of, batch_id=batch_id, days_back=days_back, start_year=start_year, end_year=end_year)
    return A.agg_daily_sales(flow.facts, flow.dim_date)


def agg_customer_metrics(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, days_back: int = 30) -> DataFrame:
    return A.agg_customer_metrics(_flow(spark, source_dir, as_of=as_of, days_back=days_back).facts)


def agg_product_performance(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, days_back: int = 30) -> DataFrame:
    return A.agg_product_performance(_flow(spark, source_dir, as_of=as_of, days_back=days_back).facts)


def check_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    ex = _ex(spark, source_dir)
    return FX.check_constraints(ex.order_headers, ex.order_lines, ex.crm_accounts, ex.erp_customers, ex.product_master)


def assign_surrogate_keys(spark: SparkSession, source_dir: str, cutoff: datetime = datetime(2025, 1, 1)) -> DataFrame:
    """Product keys in two rounds: codes seen before ``cutoff`` first, later codes after them."""
    pm = _ex(spark, source_dir).product_master.where(F.col("product_code").isNotNull())
    first = pm.groupBy("product_code").agg(F.min("extracted_at").alias("_first"))
    round1 = first.where(F.col("_first") < F.lit(cutoff))
    keys1 = W.assign_surrogate_keys(None, round1, "product_code", "product_sk")
    keys2 = W.assign_surrogate_keys(keys1, first, "product_code", "product_sk")
    return keys2.join(round1.select("product_code", F.lit(1).alias("first_round")), "product_code", "left").select(
        "product_code", "product_sk", F.coalesce("first_round", F.lit(2)).cast("int").alias("first_round"))


def scd2_customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return H.account_versions(_ex(spark, source_dir).crm_accounts)


def scd2_product_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return H.product_versions(_ex(spark, source_dir).product_master)


def build_fact_sales_history(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every order line ever sold, with the customer and product version in force on its order date."""
    return runs.run_sales_history(_ex(spark, source_dir), _warehouse(spark, "history"), context(as_of))


def _two_batches(spark: SparkSession, source_dir: str, first: datetime, second: datetime, label: str,
                 days_back: int = 30, start_year: int = 2024, end_year: int = 2026, all_desks: bool = False) -> Warehouse:
    """Two full runs into an empty warehouse, each seeing only rows extracted by its as_of."""
    wh = _warehouse(spark, label)
    for as_of in (first, second):
        ctx = context(as_of, days_back=days_back, start_year=start_year, end_year=end_year)
        _require_success(wh, ctx, runs.run_full_etl(spark, source_dir, wh, ctx, as_of, all_desks))
    return wh


def _require_success(wh: Warehouse, ctx: RunContext, stats: DataFrame) -> DataFrame:
    """Reports built on a run need the whole run; a failed phase is raised with the error it logged."""
    row = stats.collect()[0]
    if row["pipeline_status"] != "SUCCESS":
        errors = [r["error_message"] for r in wh.batches("error_log", batch_id=ctx.batch_id).collect()]
        raise RuntimeError(f"run {ctx.batch_id} ended {row['pipeline_status']}: {errors}")
    return stats


def merge_dim_customer(spark: SparkSession, source_dir: str, first: datetime = datetime(2025, 12, 1), second: datetime = DEFAULT_AS_OF) -> DataFrame:
    wh = _two_batches(spark, source_dir, first, second, "dim-customer")
    return wh.current("dim_customer")


def merge_dim_product(spark: SparkSession, source_dir: str, first: datetime = datetime(2025, 6, 1), second: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The product dimension after two batches, each seeing only rows extracted by its day."""
    wh = _warehouse(spark, "dim-product")
    for as_of in (first, second):
        flow = BatchFlow(spark, source_dir, context(as_of), visible_until=as_of)
        with runs.phase_log(wh, flow.ctx, "DIM_PRODUCT") as log:
            runs.load_dim_product(wh, flow.clean_products, flow.ctx, log)
    return wh.current("dim_product")


def merge_daily_sales(spark: SparkSession, source_dir: str, first: datetime = datetime(2025, 12, 1), second: datetime = DEFAULT_AS_OF) -> DataFrame:
    wh = _two_batches(spark, source_dir, first, second, "daily-sales")
    return wh.current("agg_daily_sales")


# ---- runs ----------------------------------------------------------------------------

def run_staging(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, batch_id: int | None = None, days_back: int = 30) -> DataFrame:
    wh = _warehouse(spark, "staging")
    return runs.run_staging(spark, source_dir, wh, context(as_of, batch_id, days_back))


def run_cleansing(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, batch_id: int | None = None, days_back: int = 30) -> DataFrame:
    wh = _warehouse(spark, "cleansing")
    ctx = context(as_of, batch_id, days_back)
    runs.run_staging(spark, source_dir, wh, ctx).collect()
    return runs.run_cleansing(spark, wh, ctx)


def _full_run(spark: SparkSession, source_dir: str, label: str, as_of: datetime, batch_id, days_back: int,
              start_year: int, end_year: int) -> tuple[Warehouse, RunContext, DataFrame]:
    wh = _warehouse(spark, label)
    ctx = context(as_of, batch_id, days_back, start_year, end_year)
    stats = runs.run_full_etl(spark, source_dir, wh, ctx)
    if label != "full":
        _require_success(wh, ctx, stats)
    return wh, ctx, stats


def run_reporting(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, batch_id: int | None = None,
                  days_back: int = 30, start_year: int = 2024, end_year: int = 2026) -> DataFrame:
    wh = _warehouse(spark, "reporting")
    ctx = context(as_of, batch_id, days_back, start_year, end_year)
    runs.run_staging(spark, source_dir, wh, ctx).collect()
    runs.run_cleansing(spark, wh, ctx).collect()
    return runs.run_reporting(spark, wh, ctx)


def run_full_etl(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, batch_id: int | None = None,
                 days_back: int = 30, start_year: int = 2024, end_year: int = 2026) -> DataFrame:
    return _full_run(spark, source_dir, "full", as_of, batch_id, days_back, start_year, end_year)[2]


def audit_loads(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, batch_id: int | None = None,
                days_back: int = 30, start_year: int = 2024, end_year: int = 2026) -> DataFrame:
    wh, ctx, stats = _full_run(spark, source_dir, "audit", as_of, batch_id, days_back, start_year, end_year)
    stats.collect()
    return wh.batches("audit_log", batch_id=ctx.batch_id).where(F.col("table_name").isNotNull()).select(
        "table_name", "action", "records_affected", "status", "procedure_name", "execution_start", "execution_end")


def snapshot_reporting_tables(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, batch_id: int | None = None,
                              days_back: int = 30, start_year: int = 2024, end_year: int = 2026) -> DataFrame:
    wh, ctx, stats = _full_run(spark, source_dir, "snapshot", as_of, batch_id, days_back, start_year, end_year)
    stats.collect()
    return snapshot_tables(spark, _reporting_tables(wh), wh.root, as_of)


def replay_fact_rejects(spark: SparkSession, source_dir: str, first: datetime = datetime(2025, 12, 10), second: datetime = DEFAULT_AS_OF) -> DataFrame:
    """After two runs over the orders of all desks: the sales that a run rejected, and whether they load now."""
    return runs.replay_rejects(_two_batches(spark, source_dir, first, second, "replay", all_desks=True), context(second))


def restore_reporting_tables(spark: SparkSession, source_dir: str, first: datetime = datetime(2025, 12, 1), second: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Load a batch, take a snapshot, load another batch and go back to the snapshot."""
    wh = _warehouse(spark, "restore")
    for as_of in (first, second):
        ctx = context(as_of)
        _require_success(wh, ctx, runs.run_full_etl(spark, source_dir, wh, ctx, as_of))
        if as_of == first:
            snapshot_tables(spark, _reporting_tables(wh), wh.root, first)
    return runs.restore_reporting_tables(wh, first)


def _reporting_tables(wh: Warehouse) -> dict[str, DataFrame]:
    return {"FACT_SALES": wh.facts(), "DIM_CUSTOMER": wh.current("dim_customer"), "DIM_PRODUCT": wh.current("dim_product")}


def write_date_partitioned(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, days_back: int = 30) -> DataFrame:
    facts = _flow(spark, source_dir, as_of=as_of, days_back=days_back).facts
    out = work_root(spark, "facts-by-year")
    return write_by_year(spark, facts, "load_date", out)


def load_batch(spark: SparkSession, source_dir: str, truncate_first: str = "Y") -> DataFrame:
    headers = _ex(spark, source_dir).order_headers
    return load_daily_batches(spark, headers, work_root(spark, "load-batch"), truncate_first == "Y")


def purge_staging(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, days_to_keep: int = 30) -> DataFrame:
    ex = _ex(spark, source_dir)
    tables = {n: ex.table(n) for n in ("crm_accounts", "erp_customers", "product_master", "order_headers", "order_lines")}
    return purge_tables(spark, tables, work_root(spark, "purge"), as_of - timedelta(days=days_to_keep))


# ---- quality and reconciliation ---------------------------------------------------------

def validate_staging_customers(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, batch_id: int | None = None) -> DataFrame:
    """Customer quality gate of a staged batch, appended to the batch's data-quality records."""
    flow = _flow(spark, source_dir, as_of=as_of, batch_id=batch_id)
    result = Q.validate_staging_customers(flow.stg_customers)
    recorded = runs.record_quality_checks(_warehouse(spark, "customer-gate"), flow.ctx, result, "CUSTOMER_VALIDATION")
    return recorded.select("table_name", "check_name", "records_checked", "records_passed", "records_failed", "pass_percentage", "status")


def profile_staging(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, batch_id: int | None = None, days_back: int = 30) -> DataFrame:
    f = _flow(spark, source_dir, as_of=as_of, batch_id=batch_id, days_back=days_back)
    return Q.profile_staging(f.stg_customers, f.stg_orders, f.stg_products)


def _ended_run(spark: SparkSession, source_dir: str, label: str, as_of: datetime) -> tuple[Warehouse, RunContext]:
    """The warehouse after a full run, ready for its checks."""
    return _full_run(spark, source_dir, label, as_of, None, 30, 2024, 2026)[:2]


def check_completeness(spark: SparkSession, source_dir: str, threshold_percent: float = 95, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Completeness checks on a full run's tables, recorded as data-quality rows; each FAIL raises a HIGH alert."""
    return gate.check_completeness(*_ended_run(spark, source_dir, "completeness", as_of), threshold_percent)


def reconcile_staging_clean(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Staging against clean counts of a full run; a customer difference above 5% raises a MEDIUM alert."""
    return gate.reconcile_staging_clean(*_ended_run(spark, source_dir, "reconcile-stg", as_of))


def reconcile_clean_reporting(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Clean orders against facts of a full run; a revenue difference above 1% raises a CRITICAL alert."""
    return gate.reconcile_clean_reporting(*_ended_run(spark, source_dir, "reconcile-rpt", as_of))


def run_quality_gate(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """A full run and all its checks: what failed, how many alerts and errors the log holds, and whether the batch is healthy."""
    return gate.run_quality_gate(*_ended_run(spark, source_dir, "gate", as_of))


# ---- operational logs ----------------------------------------------------------------------

def log_errors(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The failure feed appended to the error log as PENDING rows with text cut to the declared lengths."""
    rows = L.log_errors(_ex(spark, source_dir).etl_errors, as_of)
    return runs.append_error_log(_warehouse(spark, "error-log"), context(as_of), rows, "FAILURE_FEED")


def derive_alerts(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Failed quality checks appended to the error log as ACTIVE alerts."""
    rows = L.derive_alerts(_ex(spark, source_dir).quality_checks)
    logged = rows.withColumns({"error_id": F.col("quality_id"), "error_timestamp": F.col("alert_date").cast("timestamp_ntz")})
    return runs.append_error_log(_warehouse(spark, "alerts"), context(as_of), logged, "QUALITY_ALERTS").select(*rows.columns)


def resolve_errors(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, code: str = "TIMEOUT", note: str = "retried") -> DataFrame:
    """Resolve every error with the given code; a resolution for an unknown id (-1) is ignored."""
    errors = _ex(spark, source_dir).etl_errors
    res = errors.where(F.col("error_code") == code).select("error_id").unionByName(spark.range(1).select(F.lit(-1).cast("long").alias("error_id")))
    res = res.select("error_id", F.lit(note).alias("notes"), F.lit(as_of).alias("resolved_at"))
    return L.resolve_errors(errors, res)


def run_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    ex = _ex(spark, source_dir)
    return L.run_statistics(ex.etl_audit, ex.etl_errors)


def health_check(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Health verdict as of the run time; a last run older than 25 hours raises a MEDIUM alert."""
    ex = _ex(spark, source_dir)
    out = L.health_check(ex.etl_audit, ex.etl_errors, ex.quality_checks, as_of).checkpoint()
    ctx = context(as_of)
    gate.raise_alerts(
        _warehouse(spark, "health"), ctx, "MEDIUM", out.where(F.col("stale_alert") == "Y"), F.lit("The nightly load is overdue"),
        F.format_string("Newest batch: %s, %s hours old. Check the scheduler, then start the load.",
                        F.coalesce(F.col("last_batch_id").cast("string"), F.lit("none")), F.col("hours_since_last_run").cast("string")), "HEALTH_CHECK")
    return out


def step_duration_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.step_duration_stats(_ex(spark, source_dir).etl_audit)


def open_error_backlog(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return L.open_error_backlog(_ex(spark, source_dir).etl_errors, as_of)


def latest_quality_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.latest_quality_status(_ex(spark, source_dir).quality_checks)


# ---- order insights and customer matching -------------------------------------------------

def current_order_view(spark: SparkSession, source_dir: str) -> DataFrame:
    ex = _ex(spark, source_dir)
    return O.current_order_view(ex.order_headers, ex.order_lines)


def late_arriving_orders(spark: SparkSession, source_dir: str, window_days: int = 30) -> DataFrame:
    return O.late_arriving_orders(_ex(spark, source_dir).order_headers, window_days)


def order_status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    return O.order_status_transitions(_ex(spark, source_dir).order_headers)


def monthly_sales_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    ex = _ex(spark, source_dir)
    return O.monthly_sales_by_category(ex.order_headers, ex.order_lines, ex.product_master)


def top_products_by_month(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    ex = _ex(spark, source_dir)
    return O.top_products_by_month(ex.order_headers, ex.order_lines, k)


def customer_rfm_segments(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    ex = _ex(spark, source_dir)
    return O.customer_rfm_segments(ex.order_headers, ex.order_lines, as_of)


def daily_sales_anomalies(spark: SparkSession, source_dir: str, lookback: int = 28, z_limit: float = 3.0) -> DataFrame:
    ex = _ex(spark, source_dir)
    return O.daily_sales_anomalies(ex.order_headers, ex.order_lines, lookback, z_limit)


def approx_distinct_customers_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return O.approx_distinct_customers_daily(_ex(spark, source_dir).order_headers)


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    ex = _ex(spark, source_dir)
    return O.approx_order_value_quantiles(ex.order_headers, ex.order_lines)


def redelivered_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    ex = _ex(spark, source_dir)
    return O.redelivered_rows({n: ex.table(n) for n in ("crm_accounts", "erp_customers", "product_master", "order_headers", "order_lines")})


def sku_price_drift(spark: SparkSession, source_dir: str, max_drift_percent: float = 50) -> DataFrame:
    ex = _ex(spark, source_dir)
    return O.sku_price_drift(ex.order_lines, ex.product_master, max_drift_percent)


def payment_mix_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return O.payment_mix_monthly(_ex(spark, source_dir).order_headers)


def forecast_daily_revenue(spark: SparkSession, source_dir: str, horizon: int = 28) -> DataFrame:
    ex = _ex(spark, source_dir)
    return O.forecast_daily_revenue(O.daily_revenue(ex.order_headers, ex.order_lines), horizon)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    ex = _ex(spark, source_dir)
    return B.products_bought_together(ex.order_headers, ex.order_lines)


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    ex = _ex(spark, source_dir)
    return B.customer_cohort_retention(ex.order_headers, ex.order_lines)


def predict_customer_orders(spark: SparkSession, source_dir: str, cutoff: datetime = datetime(2025, 10, 1), horizon_days: int = 92) -> DataFrame:
    return B.predict_customer_orders(_ex(spark, source_dir).order_headers, cutoff, horizon_days)


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    ex = _ex(spark, source_dir)
    return B.sales_cube(ex.order_headers, ex.order_lines, ex.product_master, ex.crm_accounts, ex.erp_customers)


def customer_match_crm_erp(spark: SparkSession, source_dir: str) -> DataFrame:
    ex = _ex(spark, source_dir)
    return M.customer_match_crm_erp(ex.crm_accounts, ex.erp_customers)


def unified_customer_master(spark: SparkSession, source_dir: str) -> DataFrame:
    ex = _ex(spark, source_dir)
    return M.unified_customer_master(ex.crm_accounts, ex.erp_customers, ex.order_headers)


def dim_customer_scd2(spark: SparkSession, source_dir: str, first: datetime = datetime(2025, 12, 1),
                      second: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Type 2 customer dimension after two batches: a tracked change closes the old version and opens a new one.

    Each batch's source is its clean customers with their lifetime metrics (as
    the in-place merge uses); email, phone, city and standard type are
    tracked NULL-safely, and versions are valid over [effective_date, end_date).
    """
    configure(spark)
    dim = None
    for as_of in (first, second):
        flow = BatchFlow(spark, source_dir, context(as_of), visible_until=as_of)
        src = W.dim_customer_source(flow.clean_customers, flow.lifetime)
        dim = W.merge_scd2(dim, src, "customer_id", W.CUSTOMER_TRACKED, as_of).checkpoint()
    return dim


def dim_product_scd2(spark: SparkSession, source_dir: str, first: datetime = datetime(2025, 6, 1),
                     second: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Type 2 product dimension after two batches: a change of cost, price or discontinued flag opens a new version."""
    configure(spark)
    dim = None
    for as_of in (first, second):
        flow = BatchFlow(spark, source_dir, context(as_of), visible_until=as_of)
        dim = W.merge_scd2(dim, W.dim_product_source(flow.clean_products), "product_id", W.PRODUCT_TRACKED, as_of).checkpoint()
    return dim


def fact_rejects_daily(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, days_back: int = 30) -> DataFrame:
    """Rejected facts per order day and reason, to watch why eligible orders fail to load."""
    rejects = _flow(spark, source_dir, as_of=as_of, days_back=days_back).rejects
    return rejects.groupBy("order_date", "reason").agg(F.count(F.lit(1)).alias("orders"),
                                                      F.count_distinct("customer_id").alias("customers"))


def check_warehouse_constraints(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Declared-key checks over the tables of a full run: primary keys, fact references and staged text lengths."""
    wh, ctx, stats = _full_run(spark, source_dir, "constraints", as_of, None, 30, 2024, 2026)
    stats.collect()
    b = ctx.batch_id
    tables = {"dim_date": wh.current("dim_date"), "dim_customer": wh.current("dim_customer"),
              "dim_product": wh.current("dim_product"), "fact_sales": wh.facts()}
    staged = {t: wh.batches(t, batch_id=b) for t in schemas.MAX_LENGTHS}
    return FX.check_warehouse_constraints(tables, staged, schemas.MAX_LENGTHS)
