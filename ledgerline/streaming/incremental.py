"""Incremental order loading with Structured Streaming.

Order headers and lines are read as two file streams and unioned into one
envelope stream. Each micro-batch (``foreachBatch``):

1. lands its rows in hash buckets of the order id, each with a part per
   epoch (a replay replaces its own);
2. restages every order it touches from all landed rows of those orders, so
   a re-sent or changed order is rebuilt from its latest header and lines;
   only the touched buckets are read;
3. writes what it holds back for an amount too large for its column to the
   quarantine of its epoch;
4. replaces those orders' facts, rewriting only the fact partitions (one per
   day) that held their old facts or hold their new ones;
5. recomputes the daily aggregate for exactly those days; a day left with no
   eligible facts is removed.

The days a batch touches are recorded under its epoch before facts change,
so a replayed batch refreshes the same days. Customers and products are read
once per start and merged into the stored dimensions. Fact and aggregate partitions keep a
marker row per touched day, so a day that loses all its facts is rewritten
empty; readers drop marker rows.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.context import RunContext, checkpoint_dir, configure, path_exists, settle
from ledgerline.operators import aggregates as A
from ledgerline.operators import cleansing as C
from ledgerline.operators import dimensions as W
from ledgerline.operators import facts as FX
from ledgerline.operators import staging as S
from ledgerline.plans.warehouse import Warehouse
from ledgerline.sources import schemas
from ledgerline.sources.extracts import Extracts
from ledgerline.streaming.monitors import read_stream, run_to_end

BUCKETS = 64  # of landed rows; a batch of a few orders reads a few of them

HEADER_COLS = [f.name for f in schemas.ORDER_HEADERS.fields]
LINE_COLS = [f.name for f in schemas.ORDER_LINES.fields]


def _envelope(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Headers and lines in one shape: ``kind`` says which; the other side's columns are NULL."""
    h = headers.select(F.lit("H").alias("kind"), *[F.col(c) for c in HEADER_COLS],
                       *[F.lit(None).cast(schemas.ORDER_LINES[c].dataType).alias(c) for c in ("sku", "quantity", "unit_price")])
    ln = lines.select(F.lit("L").alias("kind"), "order_id",
                      *[F.lit(None).cast(schemas.ORDER_HEADERS[c].dataType).alias(c) for c in HEADER_COLS if c not in ("order_id", "extracted_at")],
                      "extracted_at", "sku", "quantity", "unit_price")
    return h.unionByName(ln)


def bucket_of(order_id: str) -> Column:
    return F.pmod(F.xxhash64(order_id), F.lit(BUCKETS)).cast("int").alias("bucket")


class IncrementalOrders:
    """State and steps of the incremental order run under ``root``."""

    def __init__(self, spark: SparkSession, root: str, ctx: RunContext, customers: DataFrame, products: DataFrame):
        self.spark = spark
        self.root = root
        self.ctx = ctx
        checkpoint_dir(spark)
        # As of the run; merged into what earlier starts stored, so that keys which facts refer to stay.
        self.store = Warehouse(spark, os.path.join(root, "dimensions"))
        crm, erp = customers
        self.clean_customers = self._merge("clean_customers", lambda old: C.upsert(
            old, C.build_clean_customers(C.cleanse_customers(S.stage_customers(crm, erp, ctx)), old), "source_customer_id"))
        clean_products = C.build_clean_products(C.cleanse_products(S.stage_products(products, ctx)))
        lifetime = W.customer_lifetime_metrics(self.clean_customers, spark.createDataFrame([], schemas.CLEAN_ORDERS))
        self.dim_customer = self._merge("dim_customer", lambda old: W.merge_dim_customer(old, W.dim_customer_source(self.clean_customers, lifetime), ctx.as_of))
        self.dim_product = self._merge("dim_product", lambda old: W.merge_dim_product(old, W.dim_product_source(clean_products), ctx.as_of))
        self.dim_date = W.build_dim_date(spark, ctx.calendar_start_year, ctx.calendar_end_year).checkpoint()

    def _merge(self, table: str, merge) -> DataFrame:
        last = self.store.latest_run(table)
        version = (last or 0) + 1
        self.store.write_version(table, merge(self.store.version(table, last)), version, drop=("_change",))
        return self.store.version(table, version)

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def _read(self, name: str, schema) -> DataFrame:
        if path_exists(self.spark, self.path(name)):
            try:
                return self.spark.read.parquet(self.path(name))
            except AnalysisException:
                pass
        return self.spark.createDataFrame([], schema)

    def facts(self) -> DataFrame:
        """Current facts (marker rows removed)."""
        return self._read("fact_sales", _FACT_STORE).where(F.col("order_id").isNotNull())

    def daily(self) -> DataFrame:
        """Current daily aggregate (marker rows removed)."""
        return self._read("agg_daily_sales", _DAILY_STORE).where(F.col("total_orders") > 0).drop("day")

    def land(self, batch: DataFrame, epoch_id: int) -> None:
        keyed = batch.withColumn("bucket", bucket_of("order_id")).withColumn("epoch", F.lit(int(epoch_id)).cast("long"))
        (keyed.hint("rebalance", "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket", "epoch").parquet(self.path("landed")))

    def landed(self, orders: DataFrame) -> DataFrame:
        """What has landed in the buckets of ``orders``. There are ``BUCKETS`` at most to list."""
        buckets = [r[0] for r in orders.select(bucket_of("order_id")).distinct().collect()]
        return self.spark.read.parquet(self.path("landed")).where(F.col("bucket").isin(buckets))

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        spark = self.spark
        touched = batch.select("order_id").distinct().checkpoint()
        self.land(batch, epoch_id)
        rows = self.landed(touched).join(touched, "order_id", "left_semi")
        headers = rows.where(F.col("kind") == "H").select(*HEADER_COLS)
        lines = rows.where(F.col("kind") == "L").select(*LINE_COLS)

        staged, held_lines = S.stage_orders_with_quarantine(headers, lines, self.ctx, materialize=True)
        cleansed = settle(C.cleanse_orders(staged), "cleansed-orders")  # the facts and what is held back both come from them
        clean, held_orders = C.build_clean_orders(cleansed, self.clean_customers)
        for name, held in (("stg_orders_quarantine", held_lines), ("clean_orders_quarantine", held_orders)):
            held.write.mode("overwrite").parquet(os.path.join(self.path(name), f"epoch={epoch_id}"))
        cand = FX.fact_candidates(clean, self.dim_customer, self.dim_product, self.dim_date)
        old = self.facts()
        top = old.agg(F.coalesce(F.max("sales_id"), F.lit(0))).first()[0]
        new_facts = settle(FX.build_fact_sales(cand, top), "new-facts")
        touched_numbers = headers.select(F.col("order_number").alias("order_id")).distinct()
        days_now = old.join(touched_numbers, "order_id", "left_semi").select(F.col("load_date").alias("day")).unionByName(
            new_facts.select(F.col("load_date").alias("day"))).distinct()
        recorded = self._read("touched_days", "day date, epoch bigint").where(F.col("epoch") == epoch_id).select("day")
        days = days_now.unionByName(recorded).distinct().checkpoint()
        (days.withColumn("epoch", F.lit(int(epoch_id)).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(self.path("touched_days")))
        day_list = [r[0] for r in days.collect()]
        if not day_list:
            return

        in_days = F.col("day").isin(day_list)
        kept = old.where(in_days).join(touched_numbers, "order_id", "left_anti")
        markers = days.select(F.col("day").alias("load_date"))
        part = kept.unionByName(new_facts, allowMissingColumns=True).unionByName(markers, allowMissingColumns=True)
        part = settle(part.withColumn("day", F.col("load_date")), "touched-facts")
        # A day's facts come together first: else every task would write a file for every day
        (part.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(self.path("fact_sales")))

        fresh = self.facts().where(in_days)
        agg = A.agg_daily_sales(fresh, self.dim_date)
        day_rows = days.select(F.col("day").alias("agg_date"), F.lit(0).cast("long").alias("total_orders"))
        daily = agg.unionByName(day_rows.join(agg.select("agg_date"), "agg_date", "left_anti"), allowMissingColumns=True)
        daily = daily.withColumn("day", F.col("agg_date")).checkpoint()
        (daily.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(self.path("agg_daily_sales")))


_FACT_STORE = T.StructType(schemas.FACT_SALES.fields + [T.StructField("day", T.DateType())])
_DAILY_STORE = T.StructType(schemas.AGG_DAILY_SALES.fields + [T.StructField("day", T.DateType())])


def run_incremental_orders(spark: SparkSession, landing_dir: str, source_dir: str, root: str, ctx: RunContext,
                           files_per_batch: int | None = None) -> DataFrame:
    """Run the order streams under ``landing_dir`` to the end and return the daily sales table.

    ``landing_dir`` holds ``order_headers/`` and ``order_lines/`` folders of
    Parquet files; customers and products come from ``source_dir`` as of the
    run. The stream checkpoint and all state live under ``root``, so calling
    this again resumes after the last processed files.
    """
    configure(spark)
    ex = Extracts(spark, source_dir)
    job = IncrementalOrders(spark, root, ctx, (ex.crm_accounts, ex.erp_customers), ex.product_master)
    headers = read_stream(spark, os.path.join(landing_dir, "order_headers"), schemas.ORDER_HEADERS, files_per_batch)
    lines = read_stream(spark, os.path.join(landing_dir, "order_lines"), schemas.ORDER_LINES, files_per_batch)
    run_to_end(_envelope(headers, lines), job.process, os.path.join(root, "_checkpoint"))
    return job.daily()
