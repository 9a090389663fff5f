"""Warehouse storage: where each table lives and how a run writes it.

Batch tables (staging, clean orders, logs) are partitioned by ``batch_id``;
writing a batch replaces only that batch's partition, so re-running a batch
is idempotent. Tables a run rewrites whole (clean customers and products,
dimensions, facts, aggregates) are partitioned by ``run_id``: a run reads the
latest version written by an earlier run and writes its own, so a table is
never overwritten while it is being read, and a re-run of the same run id
reads the same input and replaces its own version.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline.context import path_exists
from ledgerline.sources.schemas import TABLES

BATCH_TABLES = {
    "stg_customers", "stg_orders", "stg_products", "stg_orders_quarantine", "clean_orders",
    "clean_orders_quarantine", "error_log", "audit_log", "data_quality_metrics", "run_statistics",
}
VERSIONED_TABLES = {
    "clean_customers", "clean_products", "dim_date", "dim_customer", "dim_product", "fact_rejects", "open_rejects", "agg_daily_sales",
    "customer_versions", "product_versions", "fact_sales_history",
}
# Logs keep each source's rows of a batch apart; ids are distinct over the whole log.
LOG_KEYS = {"error_log": "error_id", "audit_log": "audit_id", "data_quality_metrics": "quality_id"}
# The fact table is partitioned by load day instead: a run rewrites only the days its orders touch.
FACT_TABLE = "fact_sales"
# On which days each run put an order's fact, and the greatest sales id it gave out. Both are written before the facts change.
FACT_DAYS, FACT_KEYS = "fact_days", "fact_keys"


class Warehouse:
    """The tables of one warehouse under ``root`` (any path Spark can write)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, table: str) -> str:
        return os.path.join(self.root, table)

    def _read(self, table: str) -> DataFrame | None:
        if not path_exists(self.spark, self.path(table)):
            return None
        try:
            return self.spark.read.parquet(self.path(table))
        except AnalysisException:
            return None

    def _empty(self, table: str) -> DataFrame | None:
        """An empty frame of the table's declared schema, for a table nothing has written yet."""
        schema = TABLES.get(table)
        return None if schema is None else self.spark.createDataFrame([], schema)

    # ---- batch tables ----------------------------------------------------

    def batches(self, table: str, batch_id: int | None = None, before: int | None = None, upto: int | None = None) -> DataFrame | None:
        """Rows of a batch table, optionally one batch or the batches before / up to an id."""
        df = self._read(table)
        if df is None:
            return self._empty(table)
        if batch_id is not None:
            df = df.where(F.col("batch_id") == batch_id)
        if before is not None:
            df = df.where(F.col("batch_id") < before)
        if upto is not None:
            df = df.where(F.col("batch_id") <= upto)
        return df.drop("log_source")

    def has_batch(self, table: str, batch_id: int) -> bool:
        return path_exists(self.spark, self._batch_path(table, batch_id))

    def _batch_path(self, table: str, batch_id: int) -> str:
        return os.path.join(self.path(table), f"batch_id={batch_id}")

    def write_batch(self, table: str, df: DataFrame, batch_id: int) -> int:
        """Write ``df`` as the rows of a batch, in place of what the batch had, even if there are none; returns how many."""
        obs = Observation()
        (df.drop("batch_id").observe(obs, F.count(F.lit(1)).alias("rows"))
         .write.mode("overwrite").parquet(self._batch_path(table, batch_id)))
        return int(obs.get["rows"])

    def write_log(self, table: str, rows: DataFrame, batch_id: int, source: str, whole_batch: bool = False) -> int:
        """Write what ``source`` logs for a batch in place of what it logged before; returns how many rows.

        ``rows`` carry distinct positive ids, which are moved past the greatest id that stays in the log. With
        ``whole_batch``, the rows replace those of every source.
        """
        key = LOG_KEYS[table]
        log = self._read(table)
        top = 0
        if log is not None:
            replaced = F.col("batch_id") == batch_id
            if not whole_batch:
                replaced = replaced & (F.col("log_source") == source)
            top = log.where(~replaced).agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
        obs = Observation()
        out = rows.drop("batch_id").withColumn(key, F.col(key) + F.lit(int(top))).observe(obs, F.count(F.lit(1)).alias("rows"))
        path = self._batch_path(table, batch_id)
        if whole_batch:
            (out.withColumn("log_source", F.lit(source)).write.mode("overwrite").option("partitionOverwriteMode", "static")
             .partitionBy("log_source").parquet(path))
        else:
            out.write.mode("overwrite").parquet(os.path.join(path, f"log_source={source}"))
        return int(obs.get["rows"])

    def logged(self, table: str, batch_id: int, source: str) -> DataFrame:
        """What ``source`` logged for a batch."""
        return self._read(table).where((F.col("batch_id") == batch_id) & (F.col("log_source") == source)).drop("log_source")

    # ---- versioned tables ------------------------------------------------

    def latest_run(self, table: str, before: int | None = None, upto: int | None = None) -> int | None:
        df = self._read(table)
        if df is None:
            return None
        if before is not None:
            df = df.where(F.col("run_id") < before)
        if upto is not None:
            df = df.where(F.col("run_id") <= upto)
        got = df.agg(F.max("run_id")).first()[0]
        return None if got is None else int(got)

    def version(self, table: str, run_id: int | None) -> DataFrame | None:
        if run_id is None:
            return None
        df = self._read(table)
        return self._empty(table) if df is None else df.where(F.col("run_id") == run_id).drop("run_id")

    def previous(self, table: str, run_id: int) -> DataFrame | None:
        """The latest version written by a run before ``run_id``."""
        return self.version(table, self.latest_run(table, before=run_id))

    def current(self, table: str, upto: int | None = None) -> DataFrame | None:
        """The latest version written by a run up to ``upto`` (any run when None); empty when none."""
        run = self.latest_run(table, upto=upto)
        return self._empty(table) if run is None else self.version(table, run)

    def history(self, table: str) -> DataFrame | None:
        """All versions of a table, with the ``run_id`` that wrote each."""
        return self._read(table)

    # ---- the fact table, by load day ---------------------------------------

    def facts(self, days: list | None = None) -> DataFrame:
        """Current facts, of all days or of ``days``; marker rows that keep an emptied day's partition are left out."""
        df = self._read(FACT_TABLE)
        if df is None:
            return self._empty(FACT_TABLE)
        if days is not None:
            df = df.where(F.col("load_day").isin(days))
        return df.where(F.col("order_id").isNotNull()).drop("load_day")

    def rewrite_fact_days(self, rows: DataFrame, days: DataFrame) -> None:
        """Replace the fact partitions of ``days`` with ``rows`` (whose load dates all fall on those days).

        Each day also gets one marker row (all columns NULL but the load date), so
        a day whose facts all went away is rewritten empty instead of keeping
        its old files. A day's rows are brought together first, so that it gets few
        files however many tasks hold them. ``rows`` must not read the fact table lazily.
        """
        markers = days.select(F.col("day").alias("load_date"))
        part = rows.unionByName(markers, allowMissingColumns=True).withColumn("load_day", F.col("load_date"))
        (part.hint("rebalance", "load_day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load_day")
         .parquet(self.path(FACT_TABLE)))

    def fact_count(self) -> int:
        """How many facts there are, from the files' row counts: no column is read. Each day has one marker row."""
        df = self._read(FACT_TABLE)
        return 0 if df is None else int(df.groupBy("load_day").count().agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0))).first()[0])

    def days_with_facts(self) -> DataFrame:
        """``day`` for every partition of the fact table."""
        df = self._read(FACT_TABLE)
        return self.spark.createDataFrame([], "day date") if df is None else df.select(F.col("load_day").alias("day")).distinct()

    def last_fact_key(self) -> int:
        """The greatest sales id that any run gave out."""
        keys = self._read(FACT_KEYS)
        return 0 if keys is None else int(keys.agg(F.coalesce(F.max("last_key"), F.lit(0))).first()[0])

    def facts_of(self, orders: DataFrame) -> DataFrame:
        """The facts of ``orders``, read from the days on which runs put them."""
        noted = self._read(FACT_DAYS)
        days = [] if noted is None else [r[0] for r in noted.join(orders, "order_id", "left_semi").select("day").distinct().collect()]
        return self.facts(days).join(orders, "order_id", "left_semi")

    def replace_facts(self, orders: DataFrame, new_facts: DataFrame, run_id: int) -> list:
        """Put ``new_facts`` in the place of all facts of ``orders`` (``order_id``); returns the days that this touches.

        The days where old facts may lie come from what earlier runs noted, so only the partitions of touched days are read.
        ``new_facts`` must not read the fact table lazily.
        """
        noted = self._read(FACT_DAYS)
        new = new_facts.select("order_id", F.col("load_date").alias("day"))
        days = new.select("day")
        if noted is not None:
            days = days.unionByName(noted.join(orders, "order_id", "left_semi").select("day"))
            new = new.unionByName(noted.where(F.col("run_id") == run_id).select("order_id", "day"))
        days, new = days.distinct().checkpoint(), new.distinct().checkpoint()
        new.write.mode("overwrite").parquet(os.path.join(self.path(FACT_DAYS), f"run_id={run_id}"))
        top = new_facts.agg(F.greatest(F.max("sales_id"), F.lit(self.last_fact_key())).alias("last_key")).checkpoint()
        top.write.mode("overwrite").parquet(os.path.join(self.path(FACT_KEYS), f"run_id={run_id}"))
        # one row per touched calendar day: bounded by the calendar
        day_list = sorted(r[0] for r in days.collect())
        kept = self.facts(day_list).join(orders, "order_id", "left_anti")
        self.rewrite_fact_days(kept.unionByName(new_facts).checkpoint(), days)
        return day_list

    def write_version(self, table: str, df: DataFrame, run_id: int, extra_metrics: dict | None = None, drop: tuple = ()) -> dict:
        """Write ``df`` as this run's version, even if it is empty; metrics are measured while writing, before ``drop`` columns go."""
        obs = Observation()
        metrics = [F.count(F.lit(1)).alias("rows")] + [c.alias(n) for n, c in (extra_metrics or {}).items()]
        df.observe(obs, *metrics).drop(*drop).write.mode("overwrite").parquet(os.path.join(self.path(table), f"run_id={run_id}"))
        return dict(obs.get)
