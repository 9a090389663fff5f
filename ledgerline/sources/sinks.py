"""Writing tables: batch loads, year layouts, snapshots and retention rewrites.

Every sink writes Parquet with Spark and reports what it wrote as a small
DataFrame computed from the written data or from metrics gathered while
writing.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline.context import path_exists


def write_by_year(spark: SparkSession, df: DataFrame, date_col: str, path: str, year_col: str = "load_year") -> DataFrame:
    """Write ``df`` partitioned by the year of ``date_col``; return rows per written year.

    A filter on the year column then reads only matching folders; NULL dates
    land in one folder whose year reads back as NULL.
    """
    df.withColumn(year_col, F.year(F.col(date_col))).write.mode("overwrite").partitionBy(year_col).parquet(path)
    back = spark.read.parquet(path)
    return back.groupBy(F.col(year_col).cast("int").alias(year_col)).agg(F.count(F.lit(1)).alias("row_count"))


def batch_of_day(time_col: str = "extracted_at"):
    """The batch id of a row landed on a day: that day as yyyyMMdd000000."""
    return (F.date_format(F.col(time_col), "yyyyMMdd").cast("long") * 1000000).alias("batch_id")


def load_batches(df: DataFrame, path: str, truncate_first: bool = True) -> dict:
    """Load rows that carry ``batch_id`` into the batch table at ``path``.

    Appending (``truncate_first=False``) replaces only the partitions of the
    batches being loaded, so loading a batch again leaves the same table;
    truncating replaces the whole table. Returns the rows written.
    """
    obs = Observation()
    mode = "static" if truncate_first else "dynamic"
    (df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").option("partitionOverwriteMode", mode)
     .partitionBy("batch_id").parquet(path))
    return dict(obs.get)


def load_daily_batches(spark: SparkSession, extracts: DataFrame, path: str, truncate_first: bool = True,
                       time_col: str = "extracted_at") -> DataFrame:
    """Land extracts one batch per calendar day of ``time_col``, in day order, and return the final table.

    Appending batch by batch only ever replaces the batch being loaded, so
    the days land in one write with the same result; with truncation only the
    last day survives, so only that day is written.
    """
    keyed = extracts.where(F.col(time_col).isNotNull()).withColumn("batch_id", batch_of_day(time_col))
    if truncate_first:
        last = keyed.agg(F.max("batch_id")).first()[0]
        if last is None:
            return spark.createDataFrame([], keyed.schema)
        keyed = keyed.where(F.col("batch_id") == last)
    load_batches(keyed, path, truncate_first)
    return spark.read.parquet(path).select(*keyed.columns)


#: Tables that a snapshot of the reporting layer holds
SNAPSHOT_TABLES = ("FACT_SALES", "DIM_CUSTOMER", "DIM_PRODUCT")


def snapshot_name(table: str, as_of: datetime) -> str:
    return f"{table.lower()}_bak_{as_of:%Y%m%d%H%M%S}"


def snapshot_of(spark: SparkSession, table: str, root: str, as_of: datetime) -> tuple[str, DataFrame]:
    """Name and rows of a table's snapshot. One that is missing, or whose writing never ended, is an error."""
    name = snapshot_name(table, as_of)
    path = os.path.join(root, "snapshots", name)
    if not path_exists(spark, os.path.join(path, "_SUCCESS")):
        raise FileNotFoundError(f"no complete snapshot {name} under {root}")
    return name, spark.read.parquet(path)


def snapshot_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str, as_of: datetime) -> DataFrame:
    """Copy each table to ``<name>_bak_<yyyyMMddHHmmss>``; an existing snapshot is never overwritten."""
    rows = []
    for name, df in tables.items():
        snap = snapshot_name(name, as_of)
        obs = Observation()
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(os.path.join(root, "snapshots", snap))
        rows.append((name, snap, int(obs.get["rows"])))
    return spark.createDataFrame(rows, "table_name string, snapshot_name string, rows_copied bigint")


def purge_tables(spark: SparkSession, tables: dict[str, DataFrame], out_root: str, cutoff: datetime,
                 time_col: str = "extracted_at") -> DataFrame:
    """Rewrite each table without rows landed before ``cutoff``; NULL times and rows at the cutoff stay.

    Counts of deleted and kept rows are gathered while the kept rows are
    written, so each table is read once.
    """
    rows = []
    for name, df in tables.items():
        old = F.col(time_col) < F.lit(cutoff)
        obs = Observation()
        tagged = df.observe(obs, F.sum(F.when(old, 1).otherwise(0)).alias("deleted"), F.count(F.lit(1)).alias("total"))
        tagged.where(~old | F.col(time_col).isNull()).write.mode("overwrite").parquet(os.path.join(out_root, name))
        m = obs.get
        deleted = int(m["deleted"] or 0)
        rows.append((name, deleted, int(m["total"]) - deleted))
    return spark.createDataFrame(rows, "table_name string, rows_deleted bigint, rows_kept bigint")
