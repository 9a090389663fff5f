"""Surrogate keys without a single-task global sort.

``number_rows`` gives distinct keys from a hash bucket of a unique ordering
key and the row's rank inside its bucket: one shuffle, no global step, and
the same key on every recomputation or task retry.

``number_rows_in_order`` gives consecutive keys in a global order that do not
depend on how the input was split: rows are range-partitioned, numbered within
their range, and shifted by the row counts of the ranges before them. Range
bounds come from sampling, so the ranged rows are checkpointed once; only one
row per range reaches the global offset window and the broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.context import checkpoint_dir


def _partitions(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return buckets
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def key_or_spread(key: Column, row_id: Column) -> Column:
    """``key`` for a left join; rows without one get a value of their own that matches nothing, so they don't meet in one task."""
    return F.coalesce(key, F.concat(F.lit("\u0000"), row_id))


def number_rows(df: DataFrame, order: list[str | Column], key: str, start: int = 0, buckets: int | None = None,
                dedupe: bool = False) -> DataFrame:
    """Add ``key``: distinct bigints greater than ``start``; ``order`` must identify a row uniquely.

    A row's bucket is a hash of its ordering key and its rank is its position
    within the bucket, so the key depends only on the data and the bucket
    count, never on how Spark happens to split or coalesce the rows. With
    ``dedupe``, rows equal in the ``order`` columns collapse to one first.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    n = _partitions(df, buckets)
    rows = df.dropDuplicates([c for c in order if isinstance(c, str)]) if dedupe else df
    bucket = F.pmod(F.xxhash64(*cols), F.lit(n))
    rank = F.row_number().over(Window.partitionBy("_bucket").orderBy(*cols))
    keyed = rows.withColumn("_bucket", bucket).withColumn("_rank", rank)
    return keyed.withColumn(key, (F.lit(int(start) + 1) + F.col("_bucket") + F.lit(n) * (F.col("_rank") - 1)).cast("long")).drop(
        "_bucket", "_rank")


def number_rows_in_order(df: DataFrame, order: list[str], key: str, start: int = 0, buckets: int | None = None) -> DataFrame:
    """Add ``key`` = start + 1, start + 2, ... consecutively in ``order`` (ascending, NULLs first)."""
    checkpoint_dir(df.sparkSession)
    n = _partitions(df, buckets)
    ranged = df.repartitionByRange(n, *order).withColumn("_bucket", F.spark_partition_id()).checkpoint(eager=True)
    local = F.row_number().over(Window.partitionBy("_bucket").orderBy(*[F.col(c).asc_nulls_first() for c in order]))
    ranked = ranged.withColumn("_local", local)
    counts = ranked.groupBy("_bucket").agg(F.max("_local").alias("_n"))
    offsets = counts.select(
        "_bucket",
        F.coalesce(F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
    )
    # one row per range: bounded by the partition count, safe to broadcast
    return (ranked.join(F.broadcast(offsets), "_bucket")
            .withColumn(key, (F.lit(int(start)) + F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_bucket", "_local", "_offset"))


def value_ranks(df: DataFrame, value_col: str, out_col: str, worse_is_greater: bool, buckets: int | None = None) -> DataFrame:
    """Add ``out_col`` = 1 + the number of rows whose ``value_col`` is strictly worse.

    Rows are first reduced to a histogram of distinct values; the histogram is
    range-partitioned in worse-first order, prefix counts are taken within
    each range and shifted by the totals of the ranges before it.
    """
    checkpoint_dir(df.sparkSession)
    n = _partitions(df, buckets)
    hist = df.groupBy(value_col).agg(F.count(F.lit(1)).alias("_cnt"))
    worse_first = F.col(value_col).desc() if worse_is_greater else F.col(value_col).asc()
    ranged = hist.repartitionByRange(n, worse_first).withColumn("_bucket", F.spark_partition_id()).checkpoint(eager=True)
    within = F.sum("_cnt").over(Window.partitionBy("_bucket").orderBy(worse_first).rowsBetween(Window.unboundedPreceding, -1))
    local = ranged.withColumn("_within", F.coalesce(within, F.lit(0)))
    totals = ranged.groupBy("_bucket").agg(F.sum("_cnt").alias("_tot"))
    offsets = totals.select("_bucket", F.coalesce(
        F.sum("_tot").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    # one row per range: bounded by the partition count, safe to broadcast
    ranks = local.join(F.broadcast(offsets), "_bucket").select(
        value_col, (F.lit(1) + F.col("_offset") + F.col("_within")).cast("long").alias(out_col))
    return df.join(ranks, value_col)
