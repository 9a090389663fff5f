"""Counting timestamped events inside time ranges without pairing them.

A range [start, end] holds count(events <= end) - count(events < start). Both
prefix counts come from one sort of events and range bounds together within
hour buckets, plus the running total of earlier buckets. The work grows with
events + ranges, never with their product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_events_in_ranges(events: DataFrame, ts_col: str, ranges: DataFrame, key: str, start_col: str, end_col: str) -> DataFrame:
    """``key``, ``events_in_range``: events with start <= ts <= end, per range with both bounds present."""
    key_type = ranges.schema[key].dataType
    ev = events.where(F.col(ts_col).isNotNull()).select(
        F.lit(None).cast(key_type).alias("_key"), F.col(ts_col).alias("_ts"), F.lit(0).alias("_kind"), F.lit(1).alias("_w"))
    valid = ranges.where(F.col(start_col).isNotNull() & F.col(end_col).isNotNull())
    # A start bound sorts before events at the same instant (strict), an end bound after them (inclusive).
    starts = valid.select(F.col(key).alias("_key"), F.col(start_col).alias("_ts"), F.lit(-1).alias("_kind"), F.lit(0).alias("_w"))
    ends = valid.select(F.col(key).alias("_key"), F.col(end_col).alias("_ts"), F.lit(1).alias("_kind"), F.lit(0).alias("_w"))
    rows = ev.unionByName(starts).unionByName(ends).withColumn("_bucket", F.date_trunc("hour", "_ts"))

    # One row per hour that holds an event or a bound: bounded by the time span covered, not by volume.
    per_bucket = rows.groupBy("_bucket").agg(F.sum("_w").alias("_n"))
    before = per_bucket.select("_bucket", F.coalesce(
        F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))

    w = Window.partitionBy("_bucket").orderBy("_ts", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bounds = rows.withColumn("_within", F.sum("_w").over(w)).where(F.col("_kind") != 0)
    counted = bounds.join(before, "_bucket").withColumn("_cnt", F.col("_before") + F.col("_within"))
    return counted.groupBy(F.col("_key").alias(key)).agg(
        (F.sum(F.when(F.col("_kind") == 1, F.col("_cnt")).otherwise(0))
         - F.sum(F.when(F.col("_kind") == -1, F.col("_cnt")).otherwise(0))).cast("long").alias("events_in_range")
    )
