"""Streaming monitors over landed extracts.

Each monitor reads its extract folder as a file stream with a declared
schema and processes micro-batches with ``foreachBatch``. A micro-batch's
output is written to a partition keyed by its batch (epoch) id with dynamic
partition overwrite, so a replayed micro-batch replaces its own output and
nothing is counted twice; the stream's checkpoint records progress, so a
restarted stream resumes where it stopped. Final reports fold the
per-batch partials with a batch query.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.context import DEFAULT_USER, configure, path_exists
from ledgerline.plans.warehouse import Warehouse


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet folder as a file stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def write_epoch(df: DataFrame, epoch_id: int, path: str, extra_partitions: tuple = ()) -> None:
    """Write one micro-batch's rows under ``epoch=<id>``, replacing an earlier attempt of the same batch."""
    (df.withColumn("epoch", F.lit(int(epoch_id)).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("epoch", *extra_partitions).parquet(path))


def run_to_end(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now through ``handler`` and stop; progress goes to ``checkpoint``."""
    q = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if path_exists(spark, path):
        try:
            return spark.read.parquet(path)
        except AnalysisException:
            pass
    return spark.createDataFrame([], schema)


# ---- order line quarantine ----------------------------------------------------------

def line_reject_reason(sku: Column, quantity: Column, unit_price: Column) -> Column:
    """First failed rule of an order line, NULL when it passes; negative quantities are returns and pass."""
    return (
        F.when(sku.isNull() | (F.trim(sku) == ""), "NULL_SKU")
        .when(quantity.isNull(), "NULL_QUANTITY")
        .when(quantity == 0, "ZERO_QUANTITY")
        .when(unit_price.isNull(), "NULL_PRICE")
        .when(unit_price == 0, "ZERO_PRICE")
    )


def quarantine_order_lines(spark: SparkSession, lines_dir: str, schema: T.StructType, clean_path: str, quarantine_path: str,
                           checkpoint: str, files_per_batch: int | None = None) -> None:
    """Validate streamed order lines: passing lines to ``clean_path``, failing ones with a reason to ``quarantine_path``."""
    configure(spark)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        tagged = batch.withColumn("reason", line_reject_reason(F.col("sku"), F.col("quantity"), F.col("unit_price")))
        write_epoch(tagged.where(F.col("reason").isNull()).drop("reason"), epoch_id, clean_path)
        write_epoch(tagged.where(F.col("reason").isNotNull()), epoch_id, quarantine_path)

    run_to_end(read_stream(spark, lines_dir, schema, files_per_batch), handle, checkpoint)


# ---- daily order counts with lateness ------------------------------------------------

def count_orders_by_day(spark: SparkSession, headers_dir: str, schema: T.StructType, state_path: str, checkpoint: str,
                        lateness_days: int = 30, files_per_batch: int | None = None) -> None:
    """Stream headers into per-(day, order) partials: whether any row was on time and how many were late.

    A row is on time when it was extracted within ``lateness_days`` of its
    order date (event time); the verdict depends only on the row, so arrival
    order cannot change the counts.
    """
    configure(spark)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        rows = batch.where(F.col("order_date").isNotNull())
        on_time = F.col("extracted_at") <= F.col("order_date") + F.expr(f"INTERVAL {int(lateness_days)} DAYS")
        part = rows.groupBy(F.to_date("order_date").alias("day"), "order_id").agg(
            F.max(on_time.cast("int")).alias("on_time"), F.sum((~on_time).cast("int")).alias("late_rows"))
        write_epoch(part, epoch_id, state_path)

    run_to_end(read_stream(spark, headers_dir, schema, files_per_batch), handle, checkpoint)


def daily_order_counts(spark: SparkSession, state_path: str) -> DataFrame:
    """Fold the per-batch partials into one row per day."""
    st = _read_or_empty(spark, state_path, "day date, order_id bigint, on_time int, late_rows bigint, epoch bigint")
    per_order = st.groupBy("day", "order_id").agg(F.max("on_time").alias("on_time"), F.sum("late_rows").alias("late_rows"))
    return per_order.groupBy("day").agg(
        F.sum("on_time").cast("long").alias("orders"),
        F.sum("late_rows").cast("long").alias("late_rows"),
        F.sum(1 - F.col("on_time")).cast("long").alias("late_only_orders"),
    )


# ---- error bursts ---------------------------------------------------------------------------

BURST_SOURCE = "ERROR_BURSTS"


def watch_error_bursts(spark: SparkSession, errors_dir: str, schema: T.StructType, state_path: str, log: Warehouse, checkpoint: str,
                       threshold: int = 5, files_per_batch: int | None = None) -> None:
    """Stream errors into per-(step, clock hour) partials, and log an alert as soon as an hour holds ``threshold`` errors of a step.

    Each burst raises one alert, in the micro-batch that completes it, however late its errors arrive. Alerts go to the error
    log of ``log`` with the micro-batch's id as their batch, so one that is processed again after a stop replaces its own.
    """
    configure(spark)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        hour = F.window(F.col("error_timestamp").cast("timestamp"), "1 hour").start.cast("timestamp_ntz")
        part = batch.where(F.col("error_timestamp").isNotNull()).groupBy("procedure_name", hour.alias("window_start")).agg(
            F.count(F.lit(1)).alias("errors"), F.collect_set("error_code").alias("codes"))
        write_epoch(part, epoch_id, state_path)
        reached = bursts_reached(_read_or_empty(batch.sparkSession, state_path, ERROR_COUNTS), epoch_id, threshold)
        log.write_log("error_log", burst_alerts(reached), epoch_id, BURST_SOURCE)

    run_to_end(read_stream(spark, errors_dir, schema, files_per_batch), handle, checkpoint)


ERROR_COUNTS = "procedure_name string, window_start timestamp_ntz, errors bigint, codes array<string>, epoch bigint"


def bursts_reached(counts: DataFrame, epoch_id: int, threshold: int) -> DataFrame:
    """Steps and hours that hold ``threshold`` errors with this micro-batch, but didn't before; older hours aren't read."""
    first_hour = counts.where(F.col("epoch") == epoch_id).agg(F.min("window_start")).scalar()
    so_far = counts.where((F.col("window_start") >= first_hour) & (F.col("epoch") <= epoch_id))
    before = F.sum(F.when(F.col("epoch") < epoch_id, F.col("errors")).otherwise(0))
    return so_far.groupBy("procedure_name", "window_start").agg(F.sum("errors").alias("errors"), before.alias("before")).where(
        (F.col("errors") >= threshold) & (F.col("before") < threshold)).drop("before")


def error_bursts(spark: SparkSession, state_path: str, threshold: int = 5) -> DataFrame:
    """Steps and clock hours with at least ``threshold`` errors, with their distinct error codes."""
    st = _read_or_empty(spark, state_path, ERROR_COUNTS)
    agg = st.groupBy("procedure_name", "window_start").agg(
        F.sum("errors").cast("long").alias("errors"), F.array_distinct(F.flatten(F.collect_list("codes"))).alias("_codes"))
    return agg.where(F.col("errors") >= threshold).select(
        "procedure_name", "window_start", "errors", F.size("_codes").cast("long").alias("distinct_codes"))


def burst_alerts(bursts: DataFrame) -> DataFrame:
    """Error-log alert rows for error bursts, which are few: at most one for each step and hour."""
    return bursts.select(
        F.row_number().over(Window.orderBy("window_start", "procedure_name")).cast("long").alias("error_id"),
        F.lit("ALERT_MEDIUM").alias("procedure_name"), F.lit("ALERT").alias("error_code"),
        F.concat_ws("", F.lit("Error burst: "), F.col("procedure_name"), F.lit(" logged "), F.col("errors").cast("string"),
                    F.lit(" errors in the hour from "), F.col("window_start").cast("string")).alias("error_message"),
        F.col("procedure_name").alias("error_context"), F.col("errors").cast("long").alias("record_count"),
        F.col("window_start").alias("error_timestamp"), F.lit("ACTIVE").alias("status"), F.lit(None).cast("string").alias("notes"),
        F.lit(DEFAULT_USER).alias("created_by"))
