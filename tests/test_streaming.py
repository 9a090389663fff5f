"""Streaming jobs against batch versions of the same computation, including a stop and restart."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import aggregates as A
from ledgerline.plans.batch import BatchFlow, context
from ledgerline.plans.warehouse import Warehouse
from ledgerline.sources import schemas
from ledgerline.sources.extracts import read_extract
from ledgerline.streaming import incremental, monitors


def land(spark, source_dir, root, name, groups=3):
    """Write a table as several files, oldest extracts first, so the stream sees several batches."""
    df = read_extract(spark, source_dir, name)
    ts = "extracted_at" if "extracted_at" in df.columns else "error_timestamp"
    bounds = [r[0] for r in df.selectExpr(f"percentile_approx({ts}, array(0.33, 0.66))").collect()][0]
    parts = [df.where(F.col(ts) < bounds[0]), df.where((F.col(ts) >= bounds[0]) & (F.col(ts) < bounds[1])),
             df.where((F.col(ts) >= bounds[1]) | F.col(ts).isNull())]
    path = os.path.join(root, name)
    for p in parts[:groups]:
        p.coalesce(1).write.mode("append").parquet(path)
    return path


def test_quarantine_equals_batch_and_resumes(spark, sf0001, scratch):
    path = land(spark, sf0001, scratch, "order_lines")
    clean, bad, ck = (os.path.join(scratch, x) for x in ("clean", "bad", "ck"))
    monitors.quarantine_order_lines(spark, path, schemas.ORDER_LINES, clean, bad, ck, files_per_batch=1)
    monitors.quarantine_order_lines(spark, path, schemas.ORDER_LINES, clean, bad, ck, files_per_batch=1)
    lines = read_extract(spark, sf0001, "order_lines")
    want = lines.withColumn("reason", monitors.line_reject_reason(F.col("sku"), F.col("quantity"), F.col("unit_price")))
    got_bad = spark.read.parquet(bad).drop("epoch")
    got_clean = spark.read.parquet(clean).drop("epoch")
    assert got_bad.count() + got_clean.count() == lines.count()
    assert sorted(got_bad.collect()) == sorted(want.where("reason is not null").collect())


def test_daily_order_counts_match_batch(spark, sf0001, scratch):
    path = land(spark, sf0001, scratch, "order_headers")
    state = os.path.join(scratch, "state")
    monitors.count_orders_by_day(spark, path, schemas.ORDER_HEADERS, state, os.path.join(scratch, "ck"), 30, files_per_batch=1)
    got = {r["day"]: r for r in monitors.daily_order_counts(spark, state).collect()}
    h = read_extract(spark, sf0001, "order_headers").where("order_date is not null").toPandas()
    h["day"] = h["order_date"].dt.date
    h["on_time"] = h["extracted_at"] <= h["order_date"] + __import__("pandas").Timedelta(days=30)
    for day, g in h.groupby("day"):
        per = g.groupby("order_id")["on_time"].any()
        assert got[day]["orders"] == per.sum()
        assert got[day]["late_rows"] == (~g["on_time"]).sum()
        assert got[day]["late_only_orders"] == (~per).sum()


def test_error_bursts_match_batch(spark, sf0001, scratch):
    path = land(spark, sf0001, scratch, "etl_errors")
    state = os.path.join(scratch, "state")
    log = Warehouse(spark, os.path.join(scratch, "warehouse"))
    monitors.watch_error_bursts(spark, path, schemas.ETL_ERRORS, state, log, os.path.join(scratch, "ck"), threshold=2, files_per_batch=1)
    got = sorted(monitors.error_bursts(spark, state, threshold=2).collect())
    e = read_extract(spark, sf0001, "etl_errors")
    want = e.groupBy("procedure_name", F.date_trunc("hour", "error_timestamp").alias("window_start")).agg(
        F.count(F.lit(1)).alias("errors"), F.count_distinct("error_code").alias("distinct_codes")).where("errors >= 2")
    assert got == sorted(want.select("procedure_name", F.col("window_start").cast("timestamp_ntz"), "errors", "distinct_codes").collect())
    alerts = log.batches("error_log").select("error_context", "error_timestamp").collect()
    assert sorted(map(tuple, alerts)) == [(r["procedure_name"], r["window_start"]) for r in got]


def test_a_burst_raises_one_alert_when_it_is_complete(spark, scratch):
    path, log = os.path.join(scratch, "errors"), Warehouse(spark, os.path.join(scratch, "warehouse"))

    def arrive(*minutes):  # errors made up for the test, then a run of the stream from where it stopped
        rows = [(i, "LOAD", "TIMEOUT", None, None, None, datetime(2025, 3, 1, 7, m), "PENDING", None, None) for i, m in enumerate(minutes)]
        spark.createDataFrame(rows, schemas.ETL_ERRORS).coalesce(1).write.mode("append").parquet(path)
        monitors.watch_error_bursts(spark, path, schemas.ETL_ERRORS, os.path.join(scratch, "state"), log, os.path.join(scratch, "ck"), threshold=3)
        return [(r["error_id"], r["record_count"], r["batch_id"]) for r in log.batches("error_log").collect()]

    assert arrive(1, 2) == []
    assert arrive(59, 0) == [(1, 4, 1)]
    assert arrive(30) == [(1, 4, 1)]


@pytest.mark.slow
def test_incremental_equals_full_run(spark, sf0001, scratch):
    landing = os.path.join(scratch, "landing")
    land(spark, sf0001, landing, "order_headers")
    land(spark, sf0001, landing, "order_lines")
    ctx = context(datetime(2026, 1, 1), days_back=100000)
    got = incremental.run_incremental_orders(spark, landing, sf0001, os.path.join(scratch, "state"), ctx, files_per_batch=1)
    flow = BatchFlow(spark, sf0001, ctx)
    want = A.agg_daily_sales(flow.facts, flow.dim_date)
    assert sorted(got.collect()) == sorted(want.collect())


def test_only_touched_buckets_are_read(spark, scratch):
    job = incremental.IncrementalOrders.__new__(incremental.IncrementalOrders)
    job.spark, job.root = spark, scratch
    rows = spark.range(1000).selectExpr("id as order_id", "id % 7 as quantity")
    job.land(rows.where("order_id < 900"), 0)
    job.land(rows.where("order_id >= 900"), 1)
    job.land(rows.where("order_id >= 900"), 1)  # a replay
    assert job.landed(rows).count() == 1000
    one = job.landed(rows.where("order_id = 17"))
    assert "(bucket" in one._jdf.queryExecution().toString().split("PartitionFilters:")[1].split("PushedFilters")[0]
    assert one.select("bucket").distinct().count() == 1 and one.where("order_id = 17").count() == 1 and one.count() < 60


@pytest.mark.slow
def test_incremental_resumes_after_stop_and_replays_safely(spark, sf0001, scratch):
    landing = os.path.join(scratch, "landing")
    state = os.path.join(scratch, "state")
    ctx = context(datetime(2026, 1, 1), days_back=100000)
    # First run sees two of the three file groups of each table.
    land(spark, sf0001, landing, "order_headers", groups=2)
    land(spark, sf0001, landing, "order_lines", groups=2)
    incremental.run_incremental_orders(spark, landing, sf0001, state, ctx, files_per_batch=1).collect()
    # The rest arrives; the restarted stream picks up only the new files.
    for name in ("order_headers", "order_lines"):
        df = read_extract(spark, sf0001, name)
        bounds = df.selectExpr("percentile_approx(extracted_at, array(0.33, 0.66))").first()[0]
        df.where((F.col("extracted_at") >= bounds[1]) | F.col("extracted_at").isNull()).coalesce(1).write.mode("append").parquet(
            os.path.join(landing, name))
    got = incremental.run_incremental_orders(spark, landing, sf0001, state, ctx, files_per_batch=1)
    flow = BatchFlow(spark, sf0001, ctx)
    want = sorted(A.agg_daily_sales(flow.facts, flow.dim_date).collect())
    assert sorted(got.collect()) == want
    # Replaying an already processed micro-batch changes nothing.
    job = incremental.IncrementalOrders(spark, state, ctx, (read_extract(spark, sf0001, "crm_accounts"), read_extract(spark, sf0001, "erp_customers")),
                                        read_extract(spark, sf0001, "product_master"))
    landed = spark.read.parquet(os.path.join(state, "landed"))
    first_epoch = landed.agg(F.min("epoch")).first()[0]
    # the stream hands a replayed batch over from its source files; here those rows are copied out of the landing first
    replay = landed.where(F.col("epoch") == first_epoch).drop("epoch").checkpoint()
    job.process(replay, first_epoch)
    assert sorted(job.daily().collect()) == want


def test_a_day_of_facts_lies_in_one_file(spark, sf0001, scratch):
    """However many tasks hold a micro-batch, they don't each write a file for every day."""
    tables = {name: read_extract(spark, sf0001, name) for name in ("crm_accounts", "erp_customers", "product_master", "order_headers", "order_lines")}
    job = incremental.IncrementalOrders(spark, scratch, context(days_back=100000), (tables["crm_accounts"], tables["erp_customers"]), tables["product_master"])
    job.process(incremental._envelope(tables["order_headers"], tables["order_lines"]), 0)
    files = spark.read.parquet(job.path("fact_sales")).select("day", F.input_file_name().alias("file")).distinct()
    assert job.facts().count() > 0
    assert files.groupBy("day").count().where("count > 1").isEmpty()
