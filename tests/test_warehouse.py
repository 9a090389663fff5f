"""Warehouse runs: invariants, re-runs, multi-batch merges and failure handling on the smallest tables."""

import os
import shutil
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import aggregates as A
from ledgerline.operators import facts as FX
from ledgerline.plans import runs
from ledgerline.plans.batch import BatchFlow, context
from ledgerline.plans.warehouse import Warehouse
from ledgerline.sources.extracts import Extracts

SOURCES = ["crm_accounts", "erp_customers", "product_master", "order_headers", "order_lines"]


@pytest.fixture(scope="module")
def flow(spark, sf0001):
    return BatchFlow(spark, sf0001, context())


def test_eligible_orders_are_facts_plus_rejects(flow):
    eligible = {r[0] for r in FX.eligible_orders(flow.clean_orders).select("source_order_id").collect()}
    facts = [r[0] for r in flow.facts.select("order_id").collect()]
    rejects = [r[0] for r in flow.rejects.select("order_id").collect()]
    assert len(facts) == len(set(facts)) and not (set(facts) & set(rejects))
    assert set(facts) | set(rejects) == eligible


def test_daily_revenue_sums_to_fact_revenue(flow):
    daily = A.agg_daily_sales(flow.facts, flow.dim_date)
    total_daily = daily.agg(F.sum("total_revenue")).first()[0] or Decimal(0)
    total_facts = A.sales_facts(flow.facts).agg(F.sum("total_amount")).first()[0] or Decimal(0)
    assert total_daily == total_facts
    for r in daily.collect():
        exact = r["total_revenue"] / r["total_orders"]
        assert abs(r["average_order_value"] - exact) <= Decimal("0.005")


def test_fact_measures(flow):
    for r in flow.facts.limit(50).collect():
        assert r["subtotal_amount"] + r["tax_amount"] == r["total_amount"]
        assert r["order_status"] not in ("CANCELLED", "FAILED", None)


def test_rerun_changes_nothing(spark, sf0001, scratch):
    wh = Warehouse(spark, scratch)
    ctx = context()
    first = runs.run_full_etl(spark, sf0001, wh, ctx).collect()
    daily1 = sorted(wh.current("agg_daily_sales").collect())
    facts1 = sorted(wh.facts().drop("sales_id").collect())
    second = runs.run_full_etl(spark, sf0001, wh, ctx).collect()
    assert [r["pipeline_status"] for r in first] == ["SUCCESS"] == [r["pipeline_status"] for r in second]
    assert sorted(wh.current("agg_daily_sales").collect()) == daily1
    assert sorted(wh.facts().drop("sales_id").collect()) == facts1
    assert wh.batches("stg_orders", batch_id=ctx.batch_id).count() == first[0]["stg_orders_loaded"]


def test_two_batches_merge_and_keep_days(spark, sf0001, scratch):
    wh = Warehouse(spark, scratch)
    per_batch = 0
    for as_of in (datetime(2025, 12, 1), datetime(2026, 1, 1)):
        stats = runs.run_full_etl(spark, sf0001, wh, context(as_of), visible_until=as_of).collect()[0]
        assert stats["pipeline_status"] == "SUCCESS"
        per_batch += BatchFlow(spark, sf0001, context(as_of), visible_until=as_of).facts.count()
    # the two windows hold different orders, so the fact table holds both batches' facts
    assert wh.facts().count() == per_batch
    days = {r[0] for r in wh.facts().select("load_date").distinct().collect()}
    assert {r[0] for r in wh.current("agg_daily_sales").select("agg_date").collect()} == days
    dim = wh.current("dim_customer")
    assert dim.groupBy("customer_id").count().where("count > 1").count() == 0
    b1 = wh.version("agg_daily_sales", 20251201000000)
    b2 = wh.current("agg_daily_sales")
    kept = b1.join(b2, "agg_date", "left_anti").count()
    assert kept == 0
    assert b2.count() >= b1.count()


def test_missing_source_fails_its_phase(spark, sf0001, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    for t in SOURCES:
        if t != "crm_accounts":
            shutil.copyfile(os.path.join(sf0001, f"{t}.parquet"), os.path.join(src, f"{t}.parquet"))
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    stats = runs.run_full_etl(spark, src, wh, context()).collect()[0]
    assert stats["pipeline_status"] == "PARTIAL" and stats["total_errors"] == 1
    staged = {r["table_name"]: r["status"] for r in wh.batches("audit_log").collect() if r["table_name"]}
    assert staged["STG_CUSTOMERS"] == "PARTIAL"
    os.remove(os.path.join(src, "order_lines.parquet"))
    wh2 = Warehouse(spark, os.path.join(scratch, "wh2"))
    stats2 = runs.run_full_etl(spark, src, wh2, context()).collect()[0]
    assert stats2["pipeline_status"] == "FAILURE" and stats2["fact_sales_records"] == 0


def test_cleansing_requires_a_staged_batch(spark, scratch):
    with pytest.raises(ValueError):
        runs.run_cleansing(spark, Warehouse(spark, scratch), context())


def test_scd2_merge_against_two_snapshots(spark):
    from datetime import date

    from ledgerline.operators import dimensions as W

    d1, d2 = datetime(2025, 12, 1), datetime(2026, 1, 1)
    s1 = spark.createDataFrame([("A", "a@x", "1"), ("B", "b@x", None), ("C", "c@x", "3")], "customer_id string, email string, phone string")
    s2 = spark.createDataFrame([("A", "a@x", "1"), ("B", "b@x", "2"), ("D", "d@x", "4")], "customer_id string, email string, phone string")
    dim = W.merge_scd2(None, s1, "customer_id", ["email", "phone"], d1)
    dim = W.merge_scd2(dim, s2, "customer_id", ["email", "phone"], d2)
    got = sorted(((r["customer_id"], r["phone"], r["effective_date"], r["end_date"], r["is_current"]) for r in dim.collect()),
                 key=lambda t: (t[0], t[2]))
    open_end = date(9999, 12, 31)
    assert got == [("A", "1", d1.date(), open_end, "Y"), ("B", None, d1.date(), d2.date(), "N"), ("B", "2", d2.date(), open_end, "Y"),
                   ("C", "3", d1.date(), open_end, "Y"), ("D", "4", d2.date(), open_end, "Y")]


def test_rejects_daily_sums_to_rejects(spark, sf0001, flow):
    from ledgerline.plans import jobs

    daily = jobs.fact_rejects_daily(spark, sf0001)
    assert daily.agg(F.sum("orders")).first()[0] == flow.rejects.count()


def test_warehouse_constraints(spark):


    dd = spark.createDataFrame([(20250101,), (20250101,), (None,)], "date_id bigint")
    dc = spark.createDataFrame([(1,), (2,)], "customer_sk bigint")
    dp = spark.createDataFrame([(1,)], "product_sk bigint")
    fs = spark.createDataFrame([(1, 1, 1, 20250101), (2, 3, 1, 20250102), (2, None, 1, 20250101)],
                               "sales_id bigint, customer_sk bigint, product_sk bigint, date_sk bigint")
    stg = {"stg_customers": spark.createDataFrame([("x" * 21,), ("ok",)], "phone string")}
    out = {(r["check_name"], r["table_name"], r["column_name"]): r["violations"] for r in FX.check_warehouse_constraints(
        {"dim_date": dd, "dim_customer": dc, "dim_product": dp, "fact_sales": fs}, stg, {"stg_customers": {"phone": 20}}).collect()}
    assert out[("PK_DUPLICATE", "dim_date", "date_id")] == 1 and out[("PK_NULL", "dim_date", "date_id")] == 1
    assert out[("PK_DUPLICATE", "fact_sales", "sales_id")] == 1
    assert out[("FK_ORPHAN", "fact_sales", "customer_sk")] == 1 and out[("FK_ORPHAN", "fact_sales", "date_sk")] == 1
    assert out[("TOO_LONG", "stg_customers", "phone")] == 1



def test_fresh_run_breaks_no_key(spark, sf0001):
    from ledgerline.plans import jobs

    bad = jobs.check_warehouse_constraints(spark, sf0001).where("check_name != 'TOO_LONG' and violations > 0").collect()
    assert bad == []


def landed_copy(sf0001, folder, unreadable=()):
    """The extracts in a folder of their own; those in ``unreadable`` are deliberately corrupted for the test."""
    os.makedirs(folder)
    for t in SOURCES:
        path = os.path.join(folder, f"{t}.parquet")
        shutil.copyfile(os.path.join(sf0001, f"{t}.parquet"), path)
        if t in unreadable:
            with open(path, "r+b") as f:
                f.seek(4)
                f.write(b"\0" * (os.path.getsize(path) // 2))
    return folder


def test_unreadable_source_is_logged_and_a_clean_rerun_clears_the_log(spark, sf0001, scratch):
    from ledgerline.plans import jobs

    broken = landed_copy(sf0001, os.path.join(scratch, "broken"), ["erp_customers"])
    wh, ctx = Warehouse(spark, os.path.join(scratch, "wh")), context()
    stats = runs.run_full_etl(spark, broken, wh, ctx).collect()[0]
    assert (stats["pipeline_status"], stats["total_errors"]) == ("PARTIAL", 1)
    assert [r["error_context"] for r in wh.batches("error_log").collect()] == ["Loading from erp_customers"]
    assert wh.batches("audit_log").where("table_name = 'STG_CUSTOMERS'").first()["status"] == "PARTIAL"
    staged = jobs.stage_customers(spark, broken)
    assert sorted(staged.collect()) == sorted(jobs.stage_customers_crm(spark, sf0001).collect())

    assert runs.run_full_etl(spark, sf0001, wh, ctx).collect()[0]["total_errors"] == 0
    assert wh.batches("error_log").count() == 0


def test_older_batch_again_keeps_newer_facts(spark, sf0001, scratch):
    from ledgerline.plans import jobs

    wh = Warehouse(spark, scratch)
    days = datetime(2025, 12, 20), datetime(2026, 1, 1)

    def tables():
        return sorted(wh.facts().drop("sales_id").collect()), sorted(wh.current("agg_daily_sales").collect())

    for as_of in days:
        runs.run_full_etl(spark, sf0001, wh, context(as_of), visible_until=as_of).collect()
    before = tables()
    runs.run_full_etl(spark, sf0001, wh, context(days[0]), visible_until=days[0]).collect()
    assert tables() == before
    assert wh.facts().agg(F.sum("total_amount")).first()[0] == wh.current("agg_daily_sales").agg(F.sum("total_revenue")).first()[0]
    for table, key in (("clean_orders", "clean_order_id"), ("audit_log", "audit_id")):
        keys = [r[0] for r in wh.batches(table).select(key).collect()]
        assert len(keys) == len(set(keys)) > 0
    ids = [r[0] for r in wh.facts().select("sales_id").collect()]
    assert len(ids) == len(set(ids))
    assert sorted(jobs.merge_dim_product(spark, sf0001, *days).collect()) == sorted(wh.current("dim_product").collect())


def test_phases_on_their_own_write_audit_rows_and_share_the_error_log(spark, sf0001, scratch):
    wh, ctx = Warehouse(spark, scratch), context()
    runs.run_staging(spark, sf0001, wh, ctx)
    runs.run_cleansing(spark, wh, ctx)
    loads = [r["table_name"] for r in wh.batches("audit_log").collect()]
    assert sorted(loads) == ["CLEAN_CUSTOMERS", "CLEAN_ORDERS", "CLEAN_PRODUCTS", "STG_CUSTOMERS", "STG_ORDERS", "STG_PRODUCTS"]
    for source in ("FIRST", "SECOND", "SECOND"):
        alerts = spark.createDataFrame([("overdue", "made up for the test"), ("late", None)], "error_message string, notes string")
        assert runs.record_alerts(wh, ctx, runs.alert_rows("HIGH", alerts, ctx), source) == 2
    ids = [r["error_id"] for r in wh.batches("error_log").collect()]
    assert len(ids) == len(set(ids)) == 4


def test_rejected_sales_load_once_their_customer_is_known(spark, sf0001, scratch):
    wh, days = Warehouse(spark, scratch), (datetime(2025, 12, 10), datetime(2026, 1, 1))
    for as_of in days:
        assert runs.run_full_etl(spark, sf0001, wh, context(as_of), as_of, all_desks=True).first()["pipeline_status"] == "SUCCESS"

    def tables():
        return sorted(wh.facts().collect()), sorted(wh.current("agg_daily_sales").collect())

    before = {r["order_id"] for r in wh.facts().collect()}
    first = sorted(runs.replay_rejects(wh, context(days[1])).collect(), key=str)
    after = tables()
    orders = [r["order_id"] for r in after[0]]
    assert len(orders) == len(set(orders)) and before < set(orders)
    for r in first:
        assert (r["order_id"] in set(orders)) == (r["outcome"] == "LOADED") == (r["reason"] is None)
    assert set(orders) - before <= {r["order_id"] for r in first}
    assert wh.facts().agg(F.sum("total_amount")).first()[0] == wh.current("agg_daily_sales").agg(F.sum("total_revenue")).first()[0]
    assert wh.current("open_rejects").count() == sum(r["outcome"] == "REJECTED" for r in first)
    assert sorted(runs.replay_rejects(wh, context(days[1])).collect(), key=str) == first and tables() == after


def test_restore_puts_the_snapshot_back(spark, sf0001, scratch):
    from ledgerline.plans.jobs import _reporting_tables
    from ledgerline.sources.sinks import snapshot_tables

    wh, days = Warehouse(spark, scratch), (datetime(2025, 12, 1), datetime(2026, 1, 1))

    def tables():
        return [sorted(t.collect(), key=str) for t in (*_reporting_tables(wh).values(), wh.current("agg_daily_sales"))]

    runs.run_full_etl(spark, sf0001, wh, context(days[0]), days[0]).collect()
    saved = tables()
    snapshot_tables(spark, _reporting_tables(wh), wh.root, days[0])
    runs.run_full_etl(spark, sf0001, wh, context(days[1]), days[1]).collect()
    loaded = tables()
    with pytest.raises(FileNotFoundError):
        runs.restore_reporting_tables(wh, days[1])
    os.rename(os.path.join(scratch, "snapshots/dim_product_bak_20251201000000/_SUCCESS"), os.path.join(scratch, "ended"))
    with pytest.raises(FileNotFoundError):
        runs.restore_reporting_tables(wh, days[0])
    assert tables() == loaded
    os.rename(os.path.join(scratch, "ended"), os.path.join(scratch, "snapshots/dim_product_bak_20251201000000/_SUCCESS"))
    for counts in (loaded, saved):  # the second restore changes nothing
        report = runs.restore_reporting_tables(wh, days[0]).collect()
        assert [(r["rows_before"], r["rows_restored"]) for r in report] == [(len(a), len(b)) for a, b in zip(counts, saved)]
        assert tables() == saved
    runs.run_full_etl(spark, sf0001, wh, context(days[1]), days[1]).collect()
    assert [len(t) for t in tables()] == [len(t) for t in loaded]


def test_jobs_write_what_they_return(spark, sf0001, scratch, monkeypatch):
    from ledgerline.plans import jobs

    wh = Warehouse(spark, scratch)
    monkeypatch.setattr(jobs, "_warehouse", lambda *_: wh)
    b = context().batch_id
    flow = BatchFlow(spark, sf0001, context())
    assert jobs.stage_orders(spark, sf0001).count() == wh.batches("stg_orders", batch_id=b).count() == flow.stg_orders.count() > 0
    assert wh.has_batch("stg_orders_quarantine", b)
    assert jobs.build_clean_products(spark, sf0001).count() == wh.current("clean_products").count() == flow.clean_products.count() > 0
    columns = ["source_order_id", "final_amount", "status_description", "is_duplicate"]
    for _ in range(2):  # the batch's rows are replaced
        assert sorted(jobs.build_clean_orders(spark, sf0001).select(columns).collect(), key=str) == sorted(flow.clean_orders.select(columns).collect(), key=str)
        assert wh.batches("clean_orders").count() == flow.clean_orders.count() and wh.has_batch("clean_orders_quarantine", b)
        assert jobs.build_fact_sales(spark, sf0001).count() == wh.facts().count() == flow.facts.count() > 0
    assert wh.current("fact_rejects").count() == flow.rejects.count()
    dim = jobs.merge_dim_product(spark, sf0001)
    audited = wh.batches("audit_log").where("table_name = 'DIM_PRODUCT'").orderBy("batch_id").collect()
    inserted = dim.where("effective_date = date'2025-06-01'").count()
    assert [r["action"] for r in audited] == ["MERGE"] * 2 and audited[0]["records_affected"] == inserted > 0


def test_a_rewritten_day_lies_in_one_file(spark, scratch):
    """Facts of a day that many tasks hold are brought together before they are written."""
    wh = Warehouse(spark, scratch)
    facts = spark.range(40).selectExpr("id as sales_id", "cast(id as string) as order_id", "date_add(date'2025-01-01', cast(id % 4 as int)) as load_date")
    wh.rewrite_fact_days(facts.repartition(8), facts.selectExpr("load_date as day").distinct())
    stored = spark.read.parquet(wh.path("fact_sales"))
    assert wh.fact_count() == 40
    assert len(stored.inputFiles()) == 4


def test_an_extract_is_read_from_the_first_folder_it_landed_in(spark, scratch, sf0001):
    spark.read.parquet(f"{sf0001}/erp_customers.parquet").limit(1).write.parquet(f"{scratch}/erp_customers.parquet")
    ex = Extracts(spark, (scratch, sf0001))
    assert ex.erp_customers.count() == 1
    assert ex.crm_accounts.count() == Extracts(spark, sf0001).crm_accounts.count()
