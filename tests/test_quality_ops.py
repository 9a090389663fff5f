"""Quality gates, reconciliation and operational reports: thresholds, empty inputs and brute-force checks."""

from datetime import date, datetime, timedelta
from decimal import Decimal as D

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerline.operators import oplog as L
from ledgerline.operators import quality as Q
from ledgerline.operators.ranges import count_events_in_ranges
from ledgerline.sources import schemas
from ledgerline.sources.extracts import Extracts


def staged_customers(spark, passed, total):
    rows = [(i, "N" if i < passed else None, "a@b.com", None, None, None, None, None, None, None, "CRM", f"S{i}", None, "Y", 1)
            for i in range(total)]
    return spark.createDataFrame(rows, schemas.STG_CUSTOMERS)


def test_customer_gate_uses_unrounded_share(spark):
    df = staged_customers(spark, 18999, 20000)
    r = Q.validate_staging_customers(df).collect()[0]
    assert r["pass_percentage"] == D("95.00") and r["status"] == "FAIL" and r["records_failed"] == 1001
    c = Q.check_completeness("STG_CUSTOMERS", df).collect()[0]
    assert c["pass_percentage"] == D("95.00") and c["status"] == "PASS"


def test_gates_on_empty_tables(spark):
    empty = spark.createDataFrame([], schemas.STG_CUSTOMERS)
    r = Q.validate_staging_customers(empty).collect()[0]
    assert r["pass_percentage"] is None and r["status"] == "FAIL"
    c = Q.check_completeness("stg_customers", empty).collect()[0]
    assert c["pass_percentage"] == D("0.00") and c["status"] == "FAIL"
    p = {x["table_name"]: x for x in Q.profile_staging(empty, spark.createDataFrame([], schemas.STG_ORDERS), spark.createDataFrame([], schemas.STG_PRODUCTS)).collect()}
    assert p["STG_CUSTOMERS"]["complete_percent"] is None and p["STG_CUSTOMERS"]["warning"] == "N"
    with pytest.raises(ValueError):
        Q.check_completeness("NO_SUCH_TABLE", empty)


def test_reconciliation_limits_are_exclusive(spark):
    stg = staged_customers(spark, 100, 100)
    clean = spark.createDataFrame([(i,) for i in range(95)], "x int")
    orders = spark.createDataFrame([], schemas.CLEAN_ORDERS)
    out = {r["entity"]: r for r in Q.reconcile_staging_clean(stg, clean, spark.createDataFrame([], schemas.STG_ORDERS), orders,
                                                             spark.createDataFrame([], schemas.STG_PRODUCTS), clean.limit(0)).collect()}
    assert out["CUSTOMERS"]["difference"] == 5 and out["CUSTOMERS"]["difference_percent"] == D("5.00") and out["CUSTOMERS"]["alert"] == "N"
    co = spark.createDataFrame([(1, "O1", None, None, None, None, None, None, None, None, None, None, None, None, D("100.00"), "X", "COMPLETED", None, "N", 1, None)], schemas.CLEAN_ORDERS)
    facts = spark.createDataFrame([(1, "O1", 1, 1, 1, None, None, None, None, None, None, D("99.00"), None, None, None, "COMPLETED", None, None)], schemas.FACT_SALES)
    r = Q.reconcile_clean_reporting(co, facts).collect()[0]
    assert r["revenue_difference"] == D("1.00") and r["alert"] == "N"


def audit_rows(spark, start):
    rows = [(1, "SP_MASTER_ETL", "START_FULL", None, None, start, start, D("0"), "RUNNING", "u", 1),
            (2, "SP_MASTER_ETL", "END_FULL", None, None, start, start + timedelta(minutes=30), D("1800"), "SUCCESS", "u", 1)]
    return spark.createDataFrame(rows, schemas.ETL_AUDIT)


@pytest.mark.parametrize("hours,alert", [(25.04, "N"), (25.05, "Y")])
def test_health_staleness(spark, hours, alert):
    as_of = datetime(2026, 1, 1)
    start = as_of - timedelta(hours=hours)
    errors = spark.createDataFrame([], schemas.ETL_ERRORS)
    checks = spark.createDataFrame([(1, date(2025, 12, 1), "T", "C", 1, 0, 1, D("0"), "FAIL", None),
                                    (2, date(2025, 12, 2), "T", "C", 1, 1, 0, D("100"), "PASS", None)], schemas.QUALITY_CHECKS)
    r = L.health_check(audit_rows(spark, start), errors, checks, as_of).collect()[0]
    assert r["stale_alert"] == alert and r["failing_tables"] == 0 and r["health_status"] == "HEALTHY"


def test_latest_quality_status(spark):
    rows = [(1, date(2025, 1, 1), "A", "C", 1, 1, 0, D("100"), "FAIL", None), (2, date(2025, 1, 2), "A", "C", 1, 1, 0, D("100"), "PASS", None),
            (3, date(2025, 1, 3), "A", "C", 1, 0, 1, D("10"), "FAIL", None), (4, date(2025, 1, 4), "A", "C", 1, 0, 1, D("20"), "FAIL", None),
            (5, date(2025, 1, 4), "b", "C", 1, 0, 1, D("20"), "FAIL", None)]
    out = {r["table_name"]: r for r in L.latest_quality_status(spark.createDataFrame(rows, schemas.QUALITY_CHECKS)).collect()}
    assert out["A"]["consecutive_failures"] == 2 and out["A"]["latest_pass_percentage"] == D("20.00") and out["A"]["checks"] == 4
    assert out["b"]["consecutive_failures"] == 1


def test_range_counts_match_brute_force(spark, sf0001):
    ex = Extracts(spark, sf0001)
    stats = L.run_statistics(ex.etl_audit, ex.etl_errors).toPandas()
    errs = ex.etl_errors.toPandas()
    for _, r in stats.iterrows():
        if pd.isna(r["total_duration_minutes"]):
            assert r["total_errors"] == 0
            continue
        end = r["run_time"] + pd.Timedelta(minutes=float(r["total_duration_minutes"]))
        lo = ((errs["error_timestamp"] >= r["run_time"]) & (errs["error_timestamp"] <= end - pd.Timedelta(seconds=1))).sum()
        hi = ((errs["error_timestamp"] >= r["run_time"]) & (errs["error_timestamp"] <= end + pd.Timedelta(seconds=1))).sum()
        assert lo <= r["total_errors"] <= hi


def test_interval_counting_edges(spark):
    t = datetime(2025, 1, 1, 10)
    events = spark.createDataFrame([(t,), (t + timedelta(minutes=30),), (t + timedelta(hours=2),), (None,)], "ts timestamp_ntz")
    ranges = spark.createDataFrame([(1, t, t + timedelta(minutes=30)), (2, t + timedelta(minutes=1), t + timedelta(hours=3)),
                                    (3, t + timedelta(hours=5), t + timedelta(hours=6))], "k int, s timestamp_ntz, e timestamp_ntz")
    got = {r["k"]: r["events_in_range"] for r in count_events_in_ranges(events, "ts", ranges, "k", "s", "e").collect()}
    assert got == {1: 2, 2: 2, 3: 0}


def test_resolve_and_log_errors(spark, sf0001):
    ex = Extracts(spark, sf0001)
    e = ex.etl_errors
    res = e.where(F.col("error_code") == e.first()["error_code"]).select("error_id", F.lit("retried").alias("notes"),
                                                                        F.lit(datetime(2026, 1, 1)).alias("resolved_at"))
    once = L.resolve_errors(e, res)
    twice = L.resolve_errors(once, res)
    assert sorted(once.collect()) == sorted(twice.collect()) and once.count() == e.count()
    logged = L.log_errors(e, datetime(2026, 1, 1))
    assert logged.where(F.length("error_message") > 1000).count() == 0 and logged.where("status != 'PENDING'").count() == 0
