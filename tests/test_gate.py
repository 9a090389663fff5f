"""The gate after a run, and repeating a batch after a source failed, on the smallest tables."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import gate, recovery, runs
from ledgerline.plans.batch import context
from ledgerline.plans.warehouse import Warehouse

SEVERITY = {"COMPLETENESS_CHECK": "HIGH", "RECONCILE_STAGING_CLEAN": "MEDIUM", "RECONCILE_CLEAN_REPORTING": "CRITICAL"}


@pytest.fixture(scope="module")
def loaded(spark, sf0001, tmp_path_factory):
    wh, ctx = Warehouse(spark, str(tmp_path_factory.mktemp("gate"))), context()
    assert runs.run_full_etl(spark, sf0001, wh, ctx).first()["pipeline_status"] == "SUCCESS"
    return wh, ctx


def test_gate_raises_one_alert_per_failed_check_and_replaces_them(loaded):
    wh, ctx = loaded
    for threshold in (0, 100.01, 100.01, 0):  # every table passes, then every table fails
        rows = gate.run_quality_gate(wh, ctx, threshold).collect()
        assert len({(r["check_name"], r["subject"]) for r in rows}) == len(rows) == 9
        failed = [r for r in rows if r["failed"] == "Y"]
        assert sum(r["check_name"] == "COMPLETENESS_CHECK" for r in failed) == (5 if threshold else 0)
        assert all(r["severity"] == (SEVERITY[r["check_name"]] if r["failed"] == "Y" else None) for r in rows)
        assert {(r["active_alerts"], r["pending_errors"], r["health_status"]) for r in rows} == {
            (len(failed), 0, "UNHEALTHY" if threshold else "HEALTHY")}
        assert wh.batches("error_log").count() == len(failed)
        assert wh.batches("data_quality_metrics").count() == 5


def test_pending_error_makes_a_batch_unhealthy(spark, loaded):
    wh, ctx = loaded
    alerts = runs.alert_rows("HIGH", spark.createDataFrame([("made up for the test", None)], "error_message string, notes string"), ctx)
    runs.record_alerts(wh, ctx, alerts.withColumn("status", F.lit("PENDING")), "TEST")
    assert {(r["pending_errors"], r["health_status"]) for r in gate.run_quality_gate(wh, ctx, 0).collect()} == {(1, "UNHEALTHY")}


def test_repeated_batch_completes_the_warehouse(spark, sf0001, scratch):
    broken = os.path.join(scratch, "sources")
    os.makedirs(broken)
    for name in ("crm_accounts", "product_master", "order_headers", "order_lines"):
        shutil.copyfile(os.path.join(sf0001, f"{name}.parquet"), os.path.join(broken, f"{name}.parquet"))
    with open(os.path.join(broken, "erp_customers.parquet"), "w") as f:
        f.write("deliberately corrupted for the test")
    wh, ctx = Warehouse(spark, os.path.join(scratch, "wh")), context()
    got = recovery.run_attempts(spark, [broken, sf0001, sf0001], wh, ctx).collect()
    clean = recovery.run_attempts(spark, [sf0001], Warehouse(spark, os.path.join(scratch, "clean")), ctx).collect()
    attempts = [[tuple(r)[1:] for r in got if r["attempt"] == n] for n in (1, 2, 3)]
    assert attempts[1] == attempts[2] == [tuple(r)[1:] for r in clean] and len(clean) == 10
    assert {r[3:] for r in attempts[0]} == {("PARTIAL", 1)} and {r[3:] for r in attempts[1]} == {("SUCCESS", 0)}
    assert {r[0] for r in attempts[0] if r[2] != "SUCCESS"} == {"STG_CUSTOMERS"}
    assert attempts[0][0][1] < attempts[1][0][1]
