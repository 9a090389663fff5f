"""Plan checks: no Python evaluation anywhere, filters and column pruning reach the Parquet scans."""

import contextlib
import io
from datetime import datetime

import pytest

from ledgerline.operators.staging import staged_order_lines
from ledgerline.plans import jobs
from ledgerline.plans.batch import context
from ledgerline.sources.extracts import Extracts

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF", "MapInArrow")

READ_ONLY_JOBS = [
    "validate_emails", "validate_phones", "validate_postal_codes", "stage_customers", "stage_orders", "stage_products",
    "cleanse_orders", "build_clean_orders", "build_fact_sales", "fact_rejects", "agg_daily_sales", "agg_customer_metrics",
    "agg_product_performance", "check_constraints", "current_order_view", "monthly_sales_by_category", "top_products_by_month",
    "approx_distinct_customers_daily", "approx_order_value_quantiles", "sku_price_drift", "run_statistics", "health_check",
    "scd2_customer_history", "flag_duplicate_orders", "order_status_transitions", "redelivered_rows",
]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", READ_ONLY_JOBS)
def test_no_python_in_plan(spark, sf0001, job):
    text = plan_text(getattr(jobs, job)(spark, sf0001))
    assert not any(node in text for node in PYTHON_NODES), job


def test_projection_reaches_the_scan(spark, sf0001):
    text = plan_text(jobs.validate_emails(spark, sf0001))
    assert "ReadSchema: struct<email:string>" in text and "ReadSchema: struct<smtp_addr:string>" in text


def test_visibility_cut_is_pushed_down(spark, sf0001):
    ex = Extracts(spark, sf0001, visible_until=datetime(2025, 12, 1))
    text = plan_text(ex.order_lines.select("order_id"))
    assert "PushedFilters: [IsNotNull(extracted_at), LessThanOrEqual(extracted_at," in text


def test_window_bounds_the_lines_that_staging_reads(spark, sf0001):
    ex = Extracts(spark, sf0001)
    lines = staged_order_lines(ex.order_headers, ex.order_lines, context(datetime(2026, 1, 1)))
    scan = next(s for s in plan_text(lines).split("\n\n") if "order_lines.parquet" in s)
    assert "PushedFilters" in scan and "GreaterThanOrEqual(extracted_at,ScalarSubquery" in scan.replace(" ", "")


def test_calendar_is_broadcast(spark, sf0001):
    text = plan_text(jobs.lookup_date_keys(spark, sf0001))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
