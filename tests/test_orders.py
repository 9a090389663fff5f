"""Order insights checked against brute-force pandas versions on the smallest tables."""

import math
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from ledgerline.operators import orders as O
from ledgerline.sources.extracts import Extracts

NOT_SOLD = {"CANCELLED", "FAILED", "UNKNOWN"}
STATUS = {"PENDING": "PENDING", "NEW": "PENDING", "SUBMITTED": "PENDING", "HELD": "PENDING", "PROCESSING": "PROCESSING",
          "IN PROGRESS": "PROCESSING", "SHIPPED": "SHIPPED", "IN TRANSIT": "SHIPPED", "COMPLETED": "COMPLETED",
          "DELIVERED": "COMPLETED", "DONE": "COMPLETED", "CANCELLED": "CANCELLED", "CANCEL": "CANCELLED",
          "REFUNDED": "CANCELLED", "FAILED": "FAILED", "ERROR": "FAILED"}


@pytest.fixture(scope="module")
def ex(spark, sf0001):
    return Extracts(spark, sf0001)


@pytest.fixture(scope="module")
def brute(ex):
    h = ex.order_headers.toPandas()
    ln = ex.order_lines.toPandas().drop_duplicates()
    cur = h.sort_values("extracted_at").groupby("order_id").tail(1)
    m = ln.merge(cur, on="order_id", suffixes=("", "_h"))
    m = m[m["extracted_at"] >= m["extracted_at_h"]]
    std = m["order_status"].map(lambda s: STATUS.get(s.strip().upper(), "UNKNOWN") if isinstance(s, str) else "UNKNOWN")
    m = m[m["order_date"].notna() & ~std.isin(NOT_SOLD) & m["quantity"].notna() & m["unit_price"].notna()].copy()

    def rev(r):
        d = r["discount_pct"] if r["discount_pct"] is not None and not pd.isna(r["discount_pct"]) else Decimal(0)
        return (r["quantity"] * r["unit_price"] * (1 - d / 100)).quantize(Decimal("0.01"), ROUND_HALF_UP)

    m["rev"] = m.apply(rev, axis=1)
    m["month"] = m["order_date"].dt.to_period("M").dt.to_timestamp().dt.date
    return h, m


def test_current_order_view(ex, brute):
    h, _ = brute
    got = {r["order_id"]: r for r in O.current_order_view(ex.order_headers, ex.order_lines).collect()}
    assert len(got) == h["order_id"].nunique()
    counts = h.groupby("order_id")["extracted_at"].nunique()
    for oid, n in counts.items():
        assert got[oid]["extract_count"] == n


def test_top_products(ex, brute):
    _, m = brute
    per = m[m["sku"].notna()].groupby(["month", "sku"])["rev"].sum().reset_index()
    got = {(r["month"], r["rank"]): (r["sku"], r["revenue"]) for r in O.top_products_by_month(ex.order_headers, ex.order_lines).collect()}
    for month, g in per.groupby("month"):
        g = g.sort_values(["rev", "sku"], ascending=[False, True]).head(10).reset_index(drop=True)
        for i, row in g.iterrows():
            assert got[(month, i + 1)] == (row["sku"], row["rev"])


def test_rfm_ranks(ex, brute, spark):
    from datetime import date
    _, m = brute
    m = m.assign(cust=m["cust_id"].str.strip())
    m = m[m["cust"].notna() & (m["cust"] != "")]
    per = m.groupby("cust").agg(last=("order_date", "max"), freq=("order_id", "nunique"), mon=("rev", "sum"))
    per["rec"] = per["last"].map(lambda t: (date(2026, 1, 1) - t.date()).days)
    n = len(per)
    got = {r["customer_id"]: r for r in O.customer_rfm_segments(ex.order_headers, ex.order_lines, pd.Timestamp("2026-01-01").to_pydatetime()).collect()}
    assert len(got) == n
    for c, r in per.iterrows():
        rr = 1 + (per["rec"] > r["rec"]).sum()
        fr = 1 + (per["freq"] < r["freq"]).sum()
        mr = 1 + (per["mon"] < r["mon"]).sum()
        exp = [1 + math.floor(5 * (x - 1) / n) for x in (rr, fr, mr)]
        assert [got[c]["r_score"], got[c]["f_score"], got[c]["m_score"]] == exp


def test_quantile_ranks_within_tolerance(ex, brute):
    _, m = brute
    values = m.groupby(["order_id", "month"])["rev"].sum().reset_index()
    got = {r["month"]: r for r in O.approx_order_value_quantiles(ex.order_headers, ex.order_lines).collect()}
    for month, g in values.groupby("month"):
        vals = sorted(g["rev"])
        n = len(vals)
        assert got[month]["orders"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            v = got[month][col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1e-9


def test_approx_distinct_customers(ex):
    h = ex.order_headers.toPandas()
    h = h[h["order_date"].notna()]
    h["day"] = h["order_date"].dt.date
    exact = h.assign(c=h["cust_id"].str.strip()).groupby("day")["c"].nunique()
    got = {r["day"]: r["distinct_customers"] for r in O.approx_distinct_customers_daily(ex.order_headers).collect()}
    for day, n in exact.items():
        if n < 100:
            assert got[day] == n
        else:
            assert abs(got[day] - n) <= 0.05 * n


def test_distinct_customers_of_small_and_large_days(spark):
    days = {"2025-03-01": 99, "2025-03-02": 3000, "2025-03-03": 60000}
    headers = [spark.range(n).selectExpr(f"timestamp'{day}' as order_date", "concat('C', id) as cust_id", "id as order_id") for day, n in days.items()]
    got = {str(r["day"]): r for r in O.approx_distinct_customers_daily(headers[0].union(headers[1]).union(headers[2]).union(headers[0])).collect()}
    assert got["2025-03-01"]["distinct_customers"] == 99 and got["2025-03-02"]["distinct_customers"] == 3000
    assert abs(got["2025-03-03"]["distinct_customers"] - 60000) <= 3000
    assert {day: r["orders_seen"] for day, r in got.items()} == days


def test_anomaly_baseline(ex, brute):
    rows = O.daily_sales_anomalies(ex.order_headers, ex.order_lines).orderBy("day").collect()
    daily = {r["day"]: r for r in O.daily_revenue(ex.order_headers, ex.order_lines).collect()}
    days = sorted(daily)
    for r in rows[:20]:
        i = days.index(r["day"])
        prev = [float(daily[d]["revenue"]) for d in days[i - 28:i]]
        mean = sum(prev) / 28
        assert abs(r["baseline_mean"] - mean) < 1e-6 * max(1.0, abs(mean))


def test_forecast_beats_flat_mean_on_held_out_weeks(spark, ex):
    history = O.daily_revenue(ex.order_headers, ex.order_lines).toPandas().sort_values("day")
    train, test = history.iloc[:-28], history.iloc[-28:]
    fc = O.forecast_daily_revenue(spark.createDataFrame(train), 28).toPandas()
    assert len(fc) == 28 and list(fc["day"]) == list(test["day"])
    err = (fc["forecast_revenue"].astype(float).values - test["revenue"].astype(float).values)
    flat = train["revenue"].astype(float).mean()
    flat_err = flat - test["revenue"].astype(float).values
    assert (abs(err)).mean() < (abs(flat_err)).mean()
