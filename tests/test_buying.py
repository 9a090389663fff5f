"""Baskets, cohorts, expected orders and the sales cube against brute-force versions on the smallest tables."""

from collections import Counter
from datetime import datetime
from itertools import combinations

import pandas as pd
from pyspark.sql import functions as F

from ledgerline.operators import buying as B
from tests.test_orders import brute, ex  # noqa: F401


def test_pairs_of_products(ex, brute):
    m = brute[1]
    m = m[(m["quantity"] > 0) & m["sku"].notna()]
    baskets = [sorted(set(skus)) for _, skus in m[m["sku"].str.strip() != ""].groupby("order_id")["sku"]]
    orders = Counter(sku for b in baskets for sku in b)
    pairs = Counter(pair for b in baskets for pair in combinations(b, 2))
    got = {(r["sku_a"], r["sku_b"]): r for r in B.products_bought_together(ex.order_headers, ex.order_lines).collect()}
    assert {k: r["orders_together"] for k, r in got.items()} == dict(pairs)
    for (a, b), r in got.items():
        assert (r["orders_a"], r["orders_b"]) == (orders[a], orders[b])
        assert abs(r["lift"] - pairs[a, b] * len(baskets) / (orders[a] * orders[b])) < 1e-9 * r["lift"]


def test_cohorts(ex, brute):
    m = brute[1].assign(customer=brute[1]["cust_id"].str.strip())
    m = m[m["customer"].notna() & (m["customer"] != "")]
    m = m.assign(cohort=m.groupby("customer")["month"].transform("min"))
    sizes, last = m.groupby("cohort")["customer"].nunique(), m["month"].max()
    rows = B.customer_cohort_retention(ex.order_headers, ex.order_lines).collect()
    months = {c: (last.year - c.year) * 12 + last.month - c.month + 1 for c in sizes.index}
    assert Counter(r["cohort_month"] for r in rows) == months
    groups = {key: g for key, g in m.groupby(["cohort", "month"])}
    for r in rows:
        month = (pd.Timestamp(r["cohort_month"]) + pd.DateOffset(months=r["months_since"])).date()
        g = groups.get((r["cohort_month"], month))
        assert r["cohort_size"] == sizes[r["cohort_month"]]
        assert (r["active_customers"], r["revenue"]) == ((0, 0) if g is None else (g["customer"].nunique(), g["rev"].sum()))
        assert abs(float(r["retention_percent"]) - 100 * r["active_customers"] / r["cohort_size"]) <= 0.005 + 1e-9


def test_cube_subtotals(ex, brute):
    m = brute[1].assign(customer=brute[1]["cust_id"].str.strip().replace("", None))
    fiscal = pd.to_datetime(m["order_date"]) + pd.Timedelta(days=90)
    m = m.assign(quarter="FY" + fiscal.dt.year.astype(str) + "Q" + fiscal.dt.quarter.astype(str))
    rows = B.sales_cube(ex.order_headers, ex.order_lines, ex.product_master, ex.crm_accounts, ex.erp_customers).collect()
    got = {(r["fiscal_quarter"], r["customer_type"], r["category"]): r[3:] for r in rows}
    assert len(got) == len(rows)

    def figures(g):
        return g["order_id"].nunique(), g["customer"].nunique(), g["quantity"].sum(), g["rev"].sum()

    assert got[None, None, None] == figures(m)
    assert {k[0]: v for k, v in got.items() if k[0] and k[1:] == (None, None)} == {q: figures(g) for q, g in m.groupby("quarter")}
    for place in (1, 2):
        parts = [v for k, v in got.items() if [i for i in range(3) if k[i]] == [place]]
        assert sum(v[3] for v in parts) == got[None, None, None][3]


def test_expected_orders_beat_the_mean_and_ignore_what_came_later(ex):
    cutoff = datetime(2025, 10, 1)
    rows = B.predict_customer_orders(ex.order_headers, cutoff).toPandas()
    error = (rows["expected_orders"] - rows["actual_orders"]).abs().mean()
    assert error <= 0.5 * (rows["actual_orders"] - rows["actual_orders"].mean()).abs().mean()
    known = ex.order_headers.where(F.col("extracted_at") < cutoff)
    again = B.predict_customer_orders(known, cutoff).toPandas()
    columns = ["customer_id", "orders_before", "expected_orders"]
    assert again[columns].sort_values("customer_id").values.tolist() == rows[columns].sort_values("customer_id").values.tolist()


def test_cube_expands_cells_instead_of_orders(ex):
    """Subtotals are formed once, from sums by quarter, type and category; no order is copied for them."""
    cube = B.sales_cube(ex.order_headers, ex.order_lines, ex.product_master, ex.crm_accounts, ex.erp_customers)
    plan = cube._jdf.queryExecution().optimizedPlan().toString()
    expansions = [line for line in plan.splitlines() if "Expand [" in line]
    assert len(expansions) == 1
    assert "order_id" not in expansions[0]
