"""Shared helpers: DuckDB over the extract tables, and order-insensitive frame comparison."""

from __future__ import annotations

import os
from decimal import Decimal

import duckdb

TABLES = ["crm_accounts", "erp_customers", "product_master", "order_headers", "order_lines", "etl_errors", "etl_audit", "quality_checks"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(source_dir, t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in records), key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, expected: list[tuple], columns: list[str] | None = None):
    got = rows_of(spark_df.select(*(columns or spark_df.columns)).collect())
    want = rows_of(expected)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
