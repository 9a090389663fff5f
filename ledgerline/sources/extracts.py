"""Reading the landed source extracts.

Extracts are read with their declared schemas (no inference), optionally cut
to what had landed by a given time, and reduced to each record's current row.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.context import path_exists
from ledgerline.sources import schemas


class MissingExtract(FileNotFoundError):
    """A source extract that has not landed (or cannot be found) in the source folder."""


def read_extract(spark: SparkSession, source_dir: str, name: str, visible_until: datetime | None = None) -> DataFrame:
    """One landed table, read with its declared schema.

    With ``visible_until``, only rows extracted at or before that time are
    returned; the predicate reaches the Parquet scan. A table that has not
    landed raises ``MissingExtract``.
    """
    path = os.path.join(source_dir, f"{name}.parquet")
    if not path_exists(spark, path):
        raise MissingExtract(f"extract {name} has not landed in {source_dir}")
    df = spark.read.schema(schemas.SOURCES[name]).parquet(path)
    if visible_until is not None:
        df = df.where(F.col("extracted_at") <= F.lit(visible_until))
    return df


#: Extracts that a source delivers apart, by the table whose rows they add to
DELIVERED_APART = {"crm_accounts": "crm_signups", "order_headers": "bulk_order_headers", "order_lines": "bulk_order_lines"}


class Extracts:
    """The landed extracts of one source folder, as seen at an optional cut-off time.

    Of several folders, an extract is taken from the first in which it has landed. With ``all_desks``, accounts and orders include those of the extracts in ``DELIVERED_APART``.
    """

    def __init__(self, spark: SparkSession, source_dir: str | tuple[str, ...], visible_until: datetime | None = None, all_desks: bool = False):
        self.spark = spark
        self.source_dir = source_dir
        self.visible_until = visible_until
        self.all_desks = all_desks

    def table(self, name: str) -> DataFrame:
        cut = self.visible_until if "extracted_at" in schemas.SOURCES[name].fieldNames() else None
        rows = self._read(name, cut)
        if self.all_desks and name in DELIVERED_APART:
            rows = rows.unionByName(self._read(DELIVERED_APART[name], cut))
        return rows

    def _read(self, name: str, cut: datetime | None) -> DataFrame:
        folders = (self.source_dir,) if isinstance(self.source_dir, str) else self.source_dir
        landed = (d for d in folders if path_exists(self.spark, os.path.join(d, f"{name}.parquet")))
        return read_extract(self.spark, next(landed, folders[-1]), name, cut)

    @property
    def crm_accounts(self) -> DataFrame:
        return self.table("crm_accounts")

    @property
    def erp_customers(self) -> DataFrame:
        return self.table("erp_customers")

    @property
    def product_master(self) -> DataFrame:
        return self.table("product_master")

    @property
    def order_headers(self) -> DataFrame:
        return self.table("order_headers")

    @property
    def order_lines(self) -> DataFrame:
        return self.table("order_lines")

    @property
    def etl_errors(self) -> DataFrame:
        return self.table("etl_errors")

    @property
    def etl_audit(self) -> DataFrame:
        return self.table("etl_audit")

    @property
    def quality_checks(self) -> DataFrame:
        return self.table("quality_checks")


LINE_COLUMNS = ["order_id", "sku", "quantity", "unit_price", "extracted_at"]


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The row that sorts first by ``order`` within each key.

    Spark plans ``row_number() = 1`` as a window group limit that also runs
    before the shuffle, so each map task forwards at most one row per key and
    a hot key does not land whole in one task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def current_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Each record's current row: the one with the greatest ``extracted_at``.

    Rows equal in key and ``extracted_at`` are copies of one another, so the
    remaining columns only break ties deterministically.
    """
    others = [c for c in df.columns if c not in keys and c != "extracted_at"]
    order = [F.col("extracted_at").desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in others]
    return latest_per_key(df, keys, order)


def current_headers(headers: DataFrame) -> DataFrame:
    """Latest header row of every order."""
    return current_rows(headers, ["order_id"])


def current_lines(current: DataFrame, lines: DataFrame, distinct: bool = True) -> DataFrame:
    """The distinct line rows of each current header: same order, extracted at or after it.

    ``current`` holds one row per order: ``order_id``, the header's
    ``extracted_at`` and any header columns to carry; the header time comes
    back as ``header_extracted_at``. Header columns depend on the order alone,
    so a distinct over all columns drops exactly the repeated line rows, and
    it runs as a hash aggregation that is combined before its shuffle.
    """
    hdr = current.withColumnRenamed("extracted_at", "header_extracted_at")
    joined = lines.join(hdr, "order_id").where(F.col("extracted_at") >= F.col("header_extracted_at"))
    return joined.distinct() if distinct else joined
