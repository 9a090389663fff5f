"""Date, customer and product dimensions.

The in-place merges follow the warehouse's Type 1 rule: a current row is
overwritten when a tracked attribute changes to a different non-NULL value,
and nothing is deleted. ``scd2_history`` keeps real history instead.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.keys import number_rows, number_rows_in_order
from ledgerline.sources import schemas
from ledgerline.sources.conform import conform_to_schema

OPEN_END = date(9999, 12, 31)


def build_dim_date(spark: SparkSession, start_year: int = 2020, end_year: int = 2030) -> DataFrame:
    """One row per day from 1 January of ``start_year`` to 31 December of ``end_year``.

    The fiscal quarter is the calendar quarter of the date plus 90 days, while
    the fiscal year stays the calendar year; weekends are Saturday and Sunday.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.make_date(F.lit(start_year), F.lit(1), F.lit(1)),
                             F.make_date(F.lit(end_year), F.lit(12), F.lit(31)))).alias("d")
    )
    shifted = F.date_add("d", 90)
    out = days.select(
        F.date_format("d", "yyyyMMdd").cast("long").alias("date_id"),
        F.col("d").alias("date_value"),
        F.upper(F.date_format("d", "EEEE")).alias("day_of_week"),
        F.dayofmonth("d").alias("day_of_month"),
        F.month("d").alias("month_num"),
        F.upper(F.date_format("d", "MMMM")).alias("month_name"),
        F.quarter("d").alias("quarter_num"),
        F.year("d").alias("year_num"),
        F.concat(F.lit("FY"), F.year(shifted).cast("string"), F.lit("Q"), F.quarter(shifted).cast("string")).alias("fiscal_quarter"),
        F.year("d").alias("fiscal_year"),
        F.when(F.dayofweek("d").isin(1, 7), "Y").otherwise("N").alias("is_weekend"),
        F.lit("N").alias("is_holiday"),
        F.lit(None).cast("string").alias("holiday_name"),
    )
    return conform_to_schema(out, schemas.DIM_DATE)


def lookup_date_keys(df: DataFrame, date_col: str, dim_date: DataFrame, out_col: str = "date_sk") -> DataFrame:
    """Attach the calendar key of the day containing ``date_col``; NULL or outside the calendar gives -1.

    The calendar holds one row per day of a bounded year range, so it is
    broadcast and the large side is never shuffled.
    """
    cal = dim_date.select(F.col("date_value").alias("_day"), F.col("date_id").alias("_date_id"))
    joined = df.join(F.broadcast(cal), F.to_date(F.col(date_col)) == F.col("_day"), "left")
    return joined.withColumn(out_col, F.coalesce(F.col("_date_id"), F.lit(-1)).cast("long")).drop("_day", "_date_id")


def customer_lifetime_metrics(clean_customers: DataFrame, clean_orders: DataFrame) -> DataFrame:
    """Per clean customer: first and last order date, lifetime value and order count.

    Orders are aggregated per customer before the join, so a customer with
    very many orders costs one row in the join.
    """
    per_customer = clean_orders.where(F.col("clean_customer_id").isNotNull()).groupBy("clean_customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.sum("final_amount").alias("total_lifetime_value"),
        F.count("clean_order_id").alias("order_count"),
    )
    out = clean_customers.select("clean_customer_id", F.col("source_customer_id").alias("customer_id")).join(
        per_customer, "clean_customer_id", "left"
    )
    return out.select(
        "customer_id", "first_order_date", "last_order_date",
        F.col("total_lifetime_value").cast("decimal(15,2)").alias("total_lifetime_value"),
        F.coalesce("order_count", F.lit(0)).cast("long").alias("order_count"),
    )


def dim_customer_source(clean_customers: DataFrame, lifetime: DataFrame) -> DataFrame:
    """The rows a customer merge reads: clean attributes with lifetime metrics, keyed by source customer id."""
    return clean_customers.select(
        F.col("source_customer_id").alias("customer_id"), "customer_name", "email", "phone", "city", "state",
        "country", F.col("customer_type_standardized").alias("customer_type"),
    ).join(lifetime, "customer_id", "left")


def reject_duplicate_keys(source: DataFrame, key: str) -> None:
    """Raise when ``source`` holds a business key twice; a merge would be ambiguous."""
    dup = source.groupBy(key).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"merge source holds business key {key}={dup[0][0]!r} more than once")


def _changed(tracked: list[str]) -> Column:
    """True when a tracked column differs with both values present (NULL never triggers)."""
    cond = F.lit(False)
    for c in tracked:
        cond = cond | F.coalesce(F.col(f"t.{c}") != F.col(f"s.{c}"), F.lit(False))
    return cond


def _max_key(existing: DataFrame | None, key: str) -> int:
    if existing is None:
        return 0
    return int(existing.agg(F.coalesce(F.max(key), F.lit(0))).first()[0])


def type1_merge(
    existing: DataFrame | None,
    source: DataFrame,
    business_key: str,
    surrogate: str,
    tracked: list[str],
    updated: list[str],
    insert_values: dict[str, Column],
    target_schema,
    as_of: datetime,
    check_keys: bool = True,
) -> DataFrame:
    """Upsert ``source`` into the current rows of ``existing``.

    The result carries ``_change``: 'I' for inserted rows, 'U' for rows a
    real change updated, NULL otherwise; writers count it and drop it.
    ``check_keys=False`` skips the duplicate-key check for a source that is
    unique by construction.
    """
    if check_keys:
        reject_duplicate_keys(source, business_key)
    eff = F.lit(as_of.date())
    fields = target_schema.fieldNames()
    parts = []
    if existing is None:
        fresh = source
    else:
        parts.append(conform_to_schema(existing.where(F.col("is_current") != "Y"), target_schema).withColumn("_change", F.lit(None).cast("string")))
        current = existing.where(F.col("is_current") == "Y")
        joined = current.alias("t").join(source.alias("s"), F.col(f"t.{business_key}") == F.col(f"s.{business_key}"), "left")
        hit = F.col("s." + business_key).isNotNull() & _changed(tracked)
        cols = [
            (F.when(hit, F.col(f"s.{f}")).otherwise(F.col(f"t.{f}")) if f in updated else F.col(f"t.{f}"))
            .cast(target_schema[f].dataType).alias(f)
            for f in fields
        ]
        parts.append(joined.select(*cols, F.when(hit, F.lit("U")).alias("_change")))
        fresh = source.join(current.select(business_key), business_key, "left_anti")

    inserts = fresh.select(
        *[insert_values.get(f, F.col(f) if f in source.columns else F.lit(None)).alias(f) for f in fields if f != surrogate]
    ).withColumn("effective_date", eff).withColumn("end_date", F.lit(OPEN_END)).withColumn("is_current", F.lit("Y"))
    inserts = number_rows(inserts, [business_key], surrogate, start=_max_key(existing, surrogate))
    parts.insert(0, conform_to_schema(inserts, target_schema).withColumn("_change", F.lit("I")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CUSTOMER_TRACKED = ["email", "phone", "city", "customer_type"]
CUSTOMER_UPDATED = ["email", "phone", "city", "customer_type", "state", "country", "last_order_date",
                    "total_lifetime_value", "order_count"]
PRODUCT_TRACKED = ["unit_cost", "unit_price", "is_discontinued"]
PRODUCT_UPDATED = ["unit_cost", "unit_price", "is_discontinued", "margin_percent"]


def merge_dim_customer(existing: DataFrame | None, source: DataFrame, as_of: datetime, check_keys: bool = True) -> DataFrame:
    """Type 1 upsert of the customer dimension from ``dim_customer_source`` rows."""
    return type1_merge(
        existing, source, "customer_id", "customer_sk", CUSTOMER_TRACKED, CUSTOMER_UPDATED,
        {"active_flag": F.lit("Y"), "source_system": F.lit("STAGING")},
        schemas.DIM_CUSTOMER, as_of, check_keys,
    )


def dim_product_source(clean_products: DataFrame) -> DataFrame:
    """The rows a product merge reads, keyed by product code."""
    return clean_products.select(
        F.col("source_product_id").alias("product_id"), "product_name",
        F.col("category_standardized").alias("category"), "subcategory", "unit_cost", "unit_price",
        "margin_percent", "supplier_id", "is_discontinued",
    )


def merge_dim_product(existing: DataFrame | None, source: DataFrame, as_of: datetime, check_keys: bool = True) -> DataFrame:
    """Type 1 upsert of the product dimension from ``dim_product_source`` rows."""
    return type1_merge(
        existing, source, "product_id", "product_sk", PRODUCT_TRACKED, PRODUCT_UPDATED, {},
        schemas.DIM_PRODUCT, as_of, check_keys,
    )


def scd2_history(rows: DataFrame, key: str, tracked: list[str], time_col: str = "extracted_at") -> DataFrame:
    """Type 2 history of ``rows``: a version opens whenever the tracked values change (NULL-safe).

    ``rows`` holds the key, the time column and the tracked values; exact
    repeats collapse first. A version is valid over [effective_date, end_date);
    when two versions open on one day the later replaces the earlier.
    """
    distinct = rows.select(key, time_col, *tracked).distinct()
    w = Window.partitionBy(key).orderBy(time_col)
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    marked = distinct.withColumn("_first", F.row_number().over(w) == 1).withColumn("_same", same)
    opens = marked.where(F.col("_first") | ~F.col("_same")).withColumn("effective_date", F.to_date(time_col))
    day_w = Window.partitionBy(key, "effective_date").orderBy(F.col(time_col).desc())
    versions = opens.withColumn("_rn", F.row_number().over(day_w)).where(F.col("_rn") == 1)
    nxt = F.lead("effective_date").over(Window.partitionBy(key).orderBy("effective_date"))
    return versions.select(
        key, *tracked, "effective_date",
        F.coalesce(nxt, F.lit(OPEN_END)).alias("end_date"),
        F.when(nxt.isNull(), "Y").otherwise("N").alias("is_current"),
    )


def merge_scd2(existing: DataFrame | None, source: DataFrame, key: str, tracked: list[str], as_of: datetime) -> DataFrame:
    """Type 2 merge of a snapshot into a versioned table.

    A key whose tracked values changed (NULL-safe) has its current version
    closed at as_of's date and a new version opened; a change on the day a
    version opened replaces that version. New keys open a version.
    """
    eff = F.lit(as_of.date())
    cols = [c for c in source.columns]
    if existing is None:
        return source.withColumn("effective_date", eff).withColumn("end_date", F.lit(OPEN_END)).withColumn("is_current", F.lit("Y"))
    closed = existing.where(F.col("is_current") != "Y")
    current = existing.where(F.col("is_current") == "Y")
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(f"t.{c}").eqNullSafe(F.col(f"s.{c}"))
    j = current.alias("t").join(source.alias("s"), F.col(f"t.{key}") == F.col(f"s.{key}"), "full")
    t_cols = [F.col(f"t.{c}").alias(c) for c in cols] + [F.col("t.effective_date").alias("effective_date")]
    unchanged = j.where(F.col(f"s.{key}").isNull() | (F.col(f"t.{key}").isNotNull() & same)).select(
        *t_cols, F.col("t.end_date").alias("end_date"), F.col("t.is_current").alias("is_current"))
    changed = j.where(F.col(f"t.{key}").isNotNull() & F.col(f"s.{key}").isNotNull() & ~same)
    expired = changed.where(F.col("t.effective_date") < eff).select(*t_cols, eff.alias("end_date"), F.lit("N").alias("is_current"))
    opened = j.where(F.col(f"s.{key}").isNotNull() & (F.col(f"t.{key}").isNull() | ~same)).select(
        *[F.col(f"s.{c}").alias(c) for c in cols], eff.alias("effective_date"), F.lit(OPEN_END).alias("end_date"), F.lit("Y").alias("is_current"))
    return closed.unionByName(unchanged).unionByName(expired).unionByName(opened)


def assign_surrogate_keys(existing: DataFrame | None, codes: DataFrame, code_col: str, key_col: str) -> DataFrame:
    """Stable keys: existing codes keep theirs; new codes continue after the maximum in code order."""
    new_codes = codes.select(code_col).where(F.col(code_col).isNotNull()).distinct()
    if existing is not None:
        new_codes = new_codes.join(existing.select(code_col), code_col, "left_anti")
    numbered = number_rows_in_order(new_codes, [code_col], key_col, start=_max_key(existing, key_col))
    if existing is None:
        return numbered
    return existing.select(code_col, key_col).unionByName(numbered)
