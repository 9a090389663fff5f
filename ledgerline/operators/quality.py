"""Data-quality gates and reconciliation.

Every check is one aggregation pass (counts and conditional counts together)
that returns a small result frame; thresholds default to the warehouse's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import rules as R


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def _pct(num: Column, den: Column, places: int, dtype: str) -> Column:
    return F.round(F.try_divide(num.cast("decimal(20,0)") * 100, den.cast("decimal(20,0)")), places).cast(dtype)


def validate_staging_customers(stg_customers: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Share of staged customers with a name and a valid email or phone; PASS on the unrounded share."""
    ok = F.col("customer_name").isNotNull() & (
        (R.email_valid(F.col("email")) == "Y") | (R.phone_valid(F.col("phone")) == "Y")
    )
    agg = stg_customers.agg(F.count(F.lit(1)).alias("records_checked"), _count_if(ok).alias("records_passed"))
    passed_share_ok = (F.col("records_checked") > 0) & (
        F.col("records_passed").cast("decimal(20,0)") >= F.col("records_checked").cast("decimal(20,0)") * F.lit(str(threshold)).cast("decimal(5,4)")
    )
    return agg.select(
        F.lit("STG_CUSTOMERS").alias("table_name"),
        F.lit("CUSTOMER_VALIDATION").alias("check_name"),
        "records_checked", "records_passed",
        (F.col("records_checked") - F.col("records_passed")).alias("records_failed"),
        _pct(F.col("records_passed"), F.col("records_checked"), 2, "decimal(5,2)").alias("pass_percentage"),
        F.when(passed_share_ok, "PASS").otherwise("FAIL").alias("status"),
    )


def profile_staging(stg_customers: DataFrame, stg_orders: DataFrame, stg_products: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Row counts of the three staging tables and, for customers, the share of complete records."""
    complete = F.col("customer_name").isNotNull() & F.col("source_id").isNotNull()
    cust = stg_customers.agg(F.count(F.lit(1)).alias("row_count"), _count_if(complete).alias("_complete"))
    warn = (F.col("row_count") > 0) & (
        F.col("_complete").cast("decimal(20,0)") < F.col("row_count").cast("decimal(20,0)") * F.lit(str(threshold)).cast("decimal(5,4)")
    )
    rows = [
        cust.select(
            F.lit("STG_CUSTOMERS").alias("table_name"), "row_count",
            _pct(F.col("_complete"), F.col("row_count"), 1, "decimal(4,1)").alias("complete_percent"),
            F.when(warn, "Y").otherwise("N").alias("warning"),
        )
    ]
    for name, df in (("STG_ORDERS", stg_orders), ("STG_PRODUCTS", stg_products)):
        rows.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.lit(None).cast("decimal(4,1)").alias("complete_percent"), F.lit("N").alias("warning"),
        ))
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


# What a row must satisfy to pass each table's completeness check.
COMPLETENESS_RULES = {
    "STG_CUSTOMERS": lambda: F.col("customer_name").isNotNull() & F.col("source_id").isNotNull(),
    "STG_ORDERS": lambda: F.col("order_id").isNotNull() & F.col("customer_id").isNotNull()
    & (F.col("order_quantity") > 0) & (F.col("unit_price") > 0),
    "STG_PRODUCTS": lambda: F.col("product_name").isNotNull() & (F.col("unit_price") > 0),
    "CLEAN_CUSTOMERS": lambda: F.col("data_quality_score") >= 70,
    "FACT_SALES": lambda: F.col("customer_sk").isNotNull() & F.col("product_sk").isNotNull() & (F.col("total_amount") > 0),
}


def check_completeness(table_name: str, df: DataFrame, threshold_percent: float = 95) -> DataFrame:
    """One completeness check: PASS when the rounded pass percentage reaches the threshold; empty gives 0."""
    key = table_name.upper()
    if key not in COMPLETENESS_RULES:
        raise ValueError(f"no completeness rule for table {table_name!r}")
    agg = df.agg(F.count(F.lit(1)).alias("records_checked"), _count_if(COMPLETENESS_RULES[key]()).alias("records_passed"))
    pct = F.coalesce(_pct(F.col("records_passed"), F.col("records_checked"), 2, "decimal(5,2)"), F.lit(0).cast("decimal(5,2)"))
    return agg.select(
        F.lit(key).alias("table_name"),
        F.lit("COMPLETENESS_CHECK").alias("check_name"),
        "records_checked", "records_passed",
        (F.col("records_checked") - F.col("records_passed")).alias("records_failed"),
        pct.alias("pass_percentage"),
        F.when(pct >= F.lit(threshold_percent), "PASS").otherwise("FAIL").alias("status"),
    )


def check_completeness_all(tables: dict[str, DataFrame], threshold_percent: float = 95) -> DataFrame:
    out = None
    for name, df in tables.items():
        one = check_completeness(name, df, threshold_percent)
        out = one if out is None else out.unionByName(one)
    return out


def _side_counts(stg: DataFrame, clean: DataFrame) -> DataFrame:
    """Row counts of two tables in one aggregation over their union (no join needed)."""
    tagged = stg.select(F.lit(1).alias("_s"), F.lit(0).alias("_c")).unionByName(
        clean.select(F.lit(0).alias("_s"), F.lit(1).alias("_c")))
    return tagged.agg(F.sum("_s").cast("long").alias("staging_count"), F.sum("_c").cast("long").alias("clean_count")).select(
        F.coalesce("staging_count", F.lit(0)).alias("staging_count"), F.coalesce("clean_count", F.lit(0)).alias("clean_count"))


def reconcile_staging_clean(
    stg_customers: DataFrame, clean_customers: DataFrame,
    stg_orders: DataFrame, clean_orders: DataFrame,
    stg_products: DataFrame, clean_products: DataFrame,
    max_customer_variance_percent: int = 5,
) -> DataFrame:
    """Count differences between staging and the clean layer; customers alert above the variance limit."""
    def counts(entity: str, stg: DataFrame, clean: DataFrame) -> DataFrame:
        return _side_counts(stg, clean).select(
            F.lit(entity).alias("entity"), "staging_count", "clean_count",
            F.abs(F.col("staging_count") - F.col("clean_count")).alias("difference"),
        )

    cust = counts("CUSTOMERS", stg_customers, clean_customers)
    over = F.col("difference") * 100 > F.col("staging_count") * max_customer_variance_percent
    cust = cust.select(
        "*",
        _pct(F.col("difference"), F.col("staging_count"), 2, "decimal(7,2)").alias("difference_percent"),
        F.when(over, "Y").otherwise("N").alias("alert"),
    )
    others = [
        counts("ORDERS", stg_orders, clean_orders.where(F.col("is_duplicate") == "N")),
        counts("PRODUCTS", stg_products, clean_products),
    ]
    out = cust
    for o in others:
        out = out.unionByName(o.select("*", F.lit(None).cast("decimal(7,2)").alias("difference_percent"), F.lit("N").alias("alert")))
    return out


def reconcile_clean_reporting(clean_orders: DataFrame, facts: DataFrame, max_revenue_variance_percent: int = 1) -> DataFrame:
    """Count and revenue differences between non-duplicate clean orders and facts; alert above 1% of revenue.

    Both sides are tagged and summed in one aggregation over their union.
    """
    zero = F.lit(0).cast("decimal(15,2)")
    clean = clean_orders.where(F.col("is_duplicate") == "N").select(
        F.lit(True).alias("_clean"), F.col("final_amount").alias("_amount"),
        (~R.eligible_status(F.col("status_description"))).alias("_excluded"))
    fact = facts.select(F.lit(False).alias("_clean"), F.col("total_amount").alias("_amount"), F.lit(False).alias("_excluded"))
    agg = clean.unionByName(fact).agg(
        _count_if(F.col("_clean")).alias("clean_count"),
        _count_if(~F.col("_clean")).alias("fact_count"),
        F.coalesce(F.sum(F.when(F.col("_clean"), F.col("_amount"))), zero).cast("decimal(15,2)").alias("clean_revenue"),
        F.coalesce(F.sum(F.when(~F.col("_clean"), F.col("_amount"))), zero).cast("decimal(15,2)").alias("fact_revenue"),
        F.coalesce(F.sum(F.when(F.col("_clean") & F.col("_excluded"), F.col("_amount"))), zero).cast("decimal(15,2)").alias("excluded_revenue"),
    )
    rev_diff = F.abs(F.col("clean_revenue") - F.col("fact_revenue"))
    alert = rev_diff * 100 > F.col("clean_revenue") * max_revenue_variance_percent
    return agg.select(
        F.coalesce("clean_count", F.lit(0)).alias("clean_count"),
        F.coalesce("fact_count", F.lit(0)).alias("fact_count"),
        F.abs(F.coalesce("clean_count", F.lit(0)) - F.coalesce("fact_count", F.lit(0))).alias("count_difference"),
        "clean_revenue", "fact_revenue",
        rev_diff.cast("decimal(15,2)").alias("revenue_difference"),
        "excluded_revenue",
        F.when(alert, "Y").otherwise("N").alias("alert"),
    )
