"""Daily, customer and product aggregates over the sales facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import rules as R
from ledgerline.sources import schemas
from ledgerline.sources.conform import conform_to_schema


def exact_mean(total: str, n: str, scale: int = 2) -> Column:
    """``total / n`` rounded half away from zero at ``scale`` places, computed in integers.

    Decimal division keeps only six places once precision runs out, which can
    round a true x.xx4999... up; integer units avoid the second rounding.
    """
    unit = 10 ** scale
    units = f"CAST({total} * {unit} AS DECIMAL(38,0))"
    q = f"((abs({units}) * 2 + {n}) div ({n} * 2))"
    signed = f"CASE WHEN {units} < 0 THEN -{q} ELSE {q} END"
    return F.expr(f"CASE WHEN {n} > 0 THEN CAST(CAST({signed} AS DECIMAL(38,0)) / {unit} AS DECIMAL(16,{scale})) END")


def sales_facts(facts: DataFrame) -> DataFrame:
    """Facts that count as sales (status not CANCELLED, FAILED or NULL)."""
    return facts.where(R.eligible_status(F.col("order_status")))


def agg_daily_sales(facts: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per calendar day with facts: order rows, quantity, revenue, cost, profit and exact mean order value.

    Facts are summed per date key first (partial aggregation before the
    shuffle); the bounded calendar then maps keys to days by broadcast.
    """
    per_key = sales_facts(facts).groupBy("date_sk").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("order_quantity").alias("total_quantity"),
        F.sum("total_amount").alias("total_revenue"),
        F.sum("cost_amount").alias("total_cost"),
        F.sum("profit_amount").alias("total_profit"),
    )
    cal = dim_date.select(F.col("date_id").alias("date_sk"), F.col("date_value").alias("agg_date"))
    out = per_key.join(F.broadcast(cal), "date_sk").select(
        "agg_date", "total_orders",
        F.col("total_quantity").cast("long").alias("total_quantity"),
        "total_revenue", "total_cost", "total_profit",
        exact_mean("total_revenue", "total_orders").alias("average_order_value"),
    )
    return conform_to_schema(out, schemas.AGG_DAILY_SALES)


def merge_daily_sales(existing: DataFrame | None, daily: DataFrame) -> DataFrame:
    """Overwrite matched days, insert new ones and keep days the new totals lack."""
    if existing is None:
        return daily
    return existing.join(daily.select("agg_date"), "agg_date", "left_anti").unionByName(daily)


def agg_customer_metrics(facts: DataFrame) -> DataFrame:
    """Daily and month-to-date revenue and order count per customer.

    The running window is partitioned by customer and month, so no partition
    holds more than a month of one customer's days.
    """
    daily = sales_facts(facts).groupBy("customer_sk", F.col("load_date").alias("metric_date")).agg(
        F.sum("total_amount").alias("daily_revenue"),
        F.count(F.lit(1)).alias("daily_orders"),
    )
    w = (Window.partitionBy("customer_sk", F.trunc("metric_date", "month")).orderBy("metric_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = daily.select(
        "customer_sk", "metric_date", "daily_revenue", "daily_orders",
        F.sum("daily_revenue").over(w).alias("month_to_date_revenue"),
        F.sum("daily_orders").over(w).alias("month_to_date_orders"),
    )
    return conform_to_schema(out, schemas.AGG_CUSTOMER_METRICS)


def agg_product_performance(facts: DataFrame) -> DataFrame:
    """Units, revenue, profit and margin per product and day; margin NULL on zero revenue or overflow."""
    daily = sales_facts(facts).groupBy("product_sk", F.col("load_date").alias("metric_date")).agg(
        F.sum("order_quantity").alias("units_sold"),
        F.sum("total_amount").alias("total_revenue"),
        F.sum("profit_amount").alias("total_profit"),
    )
    margin = F.round(F.try_divide(F.col("total_profit") * 100, F.col("total_revenue")), 2).try_cast("decimal(5,2)")
    out = daily.select(
        "product_sk", "metric_date", F.col("units_sold").cast("long").alias("units_sold"),
        "total_revenue", "total_profit",
        F.when(F.col("total_revenue") == 0, F.lit(None)).otherwise(margin).alias("profit_margin"),
    )
    return conform_to_schema(out, schemas.AGG_PRODUCT_PERFORMANCE)
