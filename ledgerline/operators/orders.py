"""Order analytics over the order extracts' current state.

"Current orders" are each order's latest header with its distinct lines
extracted at or after it; "kept" orders have a date and a standard status other
than CANCELLED, FAILED or UNKNOWN, and kept lines have a quantity and a price.
Aggregations run per (month, SKU) or per order before any join to products, so
a best-selling SKU or a heavy customer is combined map-side rather than
landing whole in one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.context import checkpoint_dir
from ledgerline.functions import rules as R
from ledgerline.operators.keys import value_ranks
from ledgerline.sources.extracts import current_headers, current_lines, current_rows

NOT_SOLD = ["CANCELLED", "FAILED", "UNKNOWN"]


def kept_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of current kept orders with ``month``, ``day`` and ``line_revenue``."""
    cur = current_headers(headers)
    kept = cur.where(F.col("order_date").isNotNull() & ~R.standard_order_status(F.col("order_status")).isin(NOT_SOLD))
    ls = current_lines(kept.select("order_id", "extracted_at", "cust_id", "order_date", "discount_pct"), lines)
    ls = ls.where(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull())
    return ls.select(
        "order_id", "sku", "quantity", "unit_price", "extracted_at", "cust_id", "order_date",
        F.trunc(F.to_date("order_date"), "month").alias("month"),
        F.to_date("order_date").alias("day"),
        R.line_amount(F.col("quantity"), F.col("unit_price"), F.col("discount_pct")).alias("line_revenue"),
    )


def current_order_view(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Latest header of each order with its extract count, current line count and extract time span."""
    stats = headers.groupBy("order_id").agg(
        F.count_distinct("extracted_at").alias("extract_count"),
        F.min("extracted_at").alias("first_extracted_at"),
        F.max("extracted_at").alias("last_extracted_at"),
    )
    cur = current_headers(headers)
    line_counts = current_lines(cur.select("order_id", "extracted_at"), lines).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("current_line_count"))
    out = cur.join(stats, "order_id").join(line_counts, "order_id", "left")
    return out.select(
        "order_id", "order_number", "cust_id", "order_date", "order_status", "payment_type", "discount_pct",
        F.col("extract_count").cast("long").alias("extract_count"),
        F.coalesce("current_line_count", F.lit(0)).cast("long").alias("current_line_count"),
        "first_extracted_at", "last_extracted_at",
    )


def late_arriving_orders(headers: DataFrame, window_days: int = 30) -> DataFrame:
    """Orders whose first extract landed more than ``window_days`` after the order date."""
    first = headers.groupBy("order_id").agg(
        F.min_by("order_date", F.struct("extracted_at", "order_date")).alias("order_date"),
        F.min("extracted_at").alias("first_extracted_at"),
    ).where(F.col("order_date").isNotNull())
    lag = F.datediff(F.to_date("first_extracted_at"), F.to_date("order_date"))
    return first.select("order_id", "order_date", "first_extracted_at", lag.alias("lag_days")).where(F.col("lag_days") > window_days)


def order_status_transitions(headers: DataFrame) -> DataFrame:
    """How standard statuses move between consecutive extracts of the same order."""
    versions = headers.select("order_id", "extracted_at", "order_status").distinct().select(
        "order_id", "extracted_at", R.standard_order_status(F.col("order_status")).alias("status"))
    w = Window.partitionBy("order_id").orderBy("extracted_at")
    pairs = versions.select("order_id", F.lag("status").over(w).alias("from_status"), F.col("status").alias("to_status"),
                            F.lag("extracted_at").over(w).alias("_prev")).where(F.col("_prev").isNotNull())
    return pairs.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("order_id").alias("orders"))


def product_categories(products: DataFrame) -> DataFrame:
    """Standard category of each product code's current master row."""
    cur = current_rows(products, ["product_code"])
    return cur.select(F.col("product_code").alias("sku"), R.standard_category(F.col("product_category")).alias("category"))


def monthly_sales_by_category(headers: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, units and revenue per month and standard category; unknown SKUs count as UNMATCHED."""
    per_sku = kept_lines(headers, lines).groupBy("month", "sku").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), F.sum("line_revenue").alias("revenue"))
    j = per_sku.join(product_categories(products), "sku", "left")
    return j.groupBy("month", F.coalesce("category", F.lit("UNMATCHED")).alias("category")).agg(
        F.sum("lines").cast("long").alias("lines"),
        F.sum("units").cast("decimal(20,0)").alias("units"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
    )


def top_products_by_month(headers: DataFrame, lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` SKUs with most revenue per month; ties go to the smaller SKU."""
    per_sku = kept_lines(headers, lines).where(F.col("sku").isNotNull()).groupBy("month", "sku").agg(
        F.sum("line_revenue").alias("revenue"), F.sum("quantity").alias("units"))
    w = Window.partitionBy("month").orderBy(F.col("revenue").desc(), F.col("sku").asc())
    ranked = per_sku.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("month", F.col("rank").cast("int").alias("rank"), "sku",
                         F.col("revenue").cast("decimal(22,2)").alias("revenue"), F.col("units").cast("decimal(20,0)").alias("units"))


def customer_rfm_segments(headers: DataFrame, lines: DataFrame, as_of: datetime) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 per ordering customer.

    A customer's rank on a measure is 1 + the number of customers strictly
    worse; ranks come from value histograms with range-partitioned prefix
    counts, so no global sort of customers runs in one task.
    """
    kl = kept_lines(headers, lines).withColumn("customer_id", F.trim("cust_id")).where(
        F.col("customer_id").isNotNull() & (F.col("customer_id") != ""))
    per = kl.groupBy("customer_id").agg(
        F.datediff(F.lit(as_of.date()), F.max("day")).alias("recency_days"),
        F.count_distinct("order_id").alias("frequency"),
        F.sum("line_revenue").cast("decimal(22,2)").alias("monetary"),
    )
    checkpoint_dir(per.sparkSession)
    per = per.checkpoint()
    n = per.count()
    # recency: worse = more days; frequency and monetary: worse = smaller
    per = value_ranks(per, "recency_days", "_r", worse_is_greater=True)
    per = value_ranks(per, "frequency", "_f", worse_is_greater=False)
    per = value_ranks(per, "monetary", "_m", worse_is_greater=False)

    def score(c: str) -> Column:
        return (F.lit(1) + F.floor(F.lit(5) * (F.col(c) - 1) / F.lit(max(n, 1)))).cast("int")

    out = per.select("customer_id", F.col("recency_days").cast("int").alias("recency_days"),
                     F.col("frequency").cast("long").alias("frequency"), "monetary",
                     score("_r").alias("r_score"), score("_f").alias("f_score"), score("_m").alias("m_score"))
    return out.withColumn("rfm", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")))


def daily_revenue(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Revenue of current kept orders per day, with every day from the first to the last present (0 when none)."""
    per_day = kept_lines(headers, lines).groupBy("day").agg(F.sum("line_revenue").alias("revenue"))
    span = per_day.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    # one row per calendar day in the span: bounded by the date range, not the data volume
    return days.join(per_day, "day", "left").select("day", F.coalesce("revenue", F.lit(0)).cast("decimal(22,2)").alias("revenue"))


def daily_sales_anomalies(headers: DataFrame, lines: DataFrame, lookback: int = 28, z_limit: float = 3.0) -> DataFrame:
    """Days whose revenue is more than ``z_limit`` population standard deviations from the previous ``lookback`` days."""
    d = daily_revenue(headers, lines)
    # The day series is short (one row per day), so one ordered window over it is cheap.
    w = Window.orderBy("day").rowsBetween(-lookback, -1)
    rev = F.col("revenue").cast("double")
    out = d.select(
        "day", "revenue",
        F.avg(rev).over(w).alias("baseline_mean"),
        F.stddev_pop(rev).over(w).alias("baseline_std"),
        F.count(F.lit(1)).over(w).alias("_n"),
    ).where(F.col("_n") == lookback)
    z = F.when(F.col("baseline_std") == 0, F.lit(None)).otherwise((rev - F.col("baseline_mean")) / F.col("baseline_std"))
    return out.select("day", "revenue", "baseline_mean", "baseline_std", z.alias("z"),
                      F.when(F.abs(z) > z_limit, "Y").otherwise("N").alias("is_anomaly"))


def approx_distinct_customers_daily(headers: DataFrame, log2_entries: int = 14) -> DataFrame:
    """Distinct ordering customers per day from one sketch a day; orders_seen is exact.

    A theta sketch is exact up to ``2 ** log2_entries`` customers and within about 1% beyond.
    """
    rows = headers.where(F.col("order_date").isNotNull()).select(
        F.to_date("order_date").alias("day"), F.trim("cust_id").alias("cust"), "order_id")
    customers = rows.where(F.col("cust").isNotNull()).groupBy("day").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("cust", log2_entries)).alias("distinct_customers"))
    orders = rows.groupBy("day").agg(F.count_distinct("order_id").alias("orders_seen"))
    return orders.join(customers, "day", "left").select(
        "day", F.coalesce("distinct_customers", F.lit(0)).cast("long").alias("distinct_customers"), F.col("orders_seen").cast("long").alias("orders_seen"))


def approx_order_value_quantiles(headers: DataFrame, lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile order value per month (rank error at most n / accuracy)."""
    per_order = kept_lines(headers, lines).groupBy("order_id", "month").agg(F.sum("line_revenue").alias("value"))
    q = per_order.groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return q.select("month", F.col("orders").cast("long").alias("orders"),
                    *[F.col("_q")[i].cast("decimal(22,2)").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def redelivered_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows, exact repeats and keys whose rows differ between extracts."""
    parts = []
    for name, df in tables.items():
        first = df.columns[0]
        distinct = df.distinct()
        per_key = distinct.groupBy(first).agg(F.count(F.lit(1)).alias("_n"))
        total = df.agg(F.count(F.lit(1)).alias("total_rows"))
        uniq = per_key.agg(F.sum("_n").alias("distinct_rows"), F.sum(F.when(F.col("_n") > 1, 1).otherwise(0)).alias("keys_changed"))
        both = total.select(F.lit(name).alias("table_name"), "total_rows", F.lit(None).cast("long").alias("distinct_rows"),
                            F.lit(None).cast("long").alias("keys_changed")).unionByName(
            uniq.select(F.lit(name).alias("table_name"), F.lit(None).cast("long").alias("total_rows"), "distinct_rows", "keys_changed"))
        parts.append(both.groupBy("table_name").agg(
            F.coalesce(F.max("total_rows"), F.lit(0)).cast("long").alias("total_rows"),
            F.coalesce(F.max("distinct_rows"), F.lit(0)).cast("long").alias("distinct_rows"),
            F.coalesce(F.max("keys_changed"), F.lit(0)).cast("long").alias("keys_changed")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "total_rows", "distinct_rows",
                      (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows"), "keys_changed")


def price_validity(products: DataFrame) -> DataFrame:
    """Each product code's list-price versions as validity intervals [valid_from, valid_to)."""
    versions = products.where(F.col("product_code").isNotNull()).groupBy("product_code", "extracted_at").agg(
        F.max("list_price").alias("list_price"))
    w = Window.partitionBy("product_code").orderBy("extracted_at")
    return versions.select(F.col("product_code").alias("sku"), F.col("extracted_at").alias("valid_from"),
                           F.lead("extracted_at").over(w).alias("valid_to"), "list_price")


def sku_price_drift(lines: DataFrame, products: DataFrame, max_drift_percent: float = 50) -> DataFrame:
    """Distinct order lines sold more than ``max_drift_percent`` away from the list price in force when extracted.

    An as-of lookup: product versions become validity intervals, and each line
    matches the one interval of its SKU that contains its extract time.
    """
    ls = lines.distinct().where(F.col("unit_price").isNotNull() & F.col("sku").isNotNull())
    iv = price_validity(products)
    j = ls.join(iv, (ls["sku"] == iv["sku"]) & (ls["extracted_at"] >= iv["valid_from"])
                & (iv["valid_to"].isNull() | (ls["extracted_at"] < iv["valid_to"])))
    j = j.where(F.col("list_price").isNotNull() & (F.col("list_price") != 0))
    drift = F.round((F.col("unit_price") - F.col("list_price")) * 100 / F.col("list_price"), 2).cast("decimal(22,2)")
    return j.select(ls["order_id"], ls["sku"], "quantity", "unit_price", "extracted_at", "list_price", drift.alias("drift_percent")).where(
        F.abs(F.col("drift_percent")) > max_drift_percent)


def payment_mix_monthly(headers: DataFrame) -> DataFrame:
    """Monthly share of current orders by standard payment method."""
    cur = current_headers(headers).where(F.col("order_date").isNotNull())
    per = cur.groupBy(F.trunc(F.to_date("order_date"), "month").alias("month"),
                      R.standard_payment_method(F.col("payment_type")).alias("method")).agg(F.count(F.lit(1)).alias("orders"))
    month_total = F.sum("orders").over(Window.partitionBy("month"))
    return per.select("month", "method", F.col("orders").cast("long").alias("orders"), (F.col("orders") / month_total).cast("double").alias("share"))


SEASON = 28  # days over which a level is taken: whole weeks, so that weekdays weigh the same


def forecast_daily_revenue(history: DataFrame, horizon: int = 28) -> DataFrame:
    """Forecast daily revenue ``horizon`` days past the history from its level, trend and weekly season.

    The level of each four weeks is their median day, the trend a line through
    all levels, and the season each weekday's revenue as a share of its level:
    the median for the forecast, the 10th and 90th percentiles for the band.
    Medians keep the occasional huge keying-error order from driving the plan.
    ``history`` holds ``day`` and ``revenue`` for every day; it has one row per
    day, however many orders there are.
    """
    last = F.lit(history.agg(F.max("day")).first()[0]).cast("date")
    days = history.select("day", F.col("revenue").cast("double").alias("revenue"), F.floor(F.datediff(last, "day") / SEASON).alias("_block"))
    levels = days.groupBy("_block").agg(F.median("revenue").alias("_level"))
    middle = -(F.col("_block") * SEASON + (SEASON - 1) / 2)  # in days after the last one
    line = levels.agg(F.coalesce(F.regr_slope("_level", middle), F.lit(0.0)).alias("_slope"),
                      F.coalesce(F.regr_intercept("_level", middle), F.avg("_level")).alias("_now"))
    share = F.try_divide("revenue", "_level")
    season = days.join(levels, "_block").groupBy(F.dayofweek("day").alias("_weekday")).agg(F.percentile(share, F.array(F.lit(0.1), F.lit(0.5), F.lit(0.9))).alias("_q"))
    future = history.sparkSession.range(1, horizon + 1).select("id", F.date_add(last, F.col("id").cast("int")).alias("day"))
    # one line, and at most seven weekdays
    fc = future.withColumn("_weekday", F.dayofweek("day")).join(F.broadcast(season), "_weekday", "left").join(F.broadcast(line))
    level = F.greatest(F.col("_now") + F.col("_slope") * F.col("id"), F.lit(0.0))
    return fc.select("day", *[F.coalesce(level * F.col("_q")[i], F.lit(0.0)).cast("decimal(22,2)").alias(name)
                              for i, name in ((1, "forecast_revenue"), (0, "lower_bound"), (2, "upper_bound"))])
