"""How customers buy: products per basket, returning customers, expected orders, and the sales cube.

Except for the expected orders, all of it counts current kept orders and their kept lines (see ``orders``).
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.context import settle
from ledgerline.functions import rules as R
from ledgerline.operators.orders import kept_lines, product_categories
from ledgerline.sources.extracts import current_rows

FISCAL_LEAD_DAYS = 90  # the fiscal year begins that many days before the calendar year


def products_bought_together(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Every pair of SKUs that share a basket, with how often, both confidences and the lift.

    A basket is the set of an order's SKUs with a positive quantity; NULL and blank SKUs are ignored. Baskets are
    written once and joined with themselves by order, so pairs arise only inside an order and are summed before they
    are shuffled.
    """
    baskets = settle(kept_lines(headers, lines).where((F.col("quantity") > 0) & (F.trim("sku") != "")).select("order_id", "sku").distinct(), "baskets")
    n = baskets.select("order_id").distinct().count()
    orders = baskets.groupBy("sku").agg(F.count(F.lit(1)).alias("orders"))
    pairs = baskets.withColumnRenamed("sku", "sku_a").join(baskets.withColumnRenamed("sku", "sku_b"), "order_id").where("sku_a < sku_b")
    both = pairs.groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("orders_together"))
    both = both.join(orders.select(F.col("sku").alias("sku_a"), F.col("orders").alias("orders_a")), "sku_a")
    both = both.join(orders.select(F.col("sku").alias("sku_b"), F.col("orders").alias("orders_b")), "sku_b")
    together, a, b = (F.col(c).cast("double") for c in ("orders_together", "orders_a", "orders_b"))
    return both.select("sku_a", "sku_b", "orders_together", "orders_a", "orders_b", (together / a).alias("confidence_ab"),
                       (together / b).alias("confidence_ba"), (together * F.lit(float(n)) / (a * b)).alias("lift"))


def _customer() -> F.Column:
    return R.blank_to_null(F.col("cust_id"))


def customer_cohort_retention(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Customers by the month of their first order: how many order again in each later month, and for how much.

    Orders are summed per customer and month first; a customer then has one row a month, however many orders.
    """
    monthly = kept_lines(headers, lines).select(_customer().alias("customer_id"), "month", "line_revenue").where(
        F.col("customer_id").isNotNull()).groupBy("customer_id", "month").agg(F.sum("line_revenue").alias("revenue"))
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    active = monthly.withColumn("cohort_month", cohort).groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").alias("revenue"))
    # From here on there is one row for two months at most: the window over all of them stays small.
    everyone = Window.partitionBy()
    first = active.withColumn("_last", F.max("month").over(everyone)).where(F.col("month") == F.col("cohort_month"))
    grid = first.select("cohort_month", F.col("active_customers").alias("cohort_size"),
                        F.explode(F.expr("sequence(cohort_month, _last, interval 1 month)")).alias("month"))
    out = grid.join(active, ["cohort_month", "month"], "left")
    since = F.months_between("month", "cohort_month").cast("int")
    count = F.coalesce("active_customers", F.lit(0))
    percent = F.round((count * 100).cast("decimal(20,0)") / F.col("cohort_size").cast("decimal(20,0)"), 2)
    return out.select("cohort_month", since.alias("months_since"), "cohort_size", count.cast("long").alias("active_customers"),
                      F.coalesce("revenue", F.lit(0)).cast("decimal(24,2)").alias("revenue"), percent.cast("decimal(5,2)").alias("retention_percent"))


HISTORY = 4  # horizons of history that a prediction looks back on


def predict_customer_orders(headers: DataFrame, cutoff: datetime, horizon_days: int = 92) -> DataFrame:
    """How many orders each customer is expected to place within the horizon, learnt from what was known at the cutoff.

    One horizon earlier, the same counts are taken and compared with what the customers then did: for customers with
    about as many recent orders, the median share of them that was ordered again gives the prediction. Medians fit the
    many customers who order nothing as well as the few who order daily. ``actual_orders`` is what came, also if it was
    delivered later.
    """
    first = headers.groupBy("order_id").agg(
        F.min_by(F.struct("order_date", "cust_id"), "extracted_at").alias("first"), F.min("extracted_at").alias("known"))
    orders = first.select(F.col("first.order_date").alias("date"), R.blank_to_null(F.col("first.cust_id")).alias("customer_id"), "known").where(
        F.col("date").isNotNull() & F.col("customer_id").isNotNull())
    horizon = timedelta(days=horizon_days)
    earlier = cutoff - horizon

    def count(since: datetime | None, until: datetime, known: datetime | None = None) -> F.Column:
        return F.count_if((F.col("date") < until) & (F.lit(True) if since is None else F.col("date") >= since)
                          & (F.lit(True) if known is None else F.col("known") < known))

    counts = settle(orders.groupBy("customer_id").agg(
        count(None, cutoff, cutoff).alias("orders_before"), count(cutoff, cutoff + horizon).alias("actual_orders"),
        count(cutoff - HISTORY * horizon, cutoff, cutoff).alias("recent"),
        count(earlier - HISTORY * horizon, earlier, earlier).alias("recent_then"), count(earlier, cutoff, cutoff).alias("ordered_then")), "order-counts")

    def size(recent: str) -> F.Column:  # customers are alike if their counts differ by less than half
        return F.floor(2 * F.log2(recent))

    # a few dozen sizes at most, as counts double every second one
    learnt = counts.where("recent_then > 0").groupBy(size("recent_then").alias("size")).agg(F.median(F.col("ordered_then") / F.col("recent_then")).alias("share"))
    overall = F.when(F.sum("recent_then") > 0, F.sum("ordered_then") / F.sum("recent_then")).otherwise(1 / HISTORY)
    usual = counts.agg(overall.alias("usual"))
    predicted = counts.where("orders_before > 0").withColumn("size", F.when(F.col("recent") > 0, size("recent")))
    predicted = predicted.join(F.broadcast(learnt), "size", "left").join(F.broadcast(usual))
    return predicted.select("customer_id", "orders_before", "actual_orders", (F.col("recent") * F.coalesce("share", "usual")).alias("expected_orders"))


def customer_types(crm: DataFrame, erp: DataFrame) -> DataFrame:
    """The standard type of every customer id: from its current CRM segment, or else from its current ERP account group."""
    c = current_rows(crm, ["account_id"]).select(F.col("account_id").alias("customer_id"), F.lit(1).alias("_source"),
                                                 R.standard_customer_type(F.col("customer_segment")).alias("customer_type"))
    e = current_rows(erp, ["kunnr"]).select(F.col("kunnr").alias("customer_id"), F.lit(2).alias("_source"), R.erp_customer_type(F.col("ktokd")).alias("customer_type"))
    return c.unionByName(e).groupBy("customer_id").agg(F.min_by("customer_type", "_source").alias("customer_type"))


def _one_per(keys: list[str], *order: str) -> F.Column:
    """1 in one row of each combination of ``keys``, 0 in its others, so that a sum counts the combinations."""
    return F.when(F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) == 1, 1).otherwise(0)


def sales_cube(headers: DataFrame, lines: DataFrame, products: DataFrame, crm: DataFrame, erp: DataFrame) -> DataFrame:
    """Orders, customers, units and revenue by fiscal quarter, customer type and category, with all subtotals.

    NULL in one of the three columns means all of its values. Orders and customers are counted anew in each subtotal: an
    order has one quarter and one customer, a customer one type, so one marked row of each order or customer within a
    subtotal's quarters and categories is enough to count it. The marks are summed per cell before the subtotals are
    formed, so these multiply a few hundred cells instead of all orders.
    """
    sold = kept_lines(headers, lines).select(
        "order_id", "sku", "quantity", "line_revenue", _customer().alias("_id"),
        F.trunc(F.date_add(F.to_date("order_date"), FISCAL_LEAD_DAYS), "quarter").alias("_quarter"), _one_per(["order_id"], "sku").alias("_order"))
    per_order = sold.join(product_categories(products), "sku", "left").groupBy(
        "order_id", "_id", "_quarter", F.coalesce("category", F.lit("UNMATCHED")).alias("category")).agg(
        F.sum("quantity").alias("_units"), F.sum("line_revenue").alias("_revenue"), F.max("_order").alias("_order"))
    # At most one row per quarter and category for a customer, however many orders; those without an id share theirs
    per_customer = per_order.groupBy("_id", "_quarter", "category").agg(
        F.sum("_units").alias("_units"), F.sum("_revenue").alias("_revenue"),
        F.sum("_order").alias("_orders"), F.count(F.lit(1)).alias("_orders_by_category"))
    known = F.col("_id").isNotNull().cast("int")
    marked = per_customer.join(customer_types(crm, erp).withColumnRenamed("customer_id", "_id"), "_id", "left").select(
        F.format_string("FY%dQ%d", F.year("_quarter"), F.quarter("_quarter")).alias("fiscal_quarter"),
        F.coalesce("customer_type", F.lit("UNKNOWN")).alias("customer_type"), "category", "_units", "_revenue", "_orders", "_orders_by_category",
        (known * _one_per(["_id"], "_quarter", "category")).alias("_customers"),
        (known * _one_per(["_id", "_quarter"], "category")).alias("_customers_by_quarter"),
        (known * _one_per(["_id", "category"], "_quarter")).alias("_customers_by_category"),
        known.alias("_customers_by_both"))
    measures = [c for c in marked.columns if c.startswith("_")]
    cells = marked.groupBy("fiscal_quarter", "customer_type", "category").agg(*[F.sum(c).alias(c) for c in measures])
    all_quarters, all_categories = F.grouping("fiscal_quarter") == 1, F.grouping("category") == 1
    return cells.cube("fiscal_quarter", "customer_type", "category").agg(
        F.when(all_categories, F.sum("_orders")).otherwise(F.sum("_orders_by_category")).alias("orders"),
        F.when(all_quarters & all_categories, F.sum("_customers")).when(all_categories, F.sum("_customers_by_quarter"))
        .when(all_quarters, F.sum("_customers_by_category")).otherwise(F.sum("_customers_by_both")).alias("customers"),
        F.sum("_units").cast("decimal(20,0)").alias("units"), F.sum("_revenue").cast("decimal(24,2)").alias("revenue"))
