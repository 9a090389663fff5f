"""The sales fact, its rejects and the reference-integrity checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import rules as R
from ledgerline.operators.keys import key_or_spread, number_rows
from ledgerline.sources import schemas
from ledgerline.sources.conform import conform_to_schema

REJECT_REASONS = ["NO_CUSTOMER", "NO_PRODUCT", "NO_DATE", "AMOUNT_OVERFLOW"]


def eligible_orders(clean_orders: DataFrame) -> DataFrame:
    """Clean orders that count as sales: not flagged duplicate, status not CANCELLED, FAILED or NULL."""
    return clean_orders.where((F.col("is_duplicate") == "N") & R.eligible_status(F.col("status_description")))


def fact_candidates(
    clean_orders: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_date: DataFrame,
) -> DataFrame:
    """Every eligible order with its dimension keys, measures and the first reason it cannot load (or NULL).

    Clean orders carry their customer's source id, so the order side joins
    each dimension once; the calendar is bounded by its year range and is
    broadcast.
    """
    cust_map = dim_customer.where(F.col("is_current") == "Y").select(F.col("customer_id").alias("_customer"), "customer_sk")
    prod_map = dim_product.where(F.col("is_current") == "Y").select(
        "product_id", "product_sk", F.col("unit_cost").alias("_dim_cost")
    )
    cal = dim_date.select(F.col("date_value").alias("order_date"), F.col("date_id").alias("date_sk"))
    known = F.when(F.col("clean_customer_id").isNotNull(), F.col("source_customer_id"))
    orders = eligible_orders(clean_orders).withColumn("_customer", key_or_spread(known, F.col("source_order_id")))
    j = (
        orders.join(cust_map, "_customer", "left")
        .join(prod_map, "product_id", "left")
        .join(F.broadcast(cal), "order_date", "left")
    )
    cost = F.round(F.col("_dim_cost") * F.col("order_quantity"), 2)
    profit = R.profit_amount(F.col("order_quantity"), F.col("unit_price"), F.col("_dim_cost"))
    overflow = (cost.isNotNull() & cost.try_cast("decimal(12,2)").isNull()) | profit.try_cast("decimal(12,2)").isNull()
    reason = (
        F.when(F.col("customer_sk").isNull(), "NO_CUSTOMER")
        .when(F.col("product_sk").isNull(), "NO_PRODUCT")
        .when(F.col("date_sk").isNull(), "NO_DATE")
        .when(overflow, "AMOUNT_OVERFLOW")
    )
    return j.select(
        F.col("source_order_id").alias("order_id"),
        "customer_sk", "product_sk", "date_sk", "order_quantity", "unit_price", "discount_percent",
        "discount_amount",
        F.col("net_amount").alias("subtotal_amount"),
        "tax_amount",
        F.col("final_amount").alias("total_amount"),
        cost.try_cast("decimal(12,2)").alias("cost_amount"),
        profit.try_cast("decimal(12,2)").alias("profit_amount"),
        R.profit_percent(F.col("_dim_cost"), F.col("unit_price")).alias("profit_percent"),
        F.col("status_description").alias("order_status"),
        "payment_method",
        F.col("order_date").alias("load_date"),
        F.col("source_customer_id").alias("customer_id"),
        "product_id",
        reason.alias("reason"),
    )


def build_fact_sales(candidates: DataFrame, last_key: int = 0) -> DataFrame:
    """Facts: the candidates that load, with distinct sales ids after ``last_key``, the greatest one in use."""
    ok = candidates.where(F.col("reason").isNull())
    return conform_to_schema(number_rows(ok, ["order_id"], "sales_id", start=last_key), schemas.FACT_SALES)


def fact_rejects(candidates: DataFrame) -> DataFrame:
    """Eligible orders that cannot load, each with its first reason."""
    return candidates.where(F.col("reason").isNotNull()).select(
        "order_id", "customer_id", "product_id", F.col("load_date").alias("order_date"), "reason"
    )


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def broken_references(df: DataFrame, col: str, keys: DataFrame, table: str) -> DataFrame:
    """Rows of ``df`` whose ``col`` is NULL, and those whose ``col`` is missing from the single column of ``keys``.

    Rows are counted per value before the join, so a value that a third of all rows hold joins as one row.
    """
    uses = df.groupBy(F.col(col).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    known = keys.toDF("_k").where("_k is not null").distinct().withColumn("_hit", F.lit(True))
    counted = uses.join(known, "_k", "left").agg(*[
        F.coalesce(F.sum(F.when(broken, F.col("_n"))), F.lit(0)).alias(name)
        for name, broken in (("orphans", F.col("_k").isNotNull() & F.col("_hit").isNull()), ("nulls", F.col("_k").isNull()))])
    return counted.selectExpr("stack(2, 'FK_ORPHAN', orphans, 'FK_NULL', nulls) as (check_name, violations)").select(
        "check_name", F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "violations")


def check_constraints(headers: DataFrame, lines: DataFrame, crm: DataFrame, erp: DataFrame, products: DataFrame) -> DataFrame:
    """Broken references between the extracts and over-long strings, one row per rule; repeats count."""
    parts = [
        broken_references(lines, "order_id", headers.select("order_id"), "order_lines").where("check_name = 'FK_ORPHAN'"),  # never NULL
        broken_references(headers, "cust_id", crm.select("account_id").union(erp.select("kunnr")), "order_headers"),
        broken_references(lines, "sku", products.select("product_code"), "order_lines"),
    ]
    # Source columns and the declared length of the staging column each one feeds.
    too_long = {
        "crm_accounts": (crm, {"name": 200, "email": 200, "phone": 20, "address": 500, "postal_code": 20}),
        "erp_customers": (erp, {"kunnm": 200, "smtp_addr": 200, "telf1": 20, "stras": 500}),
        "product_master": (products, {"product_description": 300}),
    }
    for table, (df, limits) in too_long.items():
        agg = df.agg(*[_count_if(F.length(c) > n).alias(c) for c, n in limits.items()])
        stack = ", ".join(f"'{c}', `{c}`" for c in limits)
        parts.append(agg.selectExpr(
            "'TOO_LONG' as check_name", f"'{table}' as table_name",
            f"stack({len(limits)}, {stack}) as (column_name, violations)",
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("check_name", "table_name", "column_name", F.col("violations").cast("long"))


# Primary key of each warehouse table, and the foreign keys of the fact table with the table each one refers to.
PRIMARY_KEYS = {"dim_date": "date_id", "dim_customer": "customer_sk", "dim_product": "product_sk", "fact_sales": "sales_id"}
FACT_REFERENCES = {"customer_sk": ("dim_customer", "customer_sk"), "product_sk": ("dim_product", "product_sk"),
                   "date_sk": ("dim_date", "date_id")}


def check_warehouse_constraints(tables: dict[str, DataFrame], staged: dict[str, DataFrame], max_lengths: dict) -> DataFrame:
    """Violations of the warehouse's declared keys: duplicate or NULL primary keys, orphan fact references, over-long staged text.

    Duplicate keys are counted from a per-key aggregation (combined before its
    shuffle), orphans from a left join of the values in use to the referenced keys.
    """
    parts = []
    for table, key in PRIMARY_KEYS.items():
        df = tables[table]
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(per_key.agg(
            _count_if(F.col(key).isNotNull() & (F.col("_n") > 1)).alias("dup"),
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("nul"),
        ).selectExpr(f"stack(2, 'PK_DUPLICATE', dup, 'PK_NULL', nul) as (check_name, violations)").select(
            "check_name", F.lit(table).alias("table_name"), F.lit(key).alias("column_name"), "violations"))
    facts = tables["fact_sales"]
    for col, (ref_table, ref_key) in FACT_REFERENCES.items():
        parts.append(broken_references(facts, col, tables[ref_table].select(ref_key), "fact_sales").where("check_name = 'FK_ORPHAN'"))
    for table, limits in max_lengths.items():
        df = staged[table]
        agg = df.agg(*[_count_if(F.length(c) > n).alias(c) for c, n in limits.items()])
        stack = ", ".join(f"'{c}', `{c}`" for c in limits)
        parts.append(agg.selectExpr("'TOO_LONG' as check_name", f"'{table}' as table_name",
                                    f"stack({len(limits)}, {stack}) as (column_name, violations)"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("check_name", "table_name", "column_name", F.col("violations").cast("long"))
