"""Staging: source extracts into the staging shapes.

Each loader takes the landed extract(s) as DataFrames plus the run context and
returns rows in the declared staging schema. Every record is reduced to its
current row first, so a record extracted several times stages once.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.context import RunContext, settle
from ledgerline.functions import rules as R
from ledgerline.operators.keys import number_rows
from ledgerline.sources import schemas
from ledgerline.sources.conform import conform_to_schema
from ledgerline.sources.extracts import current_headers, current_lines, current_rows

CRM_SYSTEM = "CRM_SALESFORCE"
ERP_SYSTEM = "ERP_SAP"
ORDER_SYSTEM = "OLTP_ORDERS"
PRODUCT_SYSTEM = "MASTER_PRODUCT_DB"


def _customer_ids(df: DataFrame, parity: int) -> DataFrame:
    """Distinct staging ids; CRM rows get even ids and ERP rows odd ids, so the sources never collide."""
    numbered = number_rows(df, ["source_id"], "_k")
    return numbered.withColumn("stg_customer_id", F.col("_k") * 2 - F.lit(1 - parity)).drop("_k")


def stage_customers_crm(crm: DataFrame, ctx: RunContext, created_within_days: int = 30) -> DataFrame:
    """Active CRM accounts created within the window, trimmed, with lower-case email."""
    cutoff = ctx.as_of - timedelta(days=created_within_days)
    cur = current_rows(crm, ["account_id"])
    kept = cur.where((F.col("is_active") == 1) & (F.col("created_date") >= F.lit(cutoff)))
    out = kept.select(
        R.blank_to_null(F.col("name")).alias("customer_name"),
        R.blank_to_null(F.lower(F.col("email"))).alias("email"),
        R.blank_to_null(F.col("phone")).alias("phone"),
        R.blank_to_null(F.col("address")).alias("address"),
        R.blank_to_null(F.col("city")).alias("city"),
        R.blank_to_null(F.col("state")).alias("state"),
        R.blank_to_null(F.col("postal_code")).alias("zip_code"),
        R.blank_to_null(F.col("country")).alias("country"),
        R.blank_to_null(F.col("customer_segment")).alias("customer_type"),
        F.lit(CRM_SYSTEM).alias("source_system"),
        F.col("account_id").alias("source_id"),
        F.lit(ctx.as_of).alias("load_timestamp"),
        F.lit("Y").alias("is_active"),
        F.lit(ctx.batch_id).cast("long").alias("batch_id"),
    )
    return conform_to_schema(_customer_ids(out, parity=1), schemas.STG_CUSTOMERS)


def stage_customers_erp(erp: DataFrame, ctx: RunContext) -> DataFrame:
    """ERP customers whose current row carries no deletion flag, renamed to the staging shape."""
    cur = current_rows(erp, ["kunnr"])
    kept = cur.where(F.col("loevm").isNull() | (F.trim(F.col("loevm")) == ""))
    out = kept.select(
        R.blank_to_null(F.col("kunnm")).alias("customer_name"),
        R.blank_to_null(F.lower(F.col("smtp_addr"))).alias("email"),
        R.blank_to_null(F.col("telf1")).alias("phone"),
        R.blank_to_null(F.col("stras")).alias("address"),
        R.blank_to_null(F.col("ort01")).alias("city"),
        R.blank_to_null(F.col("land1")).alias("state"),
        R.blank_to_null(F.col("pstlz")).alias("zip_code"),
        R.blank_to_null(F.col("land1")).alias("country"),
        R.erp_customer_type(F.col("ktokd")).alias("customer_type"),
        F.lit(ERP_SYSTEM).alias("source_system"),
        F.col("kunnr").alias("source_id"),
        F.lit(ctx.as_of).alias("load_timestamp"),
        F.lit("Y").alias("is_active"),
        F.lit(ctx.batch_id).cast("long").alias("batch_id"),
    )
    return conform_to_schema(_customer_ids(out, parity=0), schemas.STG_CUSTOMERS)


def stage_customers(crm: DataFrame | None, erp: DataFrame | None, ctx: RunContext, source: str = "ALL") -> DataFrame:
    """Union of the chosen customer sources, without de-duplication across them."""
    source = source.upper()
    parts = []
    if source in ("ALL", "CRM", CRM_SYSTEM) and crm is not None:
        parts.append(stage_customers_crm(crm, ctx))
    if source in ("ALL", "ERP", ERP_SYSTEM) and erp is not None:
        parts.append(stage_customers_erp(erp, ctx))
    if not parts:
        raise ValueError(f"no customer source to stage for source={source!r}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def staged_order_lines(headers: DataFrame, lines: DataFrame, ctx: RunContext) -> DataFrame:
    """Order lines of the window's current, non-draft, non-deleted orders, with amounts before the overflow check.

    Lines count only from their header's extract on, so none older than the first header that puts an order into the
    window is needed. Nor is any older header, as a current one in the window is no older itself. That time is found
    first and reaches the scans of both.
    """
    in_window = headers.where(F.col("order_date") >= F.lit(ctx.window_start))
    needed = F.col("extracted_at") >= in_window.agg(F.min("extracted_at")).scalar()
    lines = lines.where(needed)
    cur = current_headers(headers.where(needed))
    kept = cur.where(
        (F.col("order_date") >= F.lit(ctx.window_start))
        & F.col("order_status").isNotNull()
        & ~F.col("order_status").isin("DRAFT", "DELETED")
    )
    joined = current_lines(
        kept.select("order_id", "extracted_at", "order_number", "cust_id", "order_date", "order_status",
                    "payment_type", "discount_pct"),
        lines,
        distinct=False,
    )
    return joined.select(
        "order_id", "sku", "quantity", "unit_price", "extracted_at",
        "order_number", "cust_id", "order_date", "order_status", "payment_type", "discount_pct",
        R.line_amount(F.col("quantity"), F.col("unit_price"), F.col("discount_pct")).alias("_total"),
        R.tax_amount(F.col("quantity"), F.col("unit_price")).alias("_tax"),
    )


def _fits(c, dtype: str):
    return c.isNull() | c.try_cast(dtype).isNotNull()


def stage_orders_with_quarantine(headers: DataFrame, lines: DataFrame, ctx: RunContext, materialize: bool = False) -> tuple[DataFrame, DataFrame]:
    """Staged order lines and the lines quarantined because an amount overflows decimal(12,2).

    With ``materialize`` the joined lines are written once, so writing both
    outputs does not join the extracts twice.
    """
    raw = staged_order_lines(headers, lines, ctx)
    if materialize:
        raw = settle(raw, "staged-lines")
    ok = _fits(F.col("_total"), "decimal(12,2)") & _fits(F.col("_tax"), "decimal(12,2)")
    good = raw.where(ok)
    bad = raw.where(~ok).distinct().select(
        F.col("order_number").alias("order_id"), F.col("cust_id").alias("customer_id"), F.col("sku").alias("product_id"),
        F.to_date("order_date").alias("order_date"), F.col("quantity").alias("order_quantity"), "unit_price",
        F.col("discount_pct").alias("discount_percent"), F.col("_total").cast("decimal(26,2)").alias("total_amount"),
        F.col("_tax").cast("decimal(26,2)").alias("tax_amount"), F.col("order_status").alias("status"),
        F.when(_fits(F.col("_total"), "decimal(12,2)"), "TAX_OVERFLOW").otherwise("TOTAL_OVERFLOW").alias("reason"), "extracted_at",
    )
    # exact repeats of a line collapse first; header columns depend on the order, so all-column distinct is exact
    numbered = number_rows(good.distinct(), ["order_id", "sku", "quantity", "unit_price", "extracted_at"], "stg_order_id")
    staged = numbered.select(
        "stg_order_id",
        F.col("order_number").alias("order_id"),
        F.col("cust_id").alias("customer_id"),
        F.col("sku").alias("product_id"),
        F.to_date("order_date").alias("order_date"),
        F.col("quantity").alias("order_quantity"),
        "unit_price",
        F.col("_total").alias("total_amount"),
        F.col("discount_pct").alias("discount_percent"),
        F.col("_tax").alias("tax_amount"),
        F.col("order_status").alias("status"),
        F.col("payment_type").alias("payment_method"),
        F.lit(ORDER_SYSTEM).alias("source_system"),
        F.col("order_number").alias("source_id"),
        F.lit(ctx.as_of).alias("load_timestamp"),
        F.lit(ctx.batch_id).cast("long").alias("batch_id"),
    )
    return conform_to_schema(staged, schemas.STG_ORDERS), bad


def stage_orders(headers: DataFrame, lines: DataFrame, ctx: RunContext) -> DataFrame:
    """Staged order lines of recent orders: discounted total and tax per line."""
    return stage_orders_with_quarantine(headers, lines, ctx)[0]


def stage_products(products: DataFrame, ctx: RunContext) -> DataFrame:
    """Active or not-discontinued products, missing cost and price defaulting to zero."""
    cur = current_rows(products, ["product_id"])
    kept = cur.where((F.col("active_flag") == "Y") | (F.col("discontinued_flag") == "N"))
    zero = F.lit(0).cast("decimal(12,2)")
    out = kept.select(
        F.col("product_code").alias("product_id"),
        R.blank_to_null(F.col("product_description")).alias("product_name"),
        R.blank_to_null(F.col("product_category")).alias("category"),
        R.blank_to_null(F.col("product_subcategory")).alias("subcategory"),
        F.coalesce(F.col("standard_cost"), zero).alias("unit_cost"),
        F.coalesce(F.col("list_price"), zero).alias("unit_price"),
        R.blank_to_null(F.col("supplier_code")).alias("supplier_id"),
        F.when(F.col("discontinued_flag") == "Y", "Y").otherwise("N").alias("is_discontinued"),
        F.lit(PRODUCT_SYSTEM).alias("source_system"),
        F.col("product_id").alias("source_id"),
        F.lit(ctx.as_of).alias("load_timestamp"),
        F.lit(ctx.batch_id).cast("long").alias("batch_id"),
    )
    return conform_to_schema(number_rows(out, ["source_id"], "stg_product_id"), schemas.STG_PRODUCTS)
