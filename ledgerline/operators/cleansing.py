"""Cleansing, de-duplication and the clean layer.

``cleanse_*`` turn one staged batch into the intermediate shapes; ``build_clean_*``
add validity flags, standard values, scores and surrogate keys. A clean table
that already exists is upserted: known business keys keep their surrogate key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import rules as R
from ledgerline.operators.keys import key_or_spread, number_rows
from ledgerline.sources import schemas
from ledgerline.sources.conform import conform_to_schema
from ledgerline.sources.extracts import latest_per_key

# Fields whose emptiness lowers a customer's quality score.
SCORED_FIELDS = ["customer_name", "email", "phone", "address", "city", "state", "zip_code", "country"]


def cleanse_customers(stg_customers: DataFrame) -> DataFrame:
    """Named customers with a source id; names title-cased, emails lower-cased, text trimmed."""
    kept = stg_customers.where(F.col("customer_name").isNotNull() & F.col("source_id").isNotNull())
    out = kept.select(
        F.col("stg_customer_id").alias("int_customer_id"),
        R.title_case(F.col("customer_name")).alias("customer_name"),
        R.blank_to_null(F.lower(F.col("email"))).alias("email"),
        *[R.blank_to_null(F.col(c)).alias(c) for c in ["phone", "address", "city", "state", "zip_code", "country", "customer_type"]],
        "source_system", "source_id", "batch_id",
    )
    return conform_to_schema(out, schemas.INT_CUSTOMERS)


def cleanse_products(stg_products: DataFrame) -> DataFrame:
    """Products with a code; text trimmed, missing cost and price zero."""
    zero = F.lit(0).cast("decimal(12,2)")
    out = stg_products.where(F.col("product_id").isNotNull()).select(
        F.col("stg_product_id").alias("int_product_id"),
        "product_id",
        *[R.blank_to_null(F.col(c)).alias(c) for c in ["product_name", "category", "subcategory"]],
        F.coalesce("unit_cost", zero).alias("unit_cost"),
        F.coalesce("unit_price", zero).alias("unit_price"),
        R.blank_to_null(F.col("supplier_id")).alias("supplier_id"),
        "is_discontinued", "source_system", "source_id", "batch_id",
    )
    return conform_to_schema(out, schemas.INT_PRODUCTS)


def dedup_latest(stg_orders: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One staged row per order: the greatest by (product id as text, quantity, price), NULLs lowest.

    With ``keys=['order_id', 'product_id']`` one row per order line product is kept instead.
    """
    keys = keys or ["order_id"]
    order_cols = [c for c in ["product_id", "order_quantity", "unit_price"] if c not in keys]
    order = [F.col(c).desc_nulls_last() for c in order_cols]
    rows = stg_orders.where(F.col("order_id").isNotNull())
    return conform_to_schema(latest_per_key(rows, keys, order), schemas.INT_ORDERS)


def cleanse_orders(stg_orders: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """De-duplicate per order, zero missing measures, normalize status, trim payment method."""
    d = dedup_latest(stg_orders, keys)
    out = d.select(
        "order_id", "customer_id", "product_id", "order_date",
        F.coalesce("order_quantity", _zero("decimal(10,0)")).alias("order_quantity"),
        F.coalesce("unit_price", _zero("decimal(12,2)")).alias("unit_price"),
        F.coalesce("total_amount", _zero("decimal(12,2)")).alias("total_amount"),
        F.coalesce("discount_percent", _zero("decimal(5,2)")).alias("discount_percent"),
        F.coalesce("tax_amount", _zero("decimal(12,2)")).alias("tax_amount"),
        R.cleanse_status(F.col("status")).alias("status"),
        F.trim(F.col("payment_method")).alias("payment_method"),
        "batch_id",
    )
    return conform_to_schema(out, schemas.INT_ORDERS)


def _zero(dtype: str) -> Column:
    return F.lit(0).cast(dtype)


def _fits(c: Column, dtype: str = "decimal(12,2)") -> Column:
    """True when ``c`` is NULL or fits ``dtype``."""
    return c.isNull() | c.try_cast(dtype).isNotNull()


def _null_count(cols: list[str]) -> Column:
    total = F.lit(0)
    for c in cols:
        total = total + F.when(F.col(c).isNull(), 1).otherwise(0)
    return total


def _keep_existing_keys(batch: DataFrame, existing: DataFrame | None, business_key: str, surrogate: str) -> DataFrame:
    """Surrogate keys for a batch: known business keys keep theirs, new ones continue after the maximum."""
    if existing is None:
        return number_rows(batch, [business_key], surrogate)
    known = existing.select(business_key, surrogate)
    matched = batch.join(known, business_key, "inner")
    fresh = batch.join(known, business_key, "left_anti")
    top = existing.agg(F.coalesce(F.max(surrogate), F.lit(0))).first()[0]
    numbered = number_rows(fresh, [business_key], surrogate, start=int(top))
    return matched.unionByName(numbered)


def build_clean_customers(int_customers: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """The batch's clean customers: flags, standard type, quality score and a key per source customer."""
    one = latest_per_key(int_customers, ["source_id"], [F.col("int_customer_id").desc()])
    email_ok = R.email_valid(F.col("email"))
    phone_ok = R.phone_valid(F.col("phone"))
    addr_ok = R.flag(F.col("address").isNotNull())
    out = one.select(
        F.col("source_id").alias("source_customer_id"),
        "customer_name", "email", email_ok.alias("email_valid"), "phone", phone_ok.alias("phone_valid"),
        "address", "city", "state", "zip_code", "country", "customer_type",
        R.standard_customer_type(F.col("customer_type")).alias("customer_type_standardized"),
        "source_system",
        F.lit("Y").alias("is_active"),
        "batch_id",
        R.quality_score(email_ok, phone_ok, addr_ok, _null_count(SCORED_FIELDS), len(SCORED_FIELDS)).alias("data_quality_score"),
    )
    keyed = _keep_existing_keys(out, existing, "source_customer_id", "clean_customer_id")
    return conform_to_schema(keyed, schemas.CLEAN_CUSTOMERS)


def build_clean_products(int_products: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """The batch's clean products: standard category, cost and price flags, markup and a key per code."""
    one = latest_per_key(int_products, ["product_id"], [F.col("int_product_id").desc()])
    out = one.select(
        F.col("product_id").alias("source_product_id"),
        "product_name", "category",
        R.standard_category(F.col("category")).alias("category_standardized"),
        "subcategory", "unit_cost", "unit_price",
        R.flag(F.col("unit_cost") > 0).alias("cost_valid"),
        R.flag(F.col("unit_price") > F.col("unit_cost")).alias("price_valid"),
        R.profit_percent(F.col("unit_cost"), F.col("unit_price")).alias("margin_percent"),
        "supplier_id", "is_discontinued", "batch_id",
    )
    keyed = _keep_existing_keys(out, existing, "source_product_id", "clean_product_id")
    return conform_to_schema(keyed, schemas.CLEAN_PRODUCTS)


def upsert(existing: DataFrame | None, batch: DataFrame, business_key: str) -> DataFrame:
    """A clean table after upserting ``batch`` on its business key."""
    if existing is None:
        return batch
    return existing.join(batch.select(business_key), business_key, "left_anti").unionByName(batch)


def clean_order_amounts(int_orders: DataFrame) -> DataFrame:
    """Cleansed orders with clean-layer amounts; ``_fits`` marks rows whose amounts fit decimal(12,2)."""
    total = F.round(F.col("order_quantity") * F.col("unit_price"), 2)
    net = F.col("total_amount")
    disc = total - net
    final = net + F.col("tax_amount")
    return int_orders.select(
        "*",
        total.alias("_total"), disc.alias("_discount"), final.alias("_final"),
        (_fits(total) & _fits(disc) & _fits(final)).alias("_fits"),
    )


def build_clean_orders(
    int_orders: DataFrame,
    clean_customers: DataFrame,
    prior_orders: DataFrame | None = None,
    match_status: bool = False,
    last_key: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """The batch's clean orders and the rows quarantined for amount overflow.

    Customers resolve by exact source id. ``is_duplicate`` is 'Y' when a stored
    order from an earlier batch has the same source customer, order id, final
    amount and date (and, with ``match_status``, status). Keys continue after
    ``last_key``, the greatest one in use.
    """
    amounts = clean_order_amounts(int_orders)
    quarantined = amounts.where(~F.col("_fits")).drop("_total", "_discount", "_final", "_fits")
    good = amounts.where(F.col("_fits"))
    cust = clean_customers.select(F.col("source_customer_id").alias("_customer"), "clean_customer_id")
    resolved = good.withColumn("_customer", key_or_spread(F.col("customer_id"), F.col("order_id"))).join(cust, "_customer", "left")
    out = resolved.select(
        F.col("order_id").alias("source_order_id"),
        "clean_customer_id", "product_id", "order_date",
        F.month("order_date").alias("order_month"),
        F.year("order_date").alias("order_year"),
        "order_quantity", "unit_price",
        F.col("_total").alias("total_amount"),
        "discount_percent",
        F.col("_discount").alias("discount_amount"),
        F.col("total_amount").alias("net_amount"),
        "tax_amount",
        F.col("_final").alias("final_amount"),
        F.col("status").alias("status_code"),
        R.standard_order_status(F.col("status")).alias("status_description"),
        "payment_method",
        "batch_id",
        F.col("customer_id").alias("source_customer_id"),
    )
    out = flag_duplicates(out, prior_orders, clean_customers, match_status)
    keyed = number_rows(out, ["source_order_id"], "clean_order_id", start=last_key)
    return conform_to_schema(keyed, schemas.CLEAN_ORDERS), quarantined


def flag_duplicates(batch: DataFrame, prior_orders: DataFrame | None, clean_customers: DataFrame, match_status: bool) -> DataFrame:
    """Mark batch rows that repeat a stored order of an earlier batch; NULL in any compared field gives 'N'."""
    if prior_orders is None:
        return batch.withColumn("is_duplicate", F.lit("N"))
    keys = ["source_customer_id", "source_order_id", "final_amount", "order_date"] + (["status_code"] if match_status else [])
    prior = prior_orders.select(*keys).distinct().withColumn("_seen", F.lit(True))
    flagged = batch.join(prior, keys, "left")
    return flagged.withColumn("is_duplicate", R.flag(F.col("_seen").isNotNull())).drop("_seen")


AMOUNT_LIMIT = 10 ** 10  # decimal(12,2) holds amounts below this
DISCOUNT_FACTOR = 11  # no discount in decimal(5,2) multiplies an amount by as much


def order_versions(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Each stageable header extract of an order with the cleansed row it would stage to.

    A version's lines are the distinct line rows extracted at or after it; the
    row kept is the greatest by (product id, quantity, price), NULLs lowest,
    among lines whose amounts fit decimal(12,2) under the version's discount.
    Instead of pairing every version with every later line, versions and lines
    are shuffled once and sorted together per order, and a running maximum over
    later lines, which repeated rows don't change, is read at each version. Only
    lines that could overflow under some discount (huge quantity times price)
    are checked version by version.
    """
    version = F.struct("order_number", "cust_id", "order_date", "discount_pct")
    versions = headers.where(F.col("order_status").isNotNull() & ~F.col("order_status").isin("DRAFT", "DELETED")).select(
        "order_id", F.col("extracted_at").alias("ts"), version.alias("_version"))
    either_null = F.col("quantity").isNull() | F.col("unit_price").isNull()
    ls = lines.where(either_null | (F.abs(R.tax_amount(F.col("quantity"), F.col("unit_price"))) < AMOUNT_LIMIT))
    safe = either_null | (F.abs(F.col("quantity") * F.col("unit_price")) * DISCOUNT_FACTOR < AMOUNT_LIMIT - 1)
    key = F.struct(F.col("sku").alias("product_id"), F.col("quantity").alias("order_quantity"), "unit_price")

    events = ls.where(safe).select("order_id", F.col("extracted_at").alias("ts"), key.alias("_line")).unionByName(versions, allowMissingColumns=True)
    # Latest first; at equal times lines come before the version, so a version sees lines extracted at its own time.
    w = Window.partitionBy("order_id").orderBy(F.col("ts").desc(), F.col("_version").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = events.withColumn("_best", F.max("_line").over(w)).where(F.col("_version").isNotNull()).select("order_id", "ts", "_version.*", "_best")

    risky = ls.where(~safe).select("order_id", F.col("extracted_at").alias("_lts"), "sku", "quantity", "unit_price")
    fits = F.abs(R.line_amount(F.col("quantity"), F.col("unit_price"), F.col("discount_pct"))) < AMOUNT_LIMIT
    best_risky = F.max(F.when((F.col("_lts") >= F.col("ts")) & fits, key))
    v = seen.join(risky, "order_id", "left").groupBy("order_id", "ts", "order_number", "cust_id", "order_date", "discount_pct").agg(
        F.greatest(F.max("_best"), best_risky).alias("_row")).where(F.col("_row").isNotNull())
    q, p = F.col("_row.order_quantity"), F.col("_row.unit_price")
    total = F.coalesce(R.line_amount(q, p, F.col("discount_pct")), F.lit(0))
    tax = F.coalesce(R.tax_amount(q, p), F.lit(0))
    return v.select(
        F.col("order_number").alias("order_id"), F.col("ts").alias("extracted_at"), F.col("cust_id").alias("customer_id"),
        F.to_date("order_date").alias("order_date"), (total + tax).try_cast("decimal(12,2)").alias("final_amount"))


def flag_repeated_versions(versions: DataFrame) -> DataFrame:
    """is_duplicate = 'Y' when an earlier version of the order has the same customer, date and final amount (all present)."""
    w = Window.partitionBy("order_id", "customer_id", "order_date", "final_amount").orderBy("extracted_at")
    complete = F.col("customer_id").isNotNull() & F.col("order_date").isNotNull() & F.col("final_amount").isNotNull()
    return versions.select("order_id", "extracted_at", "customer_id", "order_date", "final_amount",
                           R.flag(complete & (F.row_number().over(w) > 1)).alias("is_duplicate"))
