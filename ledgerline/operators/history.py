"""Sales of the whole history, each line tied to the customer and product version in force on its order date.

Versions and order days of one key are sorted together, and each day takes the last version before it. Only distinct days are
looked up, so a best-selling SKU or a walk-in account brings as many rows as there are days, not as many as it has lines. Lines then
find their version by key and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import rules as R
from ledgerline.operators.dimensions import scd2_history
from ledgerline.operators.keys import key_or_spread, number_rows

CUSTOMER_TRACKED = ["email", "phone", "city", "customer_segment"]
PRODUCT_TRACKED = ["standard_cost", "list_price", "is_discontinued"]
UNKNOWN = -1


def account_versions(crm: DataFrame) -> DataFrame:
    """Type 2 history of CRM accounts."""
    return scd2_history(_customer_rows(crm, "account_id", "email", "phone", "city", "customer_segment"), "account_id", CUSTOMER_TRACKED)


def _customer_rows(rows: DataFrame, key: str, email: str, phone: str, city: str, segment: str) -> DataFrame:
    return rows.select(
        key, "extracted_at", R.blank_to_null(F.lower(F.col(email))).alias("email"), R.blank_to_null(F.col(phone)).alias("phone"),
        R.blank_to_null(F.col(city)).alias("city"), R.blank_to_null(F.col(segment)).alias("customer_segment"))


def customer_versions(crm: DataFrame, erp: DataFrame) -> DataFrame:
    """Type 2 history of the customers of both sources under ``customer_id``; an id that both have is the CRM's."""
    of_erp = scd2_history(_customer_rows(erp, "kunnr", "smtp_addr", "telf1", "ort01", "ktokd"), "kunnr", CUSTOMER_TRACKED)
    of_crm = account_versions(crm).withColumnRenamed("account_id", "customer_id")
    only_erp = of_erp.withColumnRenamed("kunnr", "customer_id").join(crm.select(F.col("account_id").alias("customer_id")).distinct(), "customer_id", "left_anti")
    return of_crm.unionByName(only_erp)


def product_versions(products: DataFrame) -> DataFrame:
    """Type 2 history of product codes."""
    rows = products.select("product_code", "extracted_at", "standard_cost", "list_price",
                           F.when(F.col("discontinued_flag") == "Y", "Y").otherwise("N").alias("is_discontinued"))
    return scd2_history(rows, "product_code", PRODUCT_TRACKED)


def with_version_keys(versions: DataFrame, existing: DataFrame | None, key: str, surrogate: str) -> DataFrame:
    """A surrogate key per version. Versions that ``existing`` knows, by key and first day, keep theirs; new ones come after them."""
    version = [key, "effective_date"]
    if existing is None:
        return number_rows(versions, version, surrogate)
    known = existing.select(*version, surrogate)
    top = known.agg(F.coalesce(F.max(surrogate), F.lit(0))).first()[0]
    new = number_rows(versions.join(known, version, "left_anti"), version, surrogate, start=top)
    return versions.join(known, version).unionByName(new)


def in_force(days: DataFrame, versions: DataFrame, key: str) -> DataFrame:
    """``version``, a row of ``versions``, for each row (``key``, ``day``): the one valid on that day, or the earliest if all begin later."""
    known = versions.select(key, F.col("effective_date").alias("day"), F.struct(*versions.columns).alias("version"))
    both = known.unionByName(days.select(key, "day"), allowMissingColumns=True)
    order = Window.partitionBy(key).orderBy("day", F.col("version").isNull())
    last = F.last("version", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earliest = F.first("version", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    found = both.select(key, "day", F.col("version").isNull().alias("asked"), F.coalesce(last, earliest).alias("version"))
    return found.where("asked and version is not null").drop("asked")


def sales_history(lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One fact per kept order line (see ``orders.kept_lines``), with the keys of the versions in force on its order date.

    ``customers`` and ``products`` are versions with their surrogate keys. Lines of unknown customers or products stay, with key -1.
    """
    sold = lines.withColumn("customer_id", R.blank_to_null(F.trim("cust_id")))
    by_customer = in_force(sold.where("customer_id is not null").select("customer_id", "day").distinct(), customers, "customer_id")
    by_product = in_force(sold.where("sku is not null").select(F.col("sku").alias("product_code"), "day").distinct(), products, "product_code")
    row = F.col("order_id").cast("string")
    spread = sold.withColumn("_customer", key_or_spread(F.col("customer_id"), row)).withColumn("_product", key_or_spread(F.col("sku"), row))
    joined = spread.join(by_customer.select(F.col("customer_id").alias("_customer"), "day", F.col("version").alias("c")), ["_customer", "day"], "left").join(
        by_product.select(F.col("product_code").alias("_product"), "day", F.col("version").alias("p")), ["_product", "day"], "left")
    cost = F.when(F.col("p").isNotNull(), F.coalesce("p.standard_cost", F.lit(0).cast("decimal(12,2)")))
    return joined.select(
        "order_id", "sku", "quantity", "unit_price", "extracted_at", F.col("day").alias("order_date"), "customer_id",
        F.coalesce("c.customer_sk", F.lit(UNKNOWN)).cast("long").alias("customer_sk"), F.col("c.effective_date").alias("customer_from"),
        F.coalesce("p.product_sk", F.lit(UNKNOWN)).cast("long").alias("product_sk"), F.col("p.effective_date").alias("product_from"),
        F.col("line_revenue").cast("decimal(24,2)").alias("revenue"), (F.col("quantity") * cost).cast("decimal(24,2)").alias("cost_amount"),
        (F.col("quantity") * (F.col("unit_price") - cost)).cast("decimal(24,2)").alias("profit_amount"))
