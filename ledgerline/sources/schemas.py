"""Declared schemas of the source extracts and the warehouse tables.

Money is always decimal; timestamps carry no time zone. ``MAX_LENGTHS`` holds
the declared string limits of the staging columns, which the constraint check
reports on.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()
D = T.DateType()
L = T.LongType()
I = T.IntegerType()


def dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


def schema(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# ---- source extracts -------------------------------------------------------

CRM_ACCOUNTS = schema(
    ("account_id", S), ("name", S), ("email", S), ("phone", S), ("address", S), ("city", S),
    ("state", S), ("postal_code", S), ("country", S), ("customer_segment", S), ("is_active", I),
    ("created_date", TS), ("extracted_at", TS),
)

ERP_CUSTOMERS = schema(
    ("kunnr", S), ("kunnm", S), ("smtp_addr", S), ("telf1", S), ("stras", S), ("ort01", S),
    ("land1", S), ("pstlz", S), ("ktokd", S), ("loevm", S), ("extracted_at", TS),
)

PRODUCT_MASTER = schema(
    ("product_id", S), ("product_code", S), ("product_description", S), ("product_category", S),
    ("product_subcategory", S), ("supplier_code", S), ("discontinued_flag", S), ("active_flag", S),
    ("standard_cost", dec(12, 2)), ("list_price", dec(12, 2)), ("extracted_at", TS),
)

ORDER_HEADERS = schema(
    ("order_id", L), ("order_number", S), ("cust_id", S), ("order_date", TS), ("order_status", S),
    ("payment_type", S), ("discount_pct", dec(5, 2)), ("extracted_at", TS),
)

ORDER_LINES = schema(
    ("order_id", L), ("sku", S), ("quantity", dec(10, 0)), ("unit_price", dec(12, 2)), ("extracted_at", TS),
)

ETL_ERRORS = schema(
    ("error_id", L), ("procedure_name", S), ("error_code", S), ("error_message", S), ("error_context", S),
    ("record_count", L), ("error_timestamp", TS), ("status", S), ("notes", S), ("created_by", S),
)

ETL_AUDIT = schema(
    ("audit_id", L), ("procedure_name", S), ("action", S), ("table_name", S), ("records_affected", L),
    ("execution_start", TS), ("execution_end", TS), ("duration_seconds", dec(18, 3)), ("status", S),
    ("created_by", S), ("batch_id", L),
)

QUALITY_CHECKS = schema(
    ("quality_id", L), ("check_date", D), ("table_name", S), ("check_name", S), ("records_checked", L),
    ("records_passed", L), ("records_failed", L), ("pass_percentage", dec(5, 2)), ("status", S), ("notes", S),
)

SOURCES = {
    "crm_accounts": CRM_ACCOUNTS,
    "crm_signups": CRM_ACCOUNTS,
    "erp_customers": ERP_CUSTOMERS,
    "product_master": PRODUCT_MASTER,
    "order_headers": ORDER_HEADERS,
    "order_lines": ORDER_LINES,
    "bulk_order_headers": ORDER_HEADERS,
    "bulk_order_lines": ORDER_LINES,
    "etl_errors": ETL_ERRORS,
    "etl_audit": ETL_AUDIT,
    "quality_checks": QUALITY_CHECKS,
}

# ---- staging ----------------------------------------------------------------

STG_CUSTOMERS = schema(
    ("stg_customer_id", L), ("customer_name", S), ("email", S), ("phone", S), ("address", S), ("city", S),
    ("state", S), ("zip_code", S), ("country", S), ("customer_type", S), ("source_system", S),
    ("source_id", S), ("load_timestamp", TS), ("is_active", S), ("batch_id", L),
)

STG_ORDERS = schema(
    ("stg_order_id", L), ("order_id", S), ("customer_id", S), ("product_id", S), ("order_date", D),
    ("order_quantity", dec(10, 0)), ("unit_price", dec(12, 2)), ("total_amount", dec(12, 2)),
    ("discount_percent", dec(5, 2)), ("tax_amount", dec(12, 2)), ("status", S), ("payment_method", S),
    ("source_system", S), ("source_id", S), ("load_timestamp", TS), ("batch_id", L),
)

STG_PRODUCTS = schema(
    ("stg_product_id", L), ("product_id", S), ("product_name", S), ("category", S), ("subcategory", S),
    ("unit_cost", dec(12, 2)), ("unit_price", dec(12, 2)), ("supplier_id", S), ("is_discontinued", S),
    ("source_system", S), ("source_id", S), ("load_timestamp", TS), ("batch_id", L),
)

# ---- intermediate (cleansed) ------------------------------------------------

INT_CUSTOMERS = schema(
    ("int_customer_id", L), ("customer_name", S), ("email", S), ("phone", S), ("address", S), ("city", S),
    ("state", S), ("zip_code", S), ("country", S), ("customer_type", S), ("source_system", S),
    ("source_id", S), ("batch_id", L),
)

INT_PRODUCTS = schema(
    ("int_product_id", L), ("product_id", S), ("product_name", S), ("category", S), ("subcategory", S),
    ("unit_cost", dec(12, 2)), ("unit_price", dec(12, 2)), ("supplier_id", S), ("is_discontinued", S),
    ("source_system", S), ("source_id", S), ("batch_id", L),
)

INT_ORDERS = schema(
    ("order_id", S), ("customer_id", S), ("product_id", S), ("order_date", D),
    ("order_quantity", dec(10, 0)), ("unit_price", dec(12, 2)), ("total_amount", dec(12, 2)),
    ("discount_percent", dec(5, 2)), ("tax_amount", dec(12, 2)), ("status", S), ("payment_method", S),
    ("batch_id", L),
)

# ---- clean layer ------------------------------------------------------------

CLEAN_CUSTOMERS = schema(
    ("clean_customer_id", L), ("source_customer_id", S), ("customer_name", S), ("email", S),
    ("email_valid", S), ("phone", S), ("phone_valid", S), ("address", S), ("city", S), ("state", S),
    ("zip_code", S), ("country", S), ("customer_type", S), ("customer_type_standardized", S),
    ("source_system", S), ("is_active", S), ("data_quality_score", I), ("batch_id", L),
)

CLEAN_PRODUCTS = schema(
    ("clean_product_id", L), ("source_product_id", S), ("product_name", S), ("category", S),
    ("category_standardized", S), ("subcategory", S), ("unit_cost", dec(12, 2)), ("unit_price", dec(12, 2)),
    ("cost_valid", S), ("price_valid", S), ("margin_percent", dec(5, 2)), ("supplier_id", S),
    ("is_discontinued", S), ("batch_id", L),
)

CLEAN_ORDERS = schema(
    ("clean_order_id", L), ("source_order_id", S), ("clean_customer_id", L), ("product_id", S),
    ("order_date", D), ("order_month", I), ("order_year", I), ("order_quantity", dec(10, 0)),
    ("unit_price", dec(12, 2)), ("total_amount", dec(12, 2)), ("discount_percent", dec(5, 2)),
    ("discount_amount", dec(12, 2)), ("net_amount", dec(12, 2)), ("tax_amount", dec(12, 2)),
    ("final_amount", dec(12, 2)), ("status_code", S), ("status_description", S), ("payment_method", S),
    ("is_duplicate", S), ("batch_id", L), ("source_customer_id", S),
)

# Published clean-layer columns. The stored tables also keep the batch that last
# wrote a customer or product row, and an order's source customer id so that
# rejected facts can name it.
CLEAN_CUSTOMER_COLUMNS = [f.name for f in CLEAN_CUSTOMERS.fields if f.name != "batch_id"]
CLEAN_PRODUCT_COLUMNS = [f.name for f in CLEAN_PRODUCTS.fields if f.name != "batch_id"]
CLEAN_ORDER_COLUMNS = [f.name for f in CLEAN_ORDERS.fields if f.name != "source_customer_id"]

# ---- dimensions, facts, aggregates -----------------------------------------

DIM_DATE = schema(
    ("date_id", L), ("date_value", D), ("day_of_week", S), ("day_of_month", I), ("month_num", I),
    ("month_name", S), ("quarter_num", I), ("year_num", I), ("fiscal_quarter", S), ("fiscal_year", I),
    ("is_weekend", S), ("is_holiday", S), ("holiday_name", S),
)

DIM_CUSTOMER = schema(
    ("customer_sk", L), ("customer_id", S), ("customer_name", S), ("email", S), ("phone", S), ("city", S),
    ("state", S), ("country", S), ("customer_type", S), ("first_order_date", D), ("last_order_date", D),
    ("total_lifetime_value", dec(15, 2)), ("order_count", L), ("active_flag", S), ("source_system", S),
    ("effective_date", D), ("end_date", D), ("is_current", S),
)

DIM_PRODUCT = schema(
    ("product_sk", L), ("product_id", S), ("product_name", S), ("category", S), ("subcategory", S),
    ("unit_cost", dec(12, 2)), ("unit_price", dec(12, 2)), ("margin_percent", dec(5, 2)), ("supplier_id", S),
    ("is_discontinued", S), ("effective_date", D), ("end_date", D), ("is_current", S),
)

FACT_SALES = schema(
    ("sales_id", L), ("order_id", S), ("customer_sk", L), ("product_sk", L), ("date_sk", L),
    ("order_quantity", dec(10, 0)), ("unit_price", dec(12, 2)), ("discount_percent", dec(5, 2)),
    ("discount_amount", dec(12, 2)), ("subtotal_amount", dec(12, 2)), ("tax_amount", dec(12, 2)),
    ("total_amount", dec(12, 2)), ("cost_amount", dec(12, 2)), ("profit_amount", dec(12, 2)),
    ("profit_percent", dec(5, 2)), ("order_status", S), ("payment_method", S), ("load_date", D),
)

AGG_DAILY_SALES = schema(
    ("agg_date", D), ("total_orders", L), ("total_quantity", L), ("total_revenue", dec(15, 2)),
    ("total_cost", dec(15, 2)), ("total_profit", dec(15, 2)), ("average_order_value", dec(12, 2)),
)

AGG_CUSTOMER_METRICS = schema(
    ("customer_sk", L), ("metric_date", D), ("daily_revenue", dec(15, 2)), ("daily_orders", L),
    ("month_to_date_revenue", dec(15, 2)), ("month_to_date_orders", L),
)

AGG_PRODUCT_PERFORMANCE = schema(
    ("product_sk", L), ("metric_date", D), ("units_sold", L), ("total_revenue", dec(15, 2)),
    ("total_profit", dec(15, 2)), ("profit_margin", dec(5, 2)),
)

# ---- operations tables ------------------------------------------------------

ERROR_LOG = schema(
    ("error_id", L), ("procedure_name", S), ("error_code", S), ("error_message", S), ("error_context", S),
    ("record_count", L), ("error_timestamp", TS), ("status", S), ("notes", S), ("created_by", S),
)

AUDIT_LOG = schema(
    ("audit_id", L), ("procedure_name", S), ("action", S), ("table_name", S), ("records_affected", L),
    ("execution_start", TS), ("execution_end", TS), ("duration_seconds", dec(18, 3)), ("status", S),
    ("created_by", S), ("batch_id", L),
)

DATA_QUALITY_METRICS = schema(
    ("quality_id", L), ("check_date", D), ("table_name", S), ("check_name", S), ("records_checked", L),
    ("records_passed", L), ("records_failed", L), ("pass_percentage", dec(5, 2)), ("status", S), ("notes", S),
)

RUN_STATISTICS = schema(
    ("batch_id", L), ("run_type", S), ("stg_customers_loaded", L), ("stg_orders_loaded", L),
    ("stg_products_loaded", L), ("clean_customers_transformed", L), ("clean_orders_transformed", L),
    ("clean_products_transformed", L), ("fact_sales_records", L), ("dim_customer_records", L),
    ("dim_product_records", L), ("total_errors", L), ("pipeline_status", S), ("next_run_date", TS),
)

# Declared length limits (in characters) of staging columns that the sources feed.
MAX_LENGTHS = {
    "stg_customers": {
        "customer_name": 200, "email": 200, "phone": 20, "address": 500, "city": 100, "state": 50,
        "zip_code": 20, "country": 100, "customer_type": 50, "source_system": 50, "source_id": 100,
    },
    "stg_orders": {
        "order_id": 50, "customer_id": 50, "product_id": 50, "status": 50, "payment_method": 50,
        "source_system": 50, "source_id": 100,
    },
    "stg_products": {
        "product_id": 50, "product_name": 300, "category": 100, "subcategory": 100, "supplier_id": 50,
        "source_system": 50, "source_id": 100,
    },
}

# Defaults a staged frame gets for columns it lacks.
DEFAULTS = {
    "is_active": "Y",
    "is_discontinued": "N",
    "is_current": "Y",
    "is_duplicate": "N",
}

TABLES = {
    "stg_customers": STG_CUSTOMERS,
    "stg_orders": STG_ORDERS,
    "stg_products": STG_PRODUCTS,
    "int_customers": INT_CUSTOMERS,
    "int_products": INT_PRODUCTS,
    "int_orders": INT_ORDERS,
    "clean_customers": CLEAN_CUSTOMERS,
    "clean_products": CLEAN_PRODUCTS,
    "clean_orders": CLEAN_ORDERS,
    "dim_date": DIM_DATE,
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "fact_sales": FACT_SALES,
    "agg_daily_sales": AGG_DAILY_SALES,
    "agg_customer_metrics": AGG_CUSTOMER_METRICS,
    "agg_product_performance": AGG_PRODUCT_PERFORMANCE,
    "error_log": ERROR_LOG,
    "audit_log": AUDIT_LOG,
    "data_quality_metrics": DATA_QUALITY_METRICS,
    "run_statistics": RUN_STATISTICS,
}
