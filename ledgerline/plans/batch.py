"""One warehouse batch computed in memory, for jobs that report on it without writing.

``BatchFlow`` chains the operators lazily: sources -> staging -> cleansing ->
clean layer -> dimensions -> fact candidates. Spark plans each requested
frame as one job and reuses shared exchanges inside it.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerline.context import RunContext
from ledgerline.operators import cleansing as C
from ledgerline.operators import dimensions as W
from ledgerline.operators import facts as FX
from ledgerline.operators import staging as S
from ledgerline.sources.extracts import Extracts

DEFAULT_AS_OF = datetime(2026, 1, 1)


def context(as_of: datetime = DEFAULT_AS_OF, batch_id: int | None = None, days_back: int = 30,
            start_year: int = 2024, end_year: int = 2026, run_type: str = "FULL") -> RunContext:
    return RunContext.create(as_of, batch_id, days_back=days_back, calendar_start_year=start_year,
                             calendar_end_year=end_year, run_type=run_type)


class BatchFlow:
    """Lazy frames of one batch loaded into an empty warehouse."""

    def __init__(self, spark: SparkSession, source_dir: str, ctx: RunContext, visible_until: datetime | None = None):
        self.spark = spark
        self.ctx = ctx
        self.ex = Extracts(spark, source_dir, visible_until)

    @cached_property
    def stg_customers(self) -> DataFrame:
        return S.stage_customers(self.ex.crm_accounts, self.ex.erp_customers, self.ctx)

    @cached_property
    def stg_products(self) -> DataFrame:
        return S.stage_products(self.ex.product_master, self.ctx)

    @cached_property
    def stg_orders(self) -> DataFrame:
        return S.stage_orders(self.ex.order_headers, self.ex.order_lines, self.ctx)

    @cached_property
    def int_customers(self) -> DataFrame:
        return C.cleanse_customers(self.stg_customers)

    @cached_property
    def int_products(self) -> DataFrame:
        return C.cleanse_products(self.stg_products)

    @cached_property
    def int_orders(self) -> DataFrame:
        return C.cleanse_orders(self.stg_orders)

    @cached_property
    def clean_customers(self) -> DataFrame:
        return C.build_clean_customers(self.int_customers)

    @cached_property
    def clean_products(self) -> DataFrame:
        return C.build_clean_products(self.int_products)

    @cached_property
    def clean_orders(self) -> DataFrame:
        return C.build_clean_orders(self.int_orders, self.clean_customers)[0]

    @cached_property
    def dim_date(self) -> DataFrame:
        return W.build_dim_date(self.spark, self.ctx.calendar_start_year, self.ctx.calendar_end_year)

    @cached_property
    def lifetime(self) -> DataFrame:
        return W.customer_lifetime_metrics(self.clean_customers, self.clean_orders)

    @cached_property
    def dim_customer(self) -> DataFrame:
        src = W.dim_customer_source(self.clean_customers, self.lifetime)
        # clean customers hold one row per source id by construction
        return W.merge_dim_customer(None, src, self.ctx.as_of, check_keys=False).drop("_change")

    @cached_property
    def dim_product(self) -> DataFrame:
        return W.merge_dim_product(None, W.dim_product_source(self.clean_products), self.ctx.as_of, check_keys=False).drop("_change")

    @cached_property
    def candidates(self) -> DataFrame:
        return FX.fact_candidates(self.clean_orders, self.dim_customer, self.dim_product, self.dim_date)

    @cached_property
    def facts(self) -> DataFrame:
        return FX.build_fact_sales(self.candidates)

    @cached_property
    def rejects(self) -> DataFrame:
        return FX.fact_rejects(self.candidates)
