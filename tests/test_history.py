"""Sales tied to versions: on rows made up for the tests, and against the other reports over the extracts."""

from datetime import date

from pyspark.sql import functions as F

from ledgerline.operators import history as H
from ledgerline.plans import jobs, runs
from ledgerline.plans.batch import context
from ledgerline.plans.warehouse import Warehouse
from ledgerline.sources.extracts import Extracts


def test_the_version_in_force_on_a_day(spark):
    versions = spark.createDataFrame(
        [("a", date(2025, 1, 10), 1), ("a", date(2025, 2, 1), 2), ("b", date(2025, 3, 1), 3)], "code string, effective_date date, sk int")
    days = {("a", date(2025, 1, 1)): 1, ("a", date(2025, 1, 10)): 1, ("a", date(2025, 1, 31)): 1, ("a", date(2025, 2, 1)): 2,
            ("a", date(2026, 1, 1)): 2, ("b", date(2020, 1, 1)): 3}
    asked = spark.createDataFrame([*days, ("unknown", date(2025, 1, 1))], "code string, day date")
    assert {(r["code"], r["day"]): r["version"]["sk"] for r in H.in_force(asked, versions, "code").collect()} == days


def test_versions_keep_their_keys(spark):
    schema = "code string, effective_date date, price int"
    first = H.with_version_keys(spark.createDataFrame([("a", date(2025, 1, 1), 1), ("b", date(2025, 1, 1), 1)], schema), None, "code", "sk").checkpoint()
    later = spark.createDataFrame([("a", date(2025, 1, 1), 9), ("b", date(2025, 1, 1), 1), ("a", date(2025, 5, 1), 2), ("c", date(2025, 1, 1), 1)], schema)
    before = {(r["code"], r["effective_date"]): r["sk"] for r in first.collect()}
    after = {(r["code"], r["effective_date"]): r["sk"] for r in H.with_version_keys(later, first, "code", "sk").collect()}
    assert len(set(after.values())) == 4 and before.items() <= after.items()
    assert min(after[k] for k in after.keys() - before.keys()) > max(before.values()) and min(before.values()) > 0


def test_sales_history_adds_up_and_keeps_its_keys(spark, sf0001, scratch):
    wh, ex = Warehouse(spark, scratch), Extracts(spark, sf0001)
    facts = runs.run_sales_history(ex, wh, context()).cache()
    monthly = jobs.monthly_sales_by_category(spark, sf0001).agg(F.sum("revenue"), F.sum("lines")).first()
    assert tuple(facts.agg(F.sum("revenue"), F.count(F.lit(1))).first()) == tuple(monthly)
    assert facts.where("customer_sk = -1 and customer_from is not null or product_sk = -1 and cost_amount is not null").isEmpty()

    # each line against all versions of its product
    versions = wh.current("product_versions").select(F.col("product_code").alias("sku"), "effective_date", "end_date", F.col("product_sk").alias("sk"), "standard_cost")
    first = versions.groupBy("sku").agg(F.min("effective_date").alias("first"))
    day = F.greatest("order_date", "first")
    both = facts.join(first, "sku").join(versions, "sku").where((day >= F.col("effective_date")) & (day < F.col("end_date")))
    assert both.count() == facts.where("product_sk > 0").count() > 0
    wrong = (F.col("sk") != F.col("product_sk")) | (F.col("cost_amount") != F.col("quantity") * F.coalesce("standard_cost", F.lit(0)))
    assert both.where(wrong).isEmpty()

    keys = ["customer_id", "effective_date", "customer_sk"]
    earlier = sorted(wh.current("customer_versions").select(keys).collect())
    runs.run_sales_history(ex, wh, context(batch_id=20990101000000))
    assert sorted(wh.current("customer_versions").select(keys).collect()) == earlier
