"""Invariants: one current version per key without overlaps, partition-independent results, staging unions."""

from datetime import date



from ledgerline.plans import jobs


def test_history_has_one_current_version_and_no_overlaps(spark, sf0001):
    for job, key in ((jobs.scd2_customer_history, "account_id"), (jobs.scd2_product_history, "product_code")):
        rows = job(spark, sf0001).collect()
        by_key = {}
        for r in rows:
            by_key.setdefault(r[key], []).append(r)
        for versions in by_key.values():
            versions.sort(key=lambda r: r["effective_date"])
            assert [v["is_current"] for v in versions].count("Y") == 1 and versions[-1]["is_current"] == "Y"
            assert versions[-1]["end_date"] == date(9999, 12, 31)
            for a, b in zip(versions, versions[1:]):
                assert a["end_date"] == b["effective_date"] and a["effective_date"] < b["effective_date"]


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = sorted(jobs.agg_daily_sales(spark, sf0001).collect())
        ranked_few = sorted(jobs.customer_rfm_segments(spark, sf0001).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        many = sorted(jobs.agg_daily_sales(spark, sf0001).collect())
        ranked_many = sorted(jobs.customer_rfm_segments(spark, sf0001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many and ranked_few == ranked_many


def test_all_sources_is_the_union_of_each(spark, sf0001):
    both = jobs.stage_customers(spark, sf0001).drop("stg_customer_id")
    crm = jobs.stage_customers_crm(spark, sf0001).drop("stg_customer_id")
    erp = jobs.stage_customers_erp(spark, sf0001).drop("stg_customer_id")
    assert both.exceptAll(crm.unionByName(erp)).count() == 0 and crm.unionByName(erp).exceptAll(both).count() == 0
    ids = jobs.stage_customers(spark, sf0001).select("stg_customer_id")
    assert ids.distinct().count() == ids.count()


def test_surrogate_keys_continue_in_code_order(spark, sf0001):
    keys = jobs.assign_surrogate_keys(spark, sf0001).orderBy("product_sk").collect()
    assert [r["product_sk"] for r in keys] == list(range(1, len(keys) + 1))
    first = [r["product_code"] for r in keys if r["first_round"] == 1]
    second = [r["product_code"] for r in keys if r["first_round"] == 2]
    assert first == sorted(first) and second == sorted(second)
    assert all(r["first_round"] == 1 for r in keys[: len(first)])

