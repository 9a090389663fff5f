"""Surrogate keys and value ranks, checked against brute force on built rows."""

import random



from ledgerline.operators.keys import number_rows, number_rows_in_order, value_ranks


def test_number_rows_distinct_and_repeatable(spark):
    df = spark.createDataFrame([(f"k{i:04d}",) for i in range(500)], "k string")
    a = {r["k"]: r["id"] for r in number_rows(df, ["k"], "id", start=100).collect()}
    b = {r["k"]: r["id"] for r in number_rows(df.repartition(7), ["k"], "id", start=100).collect()}
    assert len(set(a.values())) == 500 and min(a.values()) > 100
    assert a == b


def test_number_rows_collapses_repeats(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2)], "k string, v int")
    out = number_rows(df, ["k", "v"], "id", dedupe=True).collect()
    assert sorted(r["k"] for r in out) == ["a", "b"]


def test_number_rows_in_order_is_consecutive_and_split_independent(spark):
    codes = [f"SKU-{i:08d}" for i in random.Random(3).sample(range(10**6), 300)] + [None]
    df = spark.createDataFrame([(c,) for c in codes], "code string")
    got = {r["code"]: r["sk"] for r in number_rows_in_order(df.repartition(5), ["code"], "sk", start=10, buckets=4).collect()}
    expected = {c: 11 + i for i, c in enumerate(sorted(codes, key=lambda c: (c is not None, c)))}
    assert got == expected
    again = {r["code"]: r["sk"] for r in number_rows_in_order(df.coalesce(1), ["code"], "sk", start=10, buckets=9).collect()}
    assert again == expected


def test_value_ranks_match_brute_force(spark):
    rnd = random.Random(5)
    vals = [rnd.randint(0, 30) for _ in range(400)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id int, v int")
    lower = {r["id"]: r["rk"] for r in value_ranks(df, "v", "rk", worse_is_greater=False, buckets=6).collect()}
    higher = {r["id"]: r["rk"] for r in value_ranks(df, "v", "rk", worse_is_greater=True, buckets=3).collect()}
    for i, v in enumerate(vals):
        assert lower[i] == 1 + sum(1 for w in vals if w < v)
        assert higher[i] == 1 + sum(1 for w in vals if w > v)
    assert df.count() == len(lower)

