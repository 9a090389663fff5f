"""Similar vectors and top products against all pairs computed plainly, on vectors made up for the tests."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import meetings, similar_vectors, top_products

SCHEMA = "vec_id long, embedding array<float>, n_links string"


def made_up_vectors(n=260, size=24):
    rnd = np.random.default_rng(3)
    centres = rnd.standard_normal((12, size))
    vectors = centres[rnd.integers(0, 12, n)] + rnd.choice([0.02, 0.22, 1.5], (n, 1)) * rnd.standard_normal((n, size))
    rows = [(i, [float(np.float32(x)) for x in v], "own column") for i, v in enumerate(vectors)]
    rows += [(1000 + i, rows[5][1], "copy") for i in range(40)]
    rows += [(2000, None, ""), (2001, [], ""), (2002, [0.0] * size, ""), (2003, [math.nan] * size, ""), (2004, [None] * size, ""),
             (2005, [math.inf] + [1.0] * (size - 1), ""), (2006, [1.0, 2.0], ""), (2007, [2.0, 4.0], "")]
    return rows


def finite(v):
    return bool(v) and all(x is not None and math.isfinite(x) for x in v)


def plain_groups(rows, least):
    fit = {i: np.array(v, float) for i, v, _ in rows if finite(v) and any(v)}
    links = {i: {j for j, w in fit.items() if j != i and len(v) == len(w) and v @ w / np.sqrt((v @ v) * (w @ w)) >= least} for i, v in fit.items()}
    label = {i: i for i, _, _ in rows}
    while any(label[j] < label[i] for i in links for j in links[i]):
        for i in links:
            label[i] = min([label[i], *(label[j] for j in links[i])])
    return {i: (len(links.get(i, ())), label[i], label[i] == i) for i, _, _ in rows}


@pytest.mark.parametrize("part_rows, few_pairs", [(32768, 1 << 18), (32768, 8), (40, 8)])
def test_groups_equal_all_pairs(spark, monkeypatch, part_rows, few_pairs):
    monkeypatch.setattr(similar_vectors, "PART_ROWS", part_rows)
    monkeypatch.setattr(similar_vectors, "FEW_PAIRS", few_pairs)
    rows = made_up_vectors()
    random.Random(1).shuffle(rows)
    got = similar_vectors.similar_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in got} == plain_groups(rows, 0.95)
    assert len(got) == len(rows)


def test_tiles_hold_each_close_pair_once_and_few_others(monkeypatch):
    monkeypatch.setattr(similar_vectors, "FEW_PAIRS", 1 << 10)
    points, reach = np.random.default_rng(5).standard_normal((3000, 8)).astype(np.float32), 0.9
    home, below = np.arange(2000), np.arange(2000, 3000)
    for one, other in ((home, None), (home, below)):
        met = np.zeros((3000, 3000), np.int8)
        for a, b in similar_vectors.tiles(points, reach, one, other):
            met[np.ix_(a, a if b is None else b)] += 1
        facing = one if other is None else other
        apart = np.abs(points[one][:, None, 1:] - points[facing][None, :, 1:]).max(2)
        held = met[np.ix_(one, facing)] + (met[np.ix_(one, facing)].T * ~np.eye(len(one), dtype=bool) if other is None else 0)
        assert (held[apart <= reach] >= 1).all()
        assert met.max() == 1 and met.sum() < len(one) * len(facing) / 4


def test_no_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert similar_vectors.similar_vectors(empty).collect() == []
    assert top_products.top_products(empty, F.lit(True)).collect() == []


@pytest.mark.parametrize("stretch", ["alike", "varied", "huge"])
def test_top_products_equal_all_products(spark, monkeypatch, stretch):
    monkeypatch.setattr(top_products, "PART_ROWS", 50)
    monkeypatch.setattr(top_products, "FIRST_LOOK", 30)
    factor = {"alike": lambda i: 1.0, "varied": lambda i: float(2.0 ** (i % 7)), "huge": lambda i: 1e5 * (1 + i % 3)}[stretch]
    rows = [(i, [x * factor(i) for x in v] if finite(v) else v, c) for i, v, c in made_up_vectors()]
    rows = [(i, [float(np.float32(x)) for x in v] if finite(v) else v, c) for i, v, c in rows]
    whole = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows if finite(v)}
    want = set()
    for q in whole:
        if q % 4 == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], w)), i) for i, w in whole.items() if i != q and len(w) == len(whole[q]))
            want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:5])}
    got = top_products.top_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 4 == 0).collect()
    assert {tuple(r) for r in got} == want
    assert len(got) == len(want)


def test_longest_vectors_are_ranked_in_buckets_and_without_components(spark, monkeypatch):
    monkeypatch.setattr(top_products, "FIRST_LOOK", 7)
    rows = spark.range(3000).selectExpr("id as vec_id", "cast(id % 2 as int) as size", "cast(id * 37 % 500 as double) as length", "array(id) as v")
    longest = top_products.longest_vectors(rows)
    want = {i for size in (0, 1) for i in sorted(range(size, 3000, 2), key=lambda i: (-(i * 37 % 500), i))[:7]}
    assert {r["vec_id"] for r in longest.collect()} == want
    windows = [line for line in longest._jdf.queryExecution().optimizedPlan().toString().split("\n") if "Window [row_number" in line]
    assert len(windows) == 2 and "bucket" in windows[1]


def test_forest_connects_what_the_links_connect():
    a, b = np.array([3, 4, 4, 9, 6]), np.array([4, 8, 3, 2, 6])
    nodes, roots = meetings.forest(10, a, b)
    assert dict(zip(nodes.tolist(), roots.tolist())) == {4: 3, 8: 3, 9: 2}
