"""Targets against their definition, and mixes against their targets, on documents made up for the tests."""

import itertools
import random

import numpy as np

from ledgerline.llm.mixing import fit_counts, mix_sources

SCHEMA = "doc_id long, source string, text string, size string"


def plain_targets(sizes):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    total, capped = sum(sizes.values()), set()
    while True:
        free = [s for s in names if s not in capped]
        if not free:
            return {s: 3.0 * sizes[s] for s in names}
        level = (total - sum(3 * sizes[s] for s in capped)) / sum(weight[s] for s in free)
        above = {s for s in free if level * weight[s] > 3 * sizes[s]}
        if not above:
            return {s: 3.0 * sizes[s] if s in capped else level * weight[s] for s in names}
        capped |= above


def made_up_documents():
    rnd = random.Random(2)
    share = ["hot"] * 30 + ["b", "c", "é", "Z", None, "tiny"] * 4
    rows = [(i, s := rnd.choice(share), " \n".join(["w"] * rnd.randint(0, 4 if s == "tiny" else 120)), "own column") for i in range(900)]
    return rows + [(5000, "blank", None, ""), (5001, "blank", " \t", ""), (None, "b", "no id", ""), rows[3], rows[3]]


def test_each_source_comes_to_its_target(spark):
    rows = made_up_documents()
    df = spark.createDataFrame(rows, SCHEMA)
    got = mix_sources(df).collect()
    assert len(got) == len(rows)
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(df.repartition(5)).collect()))
    sizes = {s: sum(len((t or "").split()) for _, x, t, _ in rows if x == s) for s in {r[1] for r in rows}}
    targets = plain_targets(sizes)
    for r in got:
        assert r["size"] == len((r["text"] or "").split()) and r["source_size"] == sizes[r["source"]] and 0 <= r["copies"] <= 3
        assert abs(r["target"] - targets[r["source"]]) < 1e-6
    for s in sizes:
        taken = sum(r["copies"] * r["size"] for r in got if r["source"] == s)
        assert abs(taken - targets[s]) <= 1


def test_no_documents(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []


def test_fit_counts_finds_the_best_sum():
    rnd = random.Random(9)
    for _ in range(200):
        n = rnd.randint(1, 4)
        sizes, counts = np.array(rnd.sample(range(0, 40), n)), np.array([rnd.randint(1, 4) for _ in range(n)])
        budget = rnd.randint(0, int(sizes @ counts) + 3)
        taken = fit_counts(sizes, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all() and sizes @ taken <= budget
        best = max(x for c in itertools.product(*[range(n + 1) for n in counts]) if (x := int(sizes @ np.array(c))) <= budget)
        assert sizes @ taken == best


def test_small_source_of_mostly_long_documents_comes_out_even():
    rnd = random.Random(4)
    sizes = np.array(sorted({*rnd.sample(range(5, 60), 12), *rnd.sample(range(300, 1500), 25)}))
    counts = np.ones(len(sizes), np.int64)
    for part in (0.3, 0.5, 0.95):
        budget = int(part * sizes.sum())
        assert sizes @ fit_counts(sizes, counts, budget) == budget


def test_large_source_keeps_an_even_share_of_lengths():
    sizes, counts = np.arange(1, 2000), np.full(1999, 500)
    budget = int(sizes @ counts * 0.37) + 1
    taken = fit_counts(sizes, counts, budget)
    assert sizes @ taken == budget
    assert (np.abs(taken[400:] - 185) <= 2).all()


def test_columns_with_any_name_come_back(spark):
    names = ["slice", "last", "whole", "rank", "_key", "_source", "_size", "doc", "weight"]
    rows = [(i, "ab"[i % 2], "w " * i, *[f"{n}{i}" for n in names]) for i in range(9)]
    got = mix_sources(spark.createDataFrame(rows, ["doc_id", "source", "text", *names])).collect()
    assert sorted(tuple(r)[:len(names) + 3] for r in got) == rows
