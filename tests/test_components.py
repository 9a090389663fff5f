"""Connected components against a plain union-find, on long chains, stars and random graphs."""

import random

import pytest

from ledgerline.operators.components import connected_components


def smallest_reachable(pairs):
    label = {n: n for p in pairs for n in p}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def shapes():
    rnd = random.Random(5)
    order = list(range(300))
    rnd.shuffle(order)
    return {
        "chain of 300": list(zip(order, order[1:])),
        "star whose centre is largest": [(999, i) for i in range(60)],
        "random": [(rnd.randint(0, 150), rnd.randint(0, 150)) for _ in range(90)],
        "self links and repeats": [(4, 4), (7, 9), (9, 7), (7, 9)],
    }


@pytest.mark.parametrize("shape", shapes())
def test_components(spark, shape):
    pairs = shapes()[shape]
    got = connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in got} == smallest_reachable(pairs)
    assert len(got) == len({r["node"] for r in got})


def test_null_ends_and_no_links(spark):
    df = spark.createDataFrame([(None, 1), (2, None)], "a long, b long")
    assert connected_components(df).collect() == []
