"""Runs against a comparison of all lags, on word sequences made up for the tests."""

import random

from ledgerline.llm.periodic_runs import find_runs, first_rounds, runs_of


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period) and not any((start, end - start, q) in found for q in range(1, period)):
                found[start, end - start, period] = True
            start = max(start + 1, end - period + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_texts():
    rnd = random.Random(5)
    texts = [[], ["a"], ["a"] * 5, ["a"] * 6, ["a", "b"] * 4, ["a", "b", "c"] * 4, (["a", "b", "c"] * 4)[:-1], ["a", "a", "b"] * 9]
    for _ in range(1500):
        words = []
        for _ in range(rnd.randint(1, 6)):
            part = [rnd.choice("abcdef"[:rnd.randint(1, 6)]) for _ in range(rnd.randint(1, 9))]
            words += part * rnd.choice([1, 1, 2, 3, 4, 5, 9]) + part[:rnd.randint(0, len(part))]
        texts.append(words if rnd.random() < 0.95 else [])
    return texts


def test_runs_equal_a_comparison_of_all_lags():
    texts = made_up_texts()
    got = runs_of([[w.encode() for w in t] for t in texts])
    assert len(got) == len(texts) and sum(map(len, got)) > 1000
    for words, runs in zip(texts, got):
        assert [tuple(r) for r in runs.tolist()] == plain_runs(words), words


def test_first_rounds_stay():
    words = [b"x", *[b"a", b"b"] * 5, b"a", b"y"]
    assert first_rounds(words, runs_of([words])[0]) == [b"x", b"a", b"b", b"y"]


def test_whole_column(spark):
    rows = [(1, None, "own"), (2, "", "own"), (3, " \t\n", "own"), (4, "é  é\té\né é é", "own"), (4, "é  é\té\né é é", "own"), (None, "b " * 300000 + "c", "own"),
            (6, "no word comes round", "own")]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = df.select("doc_id", find_runs(df.text).alias("r")).select("doc_id", "r.*").collect()
    want = {1: ([], ""), 2: ([], ""), 3: ([], ""), 4: ([(0, 6, 1)], "é"), None: ([(0, 300000, 1)], "b c"), 6: ([], "no word comes round")}
    assert len(got) == len(rows)
    for r in got:
        assert ([tuple(x) for x in r["runs"]], r["collapsed"]) == want[r["doc_id"]]
    assert df.limit(0).select(find_runs(df.text)).collect() == []
