"""Removed passages against a count of every window, on texts made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest

from ledgerline.llm import meetings, repeats


def plain_removal(texts, length):
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = np.zeros(len(t) + 2, bool)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i + 1:i + 1 + length] = True
        edges = np.diff(gone.astype(np.int8))
        spans = list(zip(np.flatnonzero(edges == 1).tolist(), np.flatnonzero(edges == -1).tolist()))
        out.append((spans, bytes(b for b, g in zip(t, gone[1:]) if not g)))
    return out


def made_up_texts(length):
    rnd = random.Random(12)

    def prose(n):
        return " ".join("".join(rnd.choice("aeéstn") for _ in range(rnd.randint(1, 7))) for _ in range(n))

    passages = [prose(n) for n in (length // 5, length // 3, length)]
    texts = [None, "", "short", "a" * (3 * length), "ab" * length, "a" * (length + 1)]
    for _ in range(60):
        parts = [prose(rnd.randint(0, length // 4))]
        for _ in range(rnd.randint(0, 3)):
            p = rnd.choice(passages)
            a, b = sorted(rnd.sample(range(len(p)), 2))
            parts += [rnd.choice([p, p[a:b], p[:b], p[a:], p[:a] + "X" + p[a:]]), prose(rnd.randint(0, length // 4))]
        texts.append(rnd.choice(["", " "]).join(parts))
    return texts + [texts[8], texts[9] + "!", texts[10][:-1]]


@pytest.mark.parametrize("length, part_rows", [(60, 4096), (60, 5), (400, 4096)])
def test_removal_equals_the_count_of_all_windows(spark, monkeypatch, length, part_rows):
    monkeypatch.setattr(meetings.in_portions, "__defaults__", (part_rows, False))
    texts = made_up_texts(length)
    rows = [(i, t, "own column", "_row", "doc", "windows") for i, t in enumerate(texts)]
    names = "doc_id long, text string, row string, _row string, doc string, windows string"
    got = repeats.remove_repeats(spark.createDataFrame(rows, names), length=length).collect()
    want = plain_removal([(t or "").encode() for t in texts], length)
    assert len(got) == len(rows)
    for r in got:
        spans, kept = want[r["doc_id"]]
        assert [tuple(s) for s in r["removed"]] == spans and bytes(r["kept"]) == kept and tuple(r)[:6] == rows[r["doc_id"]]


def test_long_text_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CHUNK", 500)
    rnd = random.Random(3)
    text = "".join(rnd.choice("abcdefgh") for _ in range(6000))
    texts = [text, "x" + text[700:2900] + "y"]
    docs = spark.createDataFrame(list(enumerate(texts)), "row long, text string")
    found = repeats.parse(docs, 60).collect()
    covered = Counter((r["row"], s) for r in found for s in range(r["low"], r["high"] + 1))
    assert covered == Counter({(i, s): 1 for i, t in enumerate(texts) for s in range(len(t) - 59)})


def test_rows_of_a_frequent_key_are_spread(spark):
    rows = spark.range(3000).selectExpr("if(id % 3 = 0, 7, id) as core", "id as row")
    known = rows.groupBy("core").count().withColumnRenamed("count", "n").selectExpr("core", "n", "core * 2 as twice")
    got = repeats.join_spread(rows, known, ["core"], ["row"])
    assert sorted(map(tuple, got.collect())) == sorted((c := 7 if i % 3 == 0 else i, i, 2 * c) for i in range(3000))


def test_no_documents(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
