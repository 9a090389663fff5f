"""Learnt rules on held-out documents, with texts and labels made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import quality


def made_up_documents(n=600):
    rnd = random.Random(31)
    words = ["the", "house", "river", "of", "green", "and", "walks", "slowly"]
    rows = []
    for i in range(n):
        prose = " ".join(rnd.choice(words) for _ in range(rnd.randint(20, 60))).capitalize() + "."
        junk = rnd.choice([prose.upper().replace(" ", "!! "), " ".join(w for w in prose.split() for _ in range(6)), prose.replace(" ", "### ")])
        good = rnd.random() < 0.7
        rows.append((i, prose if good else junk, int(good), "own column"))
    return rows


SCHEMA = "doc_id long, text string, label int, score string"


def test_held_out_documents_are_told_apart(spark):
    df = spark.createDataFrame(made_up_documents(), SCHEMA)
    rules = quality.learn_rules(df.where("doc_id % 5 <> 0"))
    again = quality.learn_rules(df.repartition(5).where("doc_id % 5 <> 0"))
    assert rules == again and rules.rules
    scored = quality.with_quality(df.where("doc_id % 5 = 0"), rules).collect()
    right = sum((r["score"] >= 0.5) == (r["label"] == 1) for r in scored)
    assert right >= 0.97 * len(scored) and all(0 <= r["score"] <= 1 for r in scored)


def test_odd_texts_and_labels(spark):
    odd = spark.createDataFrame([(1, None, 1, ""), (2, "", 1, ""), (None, " \n", None, ""), (4, "x" * 200_000, 1, ""), (4, "x" * 200_000, 1, "")], SCHEMA)
    for labelled, score in ((odd, 1), (odd.where("false"), 0), (odd.withColumn("label", F.lit(0)), 0)):
        got = quality.with_quality(odd, quality.learn_rules(labelled)).collect()
        assert [round(r["score"]) for r in got] == [score] * 5


def test_statistics(spark):
    text = "Go go on on on !! A1.\nEnd."
    got = spark.range(1).select(*[c.alias(n) for n, c in quality.statistics(F.lit(text)).items()]).first().asDict()
    want = {"word_length": 26 / 8, "upper": 3 / 26, "digits": 1 / 26, "signs": 4 / 26, "doubled_signs": 1 / 8, "lone_signs": 1 / 8,
            "repeated_words": 2 / 8, "stops": 3 / 8, "lines": 1 / 8}
    assert {n: got[n] for n in want} == pytest.approx(want)
