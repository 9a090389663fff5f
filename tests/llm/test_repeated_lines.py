"""Removed lines against a comparison of all lines, on documents made up for the tests."""

import random

import pytest

from ledgerline.context import settle
from ledgerline.llm.repeated_lines import distance, keys_of, remove_repeated_lines, shared_keys, within


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_removal(docs, least_words):
    kept, earlier = {}, {}
    for i, text in sorted(docs.items(), key=lambda d: (d[0] is None, d[0] or 0)):
        lines = []
        for line in (text or "").split("\n"):
            words = tuple(line.encode().split())
            again = words in earlier or len(words) >= least_words and any(
                len(e) >= least_words and plain_distance(words, e) <= min(len(words), len(e)) // least_words for e in earlier
                if abs(len(e) - len(words)) <= len(words) // least_words)
            if not words or not again:
                lines.append(line)
            if words:
                earlier[words] = True
        kept[i] = "\n".join(lines) if text is not None else None
    return kept


def made_up_documents():
    rnd = random.Random(21)
    templates = [[rnd.choice(["the", "a", "ü", "fox", "x1"]) for _ in range(n)] for n in (3, 9, 10, 11, 11, 14, 25)]
    docs = {0: None, 1: "", 2: "\n\n", 3: " \t\n \n", 4: "one\r\none"}
    for i in range(5, 90):
        lines = []
        for _ in range(rnd.randint(1, 6)):
            line = list(rnd.choice(templates))
            for _ in range(rnd.choice([0, 0, 1, 1, 2])):
                at = rnd.randrange(len(line))
                line[at:at + rnd.randint(0, 1)] = rnd.choice([[], [f"w{rnd.randint(0, 9)}"], ["the"]])
            lines.append(rnd.choice([" ", "  "]).join(line))
        docs[i] = "\n".join([*lines, ""] if i % 3 else lines)
    return docs


@pytest.mark.parametrize("least_words", [4, 10])
def test_removal_equals_the_comparison_of_all_lines(spark, least_words):
    docs = made_up_documents()
    rows = [(i, t, "own column") for i, t in docs.items()] + [(7, docs[7], "repeated row"), (None, "no id\n" + docs[8], "")]
    docs[None] = rows[-1][1]
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, line string"), least_words=least_words).collect()
    assert len(got) == len(rows)
    want = plain_removal(docs, least_words)
    for r in got:
        assert r["text"] == want[r["doc_id"]], r["doc_id"]
        assert r["removed"] == (docs[r["doc_id"]] or "").count("\n") - (r["text"] or "").count("\n") or r["text"] == ""


def test_no_documents(spark):
    assert remove_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_distance():
    rnd = random.Random(2)
    for _ in range(3000):
        a, b = ([rnd.choice([b"x", b"y"]) for _ in range(rnd.randint(1, 6))] for _ in range(2))
        assert distance(a, b) == plain_distance(a, b)
        for edits in range(8):
            assert within(a, b, edits) == (plain_distance(a, b) <= edits)


@pytest.mark.parametrize("length", [20, 60, 215])
def test_edits_grow_with_the_line(spark, length):
    rnd = random.Random(length)
    line, most = [f"w{i}" for i in range(length)], length // 10
    docs = {0: " ".join(line)}
    for i in range(1, 13):
        edits = most + i % 2 * 2
        changed = list(line)
        for at in rnd.sample(range(length), edits) if i % 3 else range(5, 5 + edits * 9, 9)[:edits]:
            changed[at % length] = f"new{i}-{at}"
        docs[i] = " ".join(changed)
    got = remove_repeated_lines(spark.createDataFrame(list(docs.items()), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in got} == plain_removal(docs, 10)
    assert sum(r["removed"] for r in got) >= 6


def test_lines_with_a_phrase_in_different_places_do_not_meet(spark):
    phrase = [f"p{i}" for i in range(12)]
    own = [[f"{name}{i}" for i in range(48)] for name in "abc"]
    texts = [own[0] + phrase, phrase + own[1], own[2][:24] + phrase + own[2][24:]]
    near = [*own[0][:7], "new", *own[0][7:], *phrase]

    def met(lines):
        docs = spark.createDataFrame([(" ".join(words),) for words in lines], "text string")
        return shared_keys(keys_of(docs, 10), 10).select("line").distinct().count()

    assert met(texts) == 0
    assert met([*texts, near]) == 2


def test_settled_rows_leave_no_shuffle_files(spark):
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles():
        files = manager.getAllFiles()
        return sum(files.apply(i).getName().startswith("shuffle_") for i in range(files.size()))

    before = shuffles()
    settled = settle(spark.range(1000).repartition(3, "id"))
    assert shuffles() <= before
    assert settled.count() == 1000
