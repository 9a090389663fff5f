"""The stages one after the other on small documents made up for the test."""

import random

import corpus_pipeline


def test_stages(spark, scratch):
    rnd = random.Random(14)

    def prose(n):
        return " ".join(rnd.choice(["the", "house", "river", "green", "walks", "slowly", "by"]) + rnd.choice(["", "s", "ly"]) for _ in range(n)) + "."

    shared = prose(12)
    rows = [(i, f"{prose(40)}\n{shared}\n{prose(30)}", "en", f"s{i % 3}", None) for i in range(120)]
    rows += [(500 + i, prose(30).upper().replace(" ", "!! "), "en", "s1", None) for i in range(60)]
    rows += [(900, rows[4][1], "en", "s1", None), rows[5], (None, None, None, None, None), (901, "", "en", "s2", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    labels = [(r[0], int(r[0] < 500)) for r in rows if r[0] is not None and r[0] < 900]
    spark.createDataFrame(labels, "doc_id long, quality int").dropDuplicates().write.parquet(f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch)
        seen[name] = docs.collect()
        docs = spark.createDataFrame(seen[name], docs.schema)
    ids = {name: {r["doc_id"] for r in found} for name, found in seen.items()}
    assert set(range(120)) <= ids["quality"] and not ids["quality"] & set(range(500, 560))
    assert sum(shared in (r["text"] or "") for r in seen["repeated lines"]) == 1 and ids["repeated lines"] == ids["quality"]
    assert set(range(120)) <= ids["similar documents"] and len(seen["similar documents"]) == len(ids["similar documents"])
    assert all(r["exact"] for r in seen["pieces"]) and len(seen["pieces"]) == len(seen["source mix"]) > 0
