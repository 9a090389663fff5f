"""Fingerprints against their definition written out, and groups against all pairs."""

import itertools
import random

from xxhash import xxh64_intdigest

from ledgerline.llm import simhash
from tests.test_components import smallest_reachable


def plain_fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in lowered.translate({c: " " for c in (9, 10, 11, 12, 13)}).split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_documents(spark):
    rnd = random.Random(4)
    base = [rnd.choice(["Ämter", "the", "fox", "Über", "a b", "X"]) + str(rnd.randint(0, 99)) for _ in range(400)]
    texts = [None, "", " \t\n", "One", "one", "two words", "\x85 next\x85line wide"] + [" ".join(base)] * 3
    for _ in range(40):
        copy = list(base)
        for _ in range(rnd.randint(1, 4)):
            copy[rnd.randrange(400)] = "edited"
        texts.append("\n".join(copy))
    rows = [(i, t, "own column") for i, t in enumerate(texts)] + [(7, texts[7], "repeated row"), (None, "no id", "")]
    got = simhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string, component_id string")).collect()
    assert len(got) == len(rows)
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    assert all(r["fingerprint"] % 2**64 == prints[r["doc_id"]] for r in got)
    near = [(a, b) for a, b in itertools.product([i for i in prints if i is not None], repeat=2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    groups = smallest_reachable(near)
    assert all(r["component_id"] == groups.get(r["doc_id"]) for r in got)


def test_every_pair_within_the_radius_shares_a_table():
    for radius in (1, 2, 3):
        masks = simhash.covering_masks(radius)
        assert len(masks) == 2 ** (radius + 1) - 1
        for bits in itertools.combinations(range(0, 64, 1 if radius < 3 else 3), radius):
            apart = sum(1 << b for b in bits)
            assert any(apart & m == 0 for m in masks)


def test_large_groups_are_linked_whole(spark, monkeypatch):
    monkeypatch.setattr(simhash.link_within_groups, "__defaults__", (16,))  # parts of 16 rows: many portions
    rows = [(i, i) for i in range(128)]  # seven low bits: each value has neighbours at one bit
    got = simhash.similar_fingerprints(spark.createDataFrame(rows, "doc_id long, fingerprint long"), radius=1).collect()
    assert {r["component"] for r in got} == {0} and len(got) == 128
