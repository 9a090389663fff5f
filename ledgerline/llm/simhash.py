"""SimHash fingerprints of documents, and the groups of documents whose fingerprints differ in few bits.

Candidates come from covering locality-sensitive hashing. Every bit position gets a code of ``radius + 1`` bits, and each
non-zero vector v of that length gives one mask: the positions whose code has an odd overlap with v. If two fingerprints
differ in at most ``radius`` positions, some v is orthogonal to the codes of all of them, so the two are equal under the
mask of that v. No pair within the radius is missed, unlike with random bit samples.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.context import settle
from ledgerline.llm.meetings import link_within_groups
from ledgerline.operators.components import connected_components

BITS, SEED = 64, 42


def fingerprint(text: Column, words: int = 3) -> Column:
    """The SimHash of a whole text as a long: a bit is 1 if it is set in over half the XXH64 values of the word shingles.

    Words are what white space (ASCII) separates, after A-Z are lower-cased; repeated shingles count again. A text of fewer
    words is one shingle. A text without words, also NULL, has fingerprint zero.
    """

    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from xxhash import xxh64_intdigest

        for texts in batches:
            yield pa.array([_majority(t.as_py(), words, xxh64_intdigest) for t in texts.cast(pa.binary())], pa.int64())

    return simhash(text)


def _majority(text: bytes | None, words: int, digest) -> int:
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    joined, ends = b" ".join(tokens), np.cumsum([len(t) + 1 for t in tokens])
    starts = np.concatenate([[0], ends[:-1]])[: max(1, len(tokens) - words + 1)]
    stops = ends[min(words, len(tokens)) - 1:] - 1
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), stops.tolist())), np.uint64, len(starts))
    ones = sum(np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
               for part in np.array_split(hashes, len(hashes) // 65536 + 1))
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def covering_masks(radius: int) -> list[int]:
    """The ``2 ** (radius + 1) - 1`` masks, as signed longs. Codes are dealt to the positions in turn, so masks are even in size."""
    codes = [1 + i % (2 ** (radius + 1) - 1) for i in range(BITS)]
    masks = [sum(1 << i for i, code in enumerate(codes) if (code & v).bit_count() % 2) for v in range(1, 2 ** (radius + 1))]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def similar_fingerprints(prints: DataFrame, radius: int = 3, column: str = "fingerprint") -> DataFrame:
    """``node``, ``component``: the fingerprints that others resemble, with the least one reachable through such links."""
    distinct = prints.select(F.col(column).alias("fingerprint")).where("fingerprint is not null").distinct()
    tables = F.explode(F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("kept"))
                                 for i, m in enumerate(covering_masks(radius))]))
    keyed = distinct.select("fingerprint", tables.alias("at")).select("at.*", "fingerprint")

    def close(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.bitwise_count((a ^ b).view(np.uint64)) <= radius

    return connected_components(link_within_groups(keyed, ["mask", "kept"], "fingerprint", close))


def near_duplicate_groups(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", radius: int = 3, words: int = 3) -> DataFrame:
    """Every document's ``fingerprint`` (long) and ``component_id``, the smallest id of its group, beside its own columns.

    Texts without words share fingerprint zero and are linked like any others. Repeated rows fall into one group. In a group
    where every id is NULL, so is ``component_id``. Columns named like the two results are replaced.
    """
    printed = docs.drop("fingerprint", "component_id").withColumn("fingerprint", fingerprint(F.col(text), words))
    ids = settle(printed.select("fingerprint", F.col(doc_id).alias("_id")).groupBy("fingerprint").agg(F.min("_id").alias("_id")))
    groups = similar_fingerprints(ids, radius).select(F.col("node").alias("fingerprint"), "component")
    named = ids.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = named.groupBy("component").agg(F.min("_id").alias("component_id"))
    return printed.join(named.join(least, "component").select("fingerprint", "component_id"), "fingerprint", "left").select(
        *docs.drop("fingerprint", "component_id").columns, "fingerprint", "component_id")
