"""Mix sources to target weights: which documents to take, and how often, so that each source comes to its share of words.

Documents of one source are counted by exact length. Whole passes over a source are taken first. What is left of its target
is a subset-sum problem on these counts: an even share of every length, then bounded-knapsack dynamic programming for the last
thousands of words. Documents of a length are told apart by a seeded hash, so the same input gives the same mix.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.context import settle
from ledgerline.operators.keys import number_rows_in_order

MOST_COPIES = 3
FREE_WORDS = (4096, 16384, 65536)  # how many words dynamic programming places; more only where fewer don't come out even


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``source``, ``source_size``, ``target`` from rows of ``source`` and ``size``.

    Sources in code point order, NULL last, get the weights in turn and share the sum of all sizes by them. A target stops at
    three times its source's size; the excess goes to the others by weight, until none is above.
    """
    sums = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("_absent", F.col("source").isNull())
    numbered = number_rows_in_order(sums, ["_absent", "source"], "_n")
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("_n") - 1) % len(weights) + 1).cast("int"))
    sources = settle(numbered.select("source", "source_size", weight.cast("double").alias("weight")))
    total, level, capped = sources.agg(F.sum("source_size")).first()[0] or 0, 0.0, -1
    most = F.col("source_size") * float(MOST_COPIES)
    while True:
        above = most < F.col("weight") * level
        fixed, free, n = sources.agg(F.sum(F.when(above, most)), F.sum(F.when(~above, F.col("weight"))), F.count_if(above)).first()
        if n == capped or not free:
            return sources.select("source", "source_size", F.least(most, F.col("weight") * level).alias("target"))
        level, capped = (total - (fixed or 0)) / free, n


def fit_counts(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take, at most ``counts``, for a sum as near below ``budget`` as can be found.

    Every size gives an even share. What rounding leaves goes to whole documents, down to the last words, which dynamic programming
    places. Where these don't come out even, short documents are given back, up to the whole of a small source.
    """
    whole = int(sizes @ counts)
    if budget >= whole:
        return counts.copy()
    share = counts * (budget / whole)
    taken = np.minimum(share.astype(np.int64), counts)
    rest = budget - int(sizes @ taken)
    ties = np.random.default_rng(len(sizes)).permutation(len(sizes))  # else equal shares would favour short documents
    cut_most = np.lexsort((ties, -(share % 1)))
    before = None
    while rest > FREE_WORDS[0] and rest != before:
        before = rest
        for i in cut_most:
            if rest > FREE_WORDS[0] and taken[i] < counts[i] and sizes[i] <= rest:
                taken[i] += 1
                rest -= int(sizes[i])
    for words in FREE_WORDS:
        for i in np.argsort(sizes, kind="stable"):
            if sizes[i]:
                n = min(int(taken[i]), max(0, words - rest) // int(sizes[i]))
                taken[i] -= n
                rest += n * int(sizes[i])
        rest -= _place(sizes, counts, taken, rest)
        if not rest:
            break
    return taken


def _place(sizes: np.ndarray, counts: np.ndarray, taken: np.ndarray, budget: int) -> int:
    """Add documents to ``taken`` for the greatest sum up to ``budget``, and return the sum."""
    steps, reached = [], 1  # bit b of reached: b words can be placed
    for i in np.argsort(sizes, kind="stable")[::-1]:
        left, n = int(counts[i] - taken[i]), 1
        while left and 0 < sizes[i] * n <= budget and not reached >> budget & 1:
            n = min(n, left)
            more = reached | (reached << int(sizes[i]) * n) & ((1 << budget + 1) - 1)
            if more != reached:
                steps.append((i, n, reached))
            reached, left, n = more, left - n, n * 2
    at = placed = reached.bit_length() - 1
    for i, n, before in reversed(steps):
        if not before >> at & 1:
            taken[i] += n
            at -= n * int(sizes[i])
    return placed


def mix_sources(docs: DataFrame, text: str = "text", source: str = "source", doc_id: str = "doc_id", seed: int = 17,
                weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """The rows of ``docs`` with ``size``, ``source_size``, ``target`` and ``copies``, how often the mix takes the row.

    ``copies`` is 0 to 3. Texts that are NULL or empty have size 0. Rows that repeat in id and text are taken or left alike.
    Columns named like the four results are replaced; all others come back as they are, whatever their names.
    """
    own = docs.drop("size", "source_size", "target", "copies")
    sized = own.select(F.struct("*").alias("doc"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
                       F.xxhash64(F.lit(seed), doc_id, text).alias("_key"))
    light = settle(sized.select("source", "size", "_key", F.shiftrightunsigned("_key", 52).alias("slice")))
    targets = settle(source_targets(light, weights))

    lengths = light.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"))
    asked = lengths.join(targets, lengths.source.eqNullSafe(targets.source)).select(lengths.source, "size", "n", "source_size", "target")
    picks = settle(asked.groupBy("source").applyInPandas(_fit, "source string, size long, whole int, picks long"))

    # the key up to which documents of a length are picked: whole slices of keys first, then ranks in the slice at the border
    slices = light.groupBy("source", "size", "slice").agg(F.count(F.lit(1)).alias("n"))
    up_to = F.sum("n").over(Window.partitionBy("source", "size").orderBy("slice"))
    border = _on_length(slices.withColumn("up_to", up_to), picks).where("up_to >= picks and up_to - n < picks").select(
        "source", "size", "slice", (F.col("picks") - F.col("up_to") + F.col("n")).alias("rank"))
    inside = light.alias("l").join(border.alias("b"), F.expr("l.source <=> b.source and l.size = b.size and l.slice = b.slice")).select("l.*", "rank")
    order = F.row_number().over(Window.partitionBy("source", "size", "slice").orderBy("_key"))
    last = inside.withColumn("_n", order).where("_n = rank").select("source", "size", "slice", F.col("_key").alias("last"))

    plan = picks.alias("p").join(last.alias("k"), F.expr("p.source <=> k.source and p.size = k.size"), "left").join(
        targets.alias("t"), F.expr("p.source <=> t.source")).select(
        F.col("p.source").alias("_source"), F.col("p.size").alias("_size"), "whole", "slice", "last", "source_size", "target")
    picked = F.struct(F.shiftrightunsigned("_key", 52), F.col("_key")) <= F.struct("slice", "last")
    copies = F.col("whole") + F.coalesce(picked, F.lit(False)).cast("int")
    return sized.join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size"))).select(
        "doc.*", "size", "source_size", "target", copies.alias("copies"))


def _on_length(df: DataFrame, picks: DataFrame) -> DataFrame:
    return df.alias("d").join(picks.alias("p"), F.expr("d.source <=> p.source and d.size = p.size")).select("d.*", "picks")


def _fit(lengths: pd.DataFrame) -> pd.DataFrame:
    """One source's lengths. There are few: n different lengths need at least n * n / 2 words."""
    lengths = lengths.sort_values("size")
    target, size = float(lengths.target.iloc[0]), int(lengths.source_size.iloc[0])
    whole = min(MOST_COPIES, int(target // size)) if size else 0
    budget = round(target - whole * size) if whole < MOST_COPIES else 0
    return pd.DataFrame({"source": lengths.source, "size": lengths["size"], "whole": whole,
                         "picks": fit_counts(lengths["size"].to_numpy(), lengths.n.to_numpy(), budget)})
