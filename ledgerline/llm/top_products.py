"""Exact search for the vectors with the highest inner product with each query.

Vectors are grouped by length. A first look at the longest vectors gives each query a score that its results reach at least.
That floor, over the query's length and the longest vector of a group, is the cosine a result must have in this group. Groups
where it exceeds 1 are left out. Where it is high, one coordinate of the query rules out most vectors; elsewhere those too
short for the floor go. Whatever remains is scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.context import settle
from ledgerline.llm.similar_vectors import usable

BANDS = 8  # length groups to each doubling of the length
PART_ROWS, QUERY_ROWS, FIRST_LOOK = 32768, 4096, 1024
BUCKETS = 256  # ranked apart before the longest vectors of all are
STEEP = 0.8  # from this cosine on, a coordinate rules out more than the length does
ROWS_AT_ONCE = 64


def whole_numbers(vector: Column, scale: float = 256) -> Column:
    """floor(scale * x) of every component x, taken as a double."""
    return F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding", scale: float = 256) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id``, ``score``: the ``k`` best other vectors of every query, all if fewer.

    Scores are inner products of whole numbers; of equal scores the smaller id comes first. Vectors without id, NULL, empty or
    with a component that is NULL or not finite take no part, and vectors of different size aren't compared. Rows that repeat an
    id count as one, with the least of their vectors. Other columns don't matter and don't come back.
    """
    numbers = vectors.where(F.col(vec_id).isNotNull() & usable(F.col(vector))).groupBy(F.col(vec_id).alias("vec_id")).agg(
        F.min(whole_numbers(F.col(vector), scale)).alias("v"), F.max(is_query).alias("asks"))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda sum_, x: sum_ + x.cast("double") * x))
    all_rows = settle(numbers.withColumn("length", length).withColumn("size", F.size("v")).withColumn(
        "band", F.when(F.col("length") > 0, F.floor(F.log2("length") * BANDS)).otherwise(-1)))
    ask = all_rows.where("asks").select("size", F.col("vec_id").alias("query_id"), F.col("v").alias("query"), F.col("length").alias("far"))
    sizes = ask.groupBy("size").agg(F.ceil(F.count(F.lit(1)) / QUERY_ROWS).alias("blocks"))
    blocks = F.pmod(F.xxhash64("query_id"), F.col("blocks"))
    ask = ask.join(sizes, "size").withColumn("block", blocks).drop("blocks")

    first = _best(ask.withColumn("floor", F.lit(None).cast("long")), longest_vectors(all_rows).withColumn("band", F.lit(0)).withColumn("part", F.lit(0)), sizes, k)
    floors = first.groupBy("query_id").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("floor"))

    bands = all_rows.groupBy("size", "band").agg(F.max("length").alias("longest"), F.ceil(F.count(F.lit(1)) / PART_ROWS).alias("parts"))
    reach = ask.join(floors, "query_id", "left").join(bands, "size").where(
        F.col("floor").isNull() | (F.col("far") * F.col("longest") * (1 + 1e-9) >= F.col("floor")))
    asked = reach.withColumn("part", F.explode(F.sequence(F.lit(0), (F.col("parts") - 1).cast("int")))).drop("longest", "parts")
    dealt = all_rows.join(bands.drop("longest"), ["size", "band"]).withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")).drop("parts")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return _best(asked, dealt, sizes, k).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def longest_vectors(rows: DataFrame) -> DataFrame:
    """The ``FIRST_LOOK`` longest vectors of each size. Only ids and lengths are ranked, first within buckets, then among their winners."""
    ranked = rows.select("size", "length", "vec_id", F.pmod(F.xxhash64("vec_id"), F.lit(BUCKETS)).alias("bucket"))
    for keys in (["size", "bucket"], ["size"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("length"), "vec_id")
        ranked = ranked.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= FIRST_LOOK).drop("_n")
    return rows.join(F.broadcast(ranked.select("size", "vec_id")), ["size", "vec_id"], "left_semi")


def _best(ask: DataFrame, rows: DataFrame, sizes: DataFrame, k: int) -> DataFrame:
    """The best ``k`` of each band's part for every query sent there."""
    rows = rows.join(sizes, "size").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    ask = ask if "band" in ask.columns else ask.withColumn("band", F.lit(0)).withColumn("part", F.lit(0))
    keys = [F.col("size").cast("int"), F.col("block").cast("long"), F.col("band").cast("long"), F.col("part").cast("int")]

    def best(asked: pa.Table, found: pa.Table) -> pa.Table:
        out = [np.empty((0, 3), np.int64)]
        if len(asked) and len(found):
            found = found.sort_by([("length", "descending"), ("vec_id", "ascending")])
            out += _search(asked, found, k)
        q, i, s = np.concatenate(out).T
        return pa.table({"query_id": q, "vec_id": i, "score": s})

    return ask.select("query_id", "query", "far", "floor", *keys).groupBy("size", "block", "band", "part").cogroup(
        rows.select("vec_id", "v", "length", *keys).groupBy("size", "block", "band", "part")).applyInArrow(best, "query_id long, vec_id long, score long")


def _numbers(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def _search(asked: pa.Table, found: pa.Table, k: int) -> list[np.ndarray]:
    queries, vectors, ids, query_ids = _numbers(asked["query"]), _numbers(found["v"]), found["vec_id"].to_numpy(), asked["query_id"].to_numpy()
    far, long_ = asked["far"].to_numpy(), found["length"].to_numpy()
    floors = asked["floor"].to_numpy(zero_copy_only=False).astype(np.float64)  # NULL: nan
    exact = far.max() * long_[0] < 2**52  # doubles then hold every partial sum exactly
    products = (queries.astype(np.float64), vectors.astype(np.float64)) if exact else (queries, vectors)
    cosine = np.nan_to_num(floors / np.maximum(far * long_[0], 1e-300), nan=-1.0)
    enough = np.where(floors > 0, floors / np.maximum(far, 1e-300) * (1 - 1e-9), 0)  # a vector's least length
    reach = np.searchsorted(-long_, -enough, "right")
    out = []

    def keep(q: int, near: np.ndarray, scores: np.ndarray) -> None:
        good = (scores >= floors[q] if floors[q] == floors[q] else np.ones(len(near), bool)) & (ids[near] != query_ids[q])
        near, scores = near[good], scores[good]
        best = np.lexsort((ids[near], -scores))[:k]
        out.append(np.stack([np.full(len(best), query_ids[q]), ids[near[best]], scores[best].astype(np.int64)], 1))

    steep = cosine >= STEEP
    for q in np.flatnonzero(steep):
        focus = np.abs(queries[q]).argmax()
        part, low = queries[q, focus] / far[q], min(cosine[q], 1.0)
        room = np.sqrt((1 - low**2) * max(0.0, 1 - part**2)) + 1e-9
        share = vectors[:reach[q], focus] / np.maximum(long_[:reach[q]], 1e-300)
        near = np.flatnonzero(share * np.sign(part) >= abs(part) * low - room)
        keep(q, near, products[1][near] @ products[0][q])
    flat = np.flatnonzero(~steep)
    for some in range(0, len(flat), ROWS_AT_ONCE):
        own = flat[some:some + ROWS_AT_ONCE]
        scores = products[0][own] @ products[1][:reach[own].max()].T
        for q, row in zip(own, scores):
            near = np.flatnonzero(row[:reach[q]] >= floors[q]) if floors[q] == floors[q] else np.arange(reach[q])
            keep(q, near, row[near])
    return out
