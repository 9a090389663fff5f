"""Vectors whose cosine reaches a threshold, found block by block.

Unit vectors at cosine c lie at squared distance 2 - 2c. After a rotation that spreads each vector evenly over its
coordinates, the coordinates are split into blocks, and the squared distance is shared out among them in proportion to their
size. By the pigeonhole principle a similar pair stays within the share of one block at least. So each block is joined on
ranges: cells as wide as the block's reach, on its first coordinate, each compared with itself and the cell below. Within a cell,
the ranges of the other coordinates follow one after another, until few pairs are left to compare. What is close in some block is
checked with the whole vectors in double precision, and counted in the first such block only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.context import settle
from ledgerline.llm.meetings import forest, in_portions
from ledgerline.operators.components import connected_components

BLOCK = 8  # coordinates in a block
PART_ROWS = 32768
ROWS_AT_ONCE = 128
FEW_PAIRS = 1 << 18  # cheaper to compare than to divide further
SLACK = 1e-5  # far above rounding errors, far below any share


class Blocks:
    """Rotation, block borders and shares for vectors of ``size`` components."""

    def __init__(self, size: int, min_cosine: float):
        self.rotation = np.linalg.qr(np.random.default_rng(7).standard_normal((size, size)))[0]
        self.borders = np.append(np.arange(0, size, BLOCK), size)
        self.shares = (2 - 2 * min_cosine) * np.diff(self.borders) / size + SLACK

    def rotated(self, vectors: np.ndarray) -> np.ndarray:
        return unit(vectors) @ self.rotation

    def distances(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Squared distances of paired rows, a column for each block."""
        return np.add.reduceat((a - b) ** 2, self.borders[:-1], axis=1)


def unit(vectors: np.ndarray) -> np.ndarray:
    """Each row at length one; scaled by its largest component first, so that no square overflows or vanishes."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as rows of doubles."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))


def cells_of(vector: Column, min_cosine: float) -> Column:
    """The cell of the vector in each block."""

    @F.arrow_udf("array<int>")
    def cells(vectors: pa.Array) -> pa.Array:
        out: list = [None] * len(vectors)
        sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
        for size in np.unique(sizes):
            blocks, rows = Blocks(int(size), min_cosine), np.flatnonzero(sizes == size)
            first = blocks.rotated(matrix(vectors.take(pa.array(rows))))[:, blocks.borders[:-1]]
            for row, own in zip(rows, np.floor(first / np.sqrt(blocks.shares)).astype(np.int32)):
                out[row] = own
        return pa.array(out, pa.list_(pa.int32()))

    return cells(vector)


def tiles(points: np.ndarray, reach: float, one: np.ndarray, other: np.ndarray | None = None, axis: int = 1) -> Iterator[tuple[np.ndarray, np.ndarray | None]]:
    """Pairs of sets of rows, from ``one`` and ``other``, that hold each pair of rows within ``reach`` on all coordinates from ``axis`` on.

    No pair of rows comes twice. Without ``other``, rows of ``one`` are paired among themselves, and so are those of a set that comes
    with None.
    """
    if axis >= points.shape[1] or len(one) * len(one if other is None else other) <= FEW_PAIRS:
        yield one, other
        return
    one = one[np.argsort(points[one, axis])]
    second = one if other is None else other[np.argsort(points[other, axis])]
    at, there = points[one, axis].astype(np.float64), points[second, axis].astype(np.float64)
    start = 0
    while start < len(one):
        stop = int(np.searchsorted(at, at[start] + reach, "right"))
        low, high = np.searchsorted(there, at[start] - reach), np.searchsorted(there, at[stop - 1] + reach, "right")
        if other is None:
            yield from tiles(points, reach, one[start:stop], None, axis + 1)
            low = stop
        if low < high:
            yield from tiles(points, reach, one[start:stop], second[low:high], axis + 1)
        start = stop


def similar_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", min_cosine: float = 0.95) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors``.

    ``n_links`` counts the other rows at ``min_cosine`` or more, ``component_id`` is the smallest id reachable through such
    links and ``kept`` marks the row that bears it. Vectors that are NULL, empty, zero or hold a component that is NULL or not
    finite have no links, and neither have vectors of different length with each other. Rows with a NULL id take part in the
    counts; their ``kept`` is false. Other columns don't matter and don't come back.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("v"))
    fit = usable(F.col("v")) & F.exists("v", lambda x: x != 0)
    distinct = settle(rows.where(fit).groupBy("v").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies")).withColumn(
        "node", F.xxhash64("v")))
    found = settle(_links(distinct, min_cosine))
    groups = connected_components(found.where("b is not null"))
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    classes = distinct.select("v", "node", "first", "copies").join(links, "node", "left").join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    least = classes.groupBy("component").agg(F.min("first").alias("least"))
    known = classes.join(least, "component").select("v", "least", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    component = F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("least"))
    return rows.withColumn("v", F.when(fit, F.col("v"))).join(known, "v", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))


def _links(distinct: DataFrame, min_cosine: float) -> DataFrame:
    """Per portion: (a, NULL, number of rows similar to a), and links (a, b, 0) that connect all that is similar."""
    cells = distinct.select("node", "v", "copies", F.size("v").alias("size"), F.posexplode(cells_of(F.col("v"), min_cosine)).alias("block", "cell"))
    sides = F.explode(F.array(F.struct(F.lit(0).alias("step"), F.lit(False).alias("below")), F.struct(F.lit(1).alias("step"), F.lit(True).alias("below"))))
    placed = cells.withColumn("side", sides).withColumn("cell", F.col("cell") + F.col("side.step")).withColumn("below", F.col("side.below")).drop("side")
    group = ["size", "block", "cell"]
    return in_portions(placed, group, "node", PART_ROWS).groupBy(*group, "portion").applyInArrow(_compare(min_cosine), "a long, b long, links long")


def _compare(min_cosine: float) -> Callable[[pa.Table], pa.Table]:
    def compare(rows: pa.Table) -> pa.Table:
        block, portion = rows["block"][0].as_py(), rows["portion"][0].as_py()
        vectors, below, part = matrix(rows["v"]), rows["below"].to_numpy(), rows["part"].to_numpy()
        blocks = Blocks(vectors.shape[1], min_cosine)
        turned, lengths = blocks.rotated(vectors), unit(vectors)
        own = turned[:, blocks.borders[block]:blocks.borders[block + 1]].astype(np.float32)
        square, one = (own**2).sum(1, keepdims=True), np.ones((len(own), 1), np.float32)
        here, there = np.hstack([own, square, one]), np.hstack([-2 * own, one, square])  # their products: squared distances
        most, home = blocks.shares[block] + SLACK, np.flatnonzero(~below)
        left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]

        def near_pairs() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            reach = float(np.sqrt(most))
            for some, others in chain(tiles(own, reach, home), tiles(own, reach, home, np.flatnonzero(below))):
                facing = there[some if others is None else others].T
                for start in range(0, len(some), ROWS_AT_ONCE):
                    i, j = np.divmod(np.flatnonzero(here[some[start:start + ROWS_AT_ONCE]] @ facing <= most), facing.shape[1])
                    if others is None:
                        i, j = i[i + start < j], j[i + start < j]
                    yield some[i + start], (some if others is None else others)[j]

        for i, j in near_pairs():
            met = (part[i] != part[j]) | (portion["i"] == portion["j"])
            i, j = i[met], j[met]
            for some in range(0, len(i), 1 << 16):
                a, b = i[some:some + (1 << 16)], j[some:some + (1 << 16)]
                near = np.einsum("ij,ij->i", lengths[a], lengths[b]) >= min_cosine
                a, b = a[near], b[near]
                first = (blocks.distances(turned[a], turned[b]) <= blocks.shares).argmax(1) == block
                left.append(a[first])
                right.append(b[first])
        a, b = np.concatenate(left), np.concatenate(right)
        nodes, copies = rows["node"].to_numpy(), rows["copies"].to_numpy()
        total = np.bincount(a, copies[b], len(nodes)) + np.bincount(b, copies[a], len(nodes))
        linked = np.flatnonzero(total)
        tips, roots = forest(len(nodes), a, b)
        return pa.table({
            "a": np.concatenate([nodes[linked], nodes[tips]]),
            "b": pa.array(np.concatenate([np.zeros(len(linked), np.int64), nodes[roots]]), mask=np.arange(len(linked) + len(tips)) < len(linked)),
            "links": np.concatenate([total[linked], np.zeros(len(tips))]).astype(np.int64)})

    return compare
