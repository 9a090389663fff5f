"""Bring rows of one group together in bounded portions, and link those that resemble each other.

A group of any size is cut into parts; each pair of parts, and each part with itself, meets in one portion. So all rows of
a group are compared, no portion holds more than two parts, and a very large group spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_ROWS = 4096
PAIRS_AT_ONCE = 1_000_000


def in_portions(rows: DataFrame, group: list[str], by: str, part_rows: int = PART_ROWS, lonely: bool = False) -> DataFrame:
    """Rows with ``portion`` (a struct of two part numbers) and ``part``, once for every portion that the row belongs to.

    ``by`` spreads the rows of a group over its parts. Groups of one row are dropped unless ``lonely``.
    """
    sizes = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    sizes = sizes.where("_n > 1") if not lonely else sizes
    parts = F.ceil(F.col("_n") / part_rows).cast("int")
    dealt = rows.join(sizes, group).withColumn("part", F.pmod(F.xxhash64(by), parts).cast("int"))
    other = F.explode(F.sequence(F.lit(0), parts - 1))
    return dealt.withColumn("_other", other).withColumn(
        "portion", F.struct(F.least("part", "_other").alias("i"), F.greatest("part", "_other").alias("j"))).drop("_n", "_other")


def link_within_groups(rows: DataFrame, group: list[str], value: str, close: Callable[[np.ndarray, np.ndarray], np.ndarray],
                       part_rows: int = PART_ROWS) -> DataFrame:
    """``a``, ``b``: links that connect all rows of a group which ``close`` links, directly or through others.

    ``value`` is a long. A portion with many linked pairs gives one link per value at most, not one per pair.
    """
    portions = in_portions(rows.select(*group, value), group, value, part_rows)
    return by_portion(portions, group, F.col(value).alias("value")).mapInArrow(_linker(close), "a long, b long")


def by_portion(portions: DataFrame, group: list[str], *columns: Column) -> DataFrame:
    """``key``, a hash of group and portion, and ``columns``; rows of a portion lie in one partition, sorted by key."""
    n = int(portions.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return portions.select(F.xxhash64(*group, "portion").alias("key"), *columns).repartition(n, "key").sortWithinPartitions("key")


def _linker(close):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_runs(batches):
            keys, values = rows["key"].to_numpy(), rows["value"].to_numpy()
            left, right, waiting = [], [], 0
            for step in range(1, len(keys)):
                together = np.flatnonzero(keys[step:] == keys[:-step])
                if not len(together):
                    break
                near = together[close(values[together], values[together + step])]
                left.append(near)
                right.append(near + step)
                waiting += len(near)
                if waiting > PAIRS_AT_ONCE:
                    a, b = forest(len(keys), np.concatenate(left), np.concatenate(right))
                    left, right, waiting = [a], [b], 0
            if left:
                a, b = forest(len(keys), np.concatenate(left), np.concatenate(right))
                yield pa.RecordBatch.from_arrays([pa.array(values[a]), pa.array(values[b])], ["a", "b"])

    return links


def whole_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by ``key`` in tables that never cut a run of equal keys."""
    waiting: list[pa.Table] = []
    for batch in batches:
        rows = pa.concat_tables([*waiting, pa.Table.from_batches([batch])])
        keys = rows["key"].to_numpy()
        last = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if last:
            yield rows.slice(0, last)
        waiting = [rows.slice(last)]
    yield from waiting


def forest(n: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most n - 1 links (node, root) that connect what the links a-b connect."""
    root = np.arange(n)
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low < high
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while not np.array_equal(further := root[root], root):
            root = further
    nodes = np.flatnonzero(root != np.arange(n))
    return nodes, root[nodes]
