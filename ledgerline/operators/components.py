"""Connected components of a link table, in a number of rounds that grows with the logarithm of its size.

Each round points every node at its smallest neighbour, follows the pointers to their roots by doubling, and replaces
both ends of every link by their roots. Two rounds at least halve the nodes that still have links, whatever the shape of
the graph. A node with very many neighbours costs one partial minimum per task, and joins on it are those that adaptive
execution can split.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.context import settle


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node``, ``component`` = the least node reachable through links, for every node that has a link.

    Links may repeat, point either way or join a node to itself; links with a NULL end are ignored.
    """
    links = settle(links.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(
        F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct())
    nodes = links.select(F.explode(F.array("hi", "lo")).alias("node")).distinct()
    links = links.where("hi <> lo")
    rounds = []
    while not links.isEmpty():
        roots = _follow(settle(links.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("root"))))
        rounds.append(roots)
        links = settle(_relabel(_relabel(links, "hi", roots), "lo", roots).where("hi <> lo").select(
            F.greatest("hi", "lo").alias("hi"), F.least("hi", "lo").alias("lo")).distinct())
    return reduce(lambda labels, roots: _relabel(labels, "component", roots), rounds, nodes.withColumn("component", F.col("node")))


def _follow(roots: DataFrame) -> DataFrame:
    """Replace each pointer by its target's pointer until all of them end at a root."""
    while True:
        further = roots.select(F.col("node").alias("root"), F.col("root").alias("_next"))
        stepped = settle(roots.join(further, "root", "left").select(
            "node", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")))
        roots = stepped.drop("_moved")
        if stepped.where("_moved").isEmpty():
            return roots


def _relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    to = roots.select(F.col("node").alias(column), F.col("root").alias("_to"))
    return df.join(to, column, "left").withColumn(column, F.coalesce("_to", column)).drop("_to")
