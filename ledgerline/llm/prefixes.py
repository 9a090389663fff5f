"""The tree of all beginnings that conversations share, with totals for every subtree.

A node stands for one sequence of first turns; all conversations that start with it are its members. Nodes come from one sort per
conversation and one aggregation. Totals over subtrees come from parallel tree contraction, whose number of rounds grows with the
logarithm of the tree's size, however deep the tree is or however many children a node has. Each round first compresses chains:
of the nodes with a single child, those that a coin of their own picks and whose parent's coin says no give their sums to the
parent and leave. Then it rakes: all leaves give their sums to their parents and leave. The rounds are then gone through
backwards. A raked node had its subtree's total when it left, and a compressed one lacks only its child's.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.context import settle
from ledgerline.llm.mixing import word_count

NODE = ["depth", "a", "b"]
SUMS = ["leaves", "saved"]


def beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """For every conversation and number of first turns: the node, its parent, the last turn's words, and whether no turn follows.

    A node is its depth and two independent hashes over its turns and their places.
    """
    said = turns.where("conv_id is not null").select(
        "conv_id", F.lit(True).alias("said"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    begun = conversations.where("conv_id is not null").select("conv_id").distinct().withColumn("said", F.lit(False))
    own = Window.partitionBy("conv_id").orderBy("said", F.col("turn").asc_nulls_first(), "role", "text")
    placed = said.unionByName(begun, allowMissingColumns=True).select(
        "conv_id", "said", (F.row_number().over(own) - 1).alias("depth"), F.lead("conv_id").over(own).isNull().alias("last"), "role", "text")
    hashes = [F.when(F.col("said"), F.xxhash64(F.lit(seed), "depth", "role", "text")).otherwise(0) for seed in (1, 2)]
    light = placed.select("conv_id", "depth", "last", word_count(F.col("text")).alias("words"), hashes[0].alias("a"), hashes[1].alias("b"))
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    keyed = light.withColumn("to_a", F.bit_xor("a").over(so_far)).withColumn("to_b", F.bit_xor("b").over(so_far))
    node = F.struct("depth", F.col("to_a").alias("a"), F.col("to_b").alias("b"))
    parent = F.struct((F.col("depth") - 1).alias("depth"), F.col("to_a").bitwiseXOR(F.col("a")).alias("a"), F.col("to_b").bitwiseXOR(F.col("b")).alias("b"))
    return keyed.select("conv_id", "last", "words", node.alias("node"), F.when(F.col("depth") > 0, parent).alias("parent"))


def shared_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and for each conversation (``conv_id``) the ``node`` at which it ends.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are ordered by ``turn`` (NULL first), equal ones by role and
    text. NULL roles and texts are empty. ``conversations`` may name further ids, which have no turns; they end at the root. Rows
    without an id belong to no conversation. Without conversations there are no nodes, not even a root.

    Each node has ``node`` (its key), ``conv_id`` (its smallest member), ``depth``, ``parent_conv_id`` (NULL for the root),
    ``n_convs`` (members), ``n_children``, ``n_leaves`` (nodes without children in its subtree, itself included) and
    ``saved_tokens``: how many words needn't be processed again if each node's last turn is processed once, over its subtree.
    """
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionByName(conversations.select("conv_id"))
    rows = settle(beginnings(turns, ids))
    nodes = settle(rows.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("words").alias("words"), only("parent").alias("parent")).withColumn(
        "parent", F.when(F.col("node.depth") > 0, F.col("parent"))))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    known = settle(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long")))
    tree = known.select("node", "parent", (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    # Children of the root need no join, which would bring them all to one task
    root = nodes.where("parent is null").agg(F.min("conv_id")).scalar()
    upper = nodes.where("parent is not null").select(F.col("node").alias("parent"), F.col("conv_id").alias("_above"))
    above = F.when(F.col("node.depth") == 1, root).otherwise(F.col("_above"))
    result = known.join(subtree_sums(tree), "node").join(upper, "parent", "left").select(
        "node", "conv_id", F.col("node.depth").cast("long").alias("depth"), above.alias("parent_conv_id"), "n_convs", "n_children",
        F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"))
    return result, rows.where("last").select("conv_id", "node")


def only(node: str) -> Column:
    """The one node in a group. Taken field by field, which Spark aggregates without sorting."""
    return F.struct(*[F.min(f"{node}.{field}").alias(field) for field in NODE])


def coin(node: str, throw: int) -> Column:
    return F.coalesce(F.xxhash64(F.lit(throw), node) % 2 == 0, F.lit(False))


def subtree_sums(tree: DataFrame) -> DataFrame:
    """``node`` and the sums of ``leaves`` and ``saved`` over its subtree, for a tree of ``node`` and ``parent`` (NULL for a root).

    Nodes are structs of ``depth``, ``a`` and ``b``; any values that tell them apart will do.
    """
    live, removed = tree, []
    while True:
        children = live.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n"), only("node").alias("child"))
        throw = len(removed)
        single = (F.col("n") == 1) & F.col("parent").isNotNull() & coin("node", throw) & ~coin("parent", throw)
        state = settle(live.join(children, "node", "left").withColumn("compressed", F.coalesce(single, F.lit(False))))
        gone = state.where("compressed or n is null")
        removed.append(gone)
        if state.where("n is not null").isEmpty():
            break
        # Only children of compressed nodes move up to their parent's parent
        links = state.where("compressed").select(F.col("child").alias("node"), F.col("parent").alias("_up"))
        moved = state.join(links, "node", "left").withColumn("parent", F.coalesce("_up", "parent"))
        gains = moved.where("compressed or n is null").groupBy(F.col("parent").alias("node")).agg(*[F.sum(s).alias(f"_{s}") for s in SUMS])
        live = moved.where("not compressed and n is not null").join(gains, "node", "left").select(
            "node", "parent", *[(F.col(s) + F.coalesce(f"_{s}", F.lit(0))).alias(s) for s in SUMS])

    totals: list[DataFrame] = []
    for gone in reversed(removed):
        totals.append(gone.where("n is null").select("node", *SUMS))
        below = reduce(DataFrame.unionByName, totals).select(F.col("node").alias("child"), *[F.col(s).alias(f"_{s}") for s in SUMS])
        totals.append(settle(gone.where("compressed").join(below, "child").select("node", *[(F.col(s) + F.col(f"_{s}")).alias(s) for s in SUMS])))
    return reduce(DataFrame.unionByName, totals)


def ends_digests(ends: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``: the SHA-256 of the ids that end there, ascending and joined by commas.

    Very many conversations may end at one node. Their ids are joined in parallel, up to 4096 neighbouring ones at a time, so
    that one task only has to run these pieces through the hash.
    """
    pieces = ends.groupBy("node", F.shiftright("conv_id", 12).alias("piece")).agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    joined = pieces.select("node.*", "piece", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, hashlib.sha256()
        for batch in batches:
            done = []
            for *key, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if key == node:
                    sha.update(b",")
                elif node:
                    done.append((*node, sha.hexdigest()))
                    sha = hashlib.sha256()
                node = key
                sha.update(ids.encode())
            yield rows(done)
        if node:
            yield rows([(*node, sha.hexdigest())])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        types = [pa.int32(), pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in done], t) for i, t in enumerate(types)], ["depth", "a", "b", "ends_sha256"])

    dealt = joined.repartition("depth", "a", "b").sortWithinPartitions("depth", "a", "b", "piece").select("depth", "a", "b", "ids")
    return dealt.mapInArrow(digest, "depth int, a long, b long, ends_sha256 string").select(F.struct("depth", "a", "b").alias("node"), "ends_sha256")
