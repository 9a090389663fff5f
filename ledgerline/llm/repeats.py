"""Passages that occur more than once, found by prefix-free parsing and removed.

A rolling hash triggers phrases: every window of ``length`` bytes takes the least hash among its first positions as its anchor,
which depends on the window's own bytes only. Windows with the same anchor follow one another and make up one phrase with its
surroundings. The parse of all documents is the list of these phrases; the dictionary holds each distinct one once.

A phrase that occurs twice is repeated as a whole, and so is each of its windows. Other windows can only be repeated between
phrases that share the core which all their windows have in common. These stand together in the suffix order of the corpus. What
lies before the core is sorted into one suffix array (the dictionary's side), what follows it into another (the parse's side), and
the common prefixes of neighbours in both tell which windows agree. Nothing deeper than a window is ever sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.context import settle
from ledgerline.llm.meetings import by_portion, in_portions, whole_runs
from ledgerline.llm.rolling import BYTES, CHUNK, Slices, chunks

LENGTH = 400
GRAM = 16  # bytes under the rolling hash
SHARES = 1000  # a key with more than this part of all rows is spread over several tasks
PHRASE = "row long, low long, high long, anchor long, core long, phrase long"


def reach(length: int) -> int:
    """Among how many first positions a window looks for its anchor."""
    return length // 2


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` values in a row, from running minima of blocks, forwards and backwards."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def phrases(content: np.ndarray, borders: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Text number, first and last window, anchor, hash of the core and of the whole, for every phrase of some texts."""
    if len(content) < length:
        return (np.empty(0, np.int64),) * 6
    width, bits = reach(length), np.uint64(len(content).bit_length())
    slices = Slices(BYTES[content])
    n = len(content) - GRAM + 1
    grams = slices.of(slice(0, n), slice(GRAM, GRAM + n)) >> bits << bits | np.arange(n, dtype=np.uint64)  # leftmost of equals
    anchors = (sliding_min(grams, width)[:len(content) - length + 1] & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
    text = np.repeat(np.arange(len(borders) - 1), np.diff(borders))[:len(anchors)]
    inside = np.arange(len(anchors)) + length <= borders[text + 1]
    new = np.ones(len(anchors) + 1, bool)
    new[1:-1] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
    low = np.flatnonzero(new[:-1] & inside)
    last = np.flatnonzero(inside & (new[1:] | ~np.append(inside[1:], False)))
    anchor = anchors[low]
    core = slices.of(anchor, anchor + length + 1 - width)
    whole = slices.of(low, last + length) ^ (anchor - low).astype(np.uint64) * np.uint64(0x9FB21C651E98DF25)
    return text[low], low, last, anchor, core.view(np.int64), whole.view(np.int64)


def parse(docs: DataFrame, length: int) -> DataFrame:
    """The phrases of all texts. Positions count from the start of the text. ``docs`` has ``row`` and ``text``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0).to_numpy()
            for first, content, borders in chunks(batch.column(1)):
                for start in range(0, max(1, len(content)), CHUNK * 2):  # a very long text goes in pieces that share their windows' ends
                    piece = content[start:start + CHUNK * 2 + length - 1]
                    ends = borders if len(borders) > 2 else np.array([0, len(piece)])
                    text, low, high, anchor, core, whole = phrases(piece, ends, length)
                    shift = start - ends[text]
                    yield pa.RecordBatch.from_arrays(
                        [*map(pa.array, (rows[first + text], low + shift, high + shift, anchor + shift, core, whole))],
                        ["row", "low", "high", "anchor", "core", "phrase"])

    return docs.select("row", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(read, PHRASE)


def surroundings(text: Column, wanted: Column, length: int) -> Column:
    """For each wanted phrase of a text: what lies before the core, nearest byte first, and what follows it."""
    width = reach(length)

    @F.arrow_udf("array<struct<core: long, phrase: long, before: binary, after: binary>>")
    def cut(texts: pa.Array, lists: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts.cast(pa.binary()), lists):
            text = text.as_py()
            out.append([{"core": w["core"], "phrase": w["phrase"], "before": text[w["low"]:w["anchor"]][::-1],
                         "after": text[w["anchor"] + length + 1 - width:w["high"] + length]} for w in found.as_py()])
        return pa.array(out, pa.list_(pa.struct([("core", pa.int64()), ("phrase", pa.int64()), ("before", pa.binary()), ("after", pa.binary())])))

    return cut(text, wanted)


class SuffixArray:
    """Strings of bytes in order, within their groups; ``classes(depth)`` numbers those that agree in their first bytes."""

    def __init__(self, groups: np.ndarray, strings: list[bytes], width: int):
        padded = np.frombuffer(b"".join(s.ljust(width, b"\0") for s in strings), np.uint8).reshape(-1, width)
        keyed = np.hstack([groups.astype(">i8").view(np.uint8).reshape(-1, 8), padded])
        self.order = np.argsort(np.ascontiguousarray(keyed).view(f"S{width + 8}").ravel(), kind="stable")
        ranked = keyed[self.order]
        differ = np.hstack([ranked[1:] != ranked[:-1], np.ones((len(ranked) - 1, 1), bool)]).argmax(1)
        self.common = np.concatenate([[-1], np.where(differ < 8, -1, differ - 8)])

    def classes(self, depth: int) -> np.ndarray:
        out = np.empty(len(self.order), np.int64)
        out[self.order] = np.cumsum(self.common < depth)
        return out


def repeated_windows(keys: np.ndarray, before: list[bytes], after: list[bytes], width: int) -> np.ndarray:
    """For each phrase (row) and each distance from window to anchor (column): whether another phrase has the same window."""
    left, right = SuffixArray(keys, before, width), SuffixArray(keys, after, width)
    most, least = np.array([*map(len, before)]), width - 1 - np.array([*map(len, after)])
    found = np.zeros((len(keys), width), bool)
    for distance in range(width):
        own = np.flatnonzero((least <= distance) & (distance <= most))
        if len(own) > 1:
            same = left.classes(distance)[own] << 32 | right.classes(width - 1 - distance)[own]
            _, group, n = np.unique(same, return_inverse=True, return_counts=True)
            found[own, distance] = n[group] > 1
    return found


def compare(width: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_runs(batches):
            if len(rows) > 1:
                found = repeated_windows(rows["key"].to_numpy(), rows["before"].to_pylist(), rows["after"].to_pylist(), width)
                edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
                (row, start), (_, stop) = np.nonzero(edges == 1), np.nonzero(edges == -1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows["core"].to_numpy()[row]), pa.array(rows["phrase"].to_numpy()[row]), pa.array(start), pa.array(stop - 1)],
                    ["core", "phrase", "nearest", "farthest"])

    return read


def join_spread(rows: DataFrame, known: DataFrame, keys: list[str], by: list[str]) -> DataFrame:
    """``rows`` joined with ``known``, which has a row for each key with ``n``, how many ``rows`` bear it.

    The rows of a frequent key are dealt by the columns ``by`` to as many parts as it has thousandths of all rows. There can't be more
    than a thousand such keys, however large the input, so their list is broadcast.
    """
    total = known.agg(F.sum("n")).first()[0] or 1
    parted = known.withColumn("_parts", F.greatest(F.lit(1), F.ceil(F.col("n") * SHARES / total)).cast("int"))
    frequent = F.broadcast(parted.where("_parts > 1").select(*keys, "_parts"))
    dealt = rows.join(frequent, keys, "left").withColumn("_part", F.pmod(F.hash(*by), F.coalesce("_parts", F.lit(1)))).drop("_parts")
    return dealt.join(parted.withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))).drop("_parts", "n"), [*keys, "_part"]).drop("_part")


def remove_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", length: int = LENGTH) -> DataFrame:
    """``docs`` with ``removed``, the byte ranges (start, end) cut out of the text in UTF-8, and ``kept``, the bytes left.

    A byte goes if it lies in a string of ``length`` bytes that also starts anywhere else, in the same text or another; all copies
    go, and overlaps count. NULL is an empty text. Rows that repeat in id and text are copies of each other. Columns named like
    the two results are replaced; all others come back as they are, whatever their names.
    """
    keyed = docs.drop("removed", "kept").select(F.struct("*").alias("doc"), F.xxhash64(doc_id, text).alias("row"))
    texts = keyed.select("row", F.col("doc").getField(text).alias("text"))
    parsed = parse(texts, length)
    cores = parsed.groupBy("core").agg(F.count(F.lit(1)).alias("n"), F.min("phrase").alias("least"), F.max("phrase").alias("most"))
    met = settle(cores.where("n > 1").select("core", "n", (F.col("least") < F.col("most")).alias("varied")))
    shared = settle(join_spread(parsed, met, ["core"], ["row", "low"]))

    dictionary = settle(shared.where("varied").groupBy("core", "phrase").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("row", "low", "high", "anchor")).alias("first")))
    wanted = dictionary.select("first.row", F.struct("core", "phrase", "first.low", "first.high", "first.anchor").alias("w")).groupBy("row").agg(
        F.collect_list("w").alias("wanted"))
    around = texts.join(wanted, "row").select(F.explode(surroundings(F.col("text"), F.col("wanted"), length)).alias("p")).select("p.*").distinct()
    portions = in_portions(around, ["core"], "phrase")
    partly = by_portion(portions, ["core"], *map(F.col, ("core", "phrase", "before", "after"))).mapInArrow(
        compare(reach(length)), "core long, phrase long, nearest long, farthest long")

    several = dictionary.where("n > 1").select("core", "phrase", "n")
    whole = shared.where("not varied").select("row", "low", "high").unionByName(
        join_spread(shared.where("varied"), several, ["core", "phrase"], ["row", "low"]).select("row", "low", "high"))
    parts = dictionary.where("n = 1").join(partly, ["core", "phrase"]).select(
        "first.row", (F.col("first.anchor") - F.col("farthest")).alias("low"), (F.col("first.anchor") - F.col("nearest")).alias("high"))
    windows = whole.unionByName(parts).groupBy("row").agg(F.collect_list(F.struct("low", "high")).alias("windows"))
    done = keyed.join(windows, "row", "left").withColumn("out", without(F.col("doc").getField(text), F.col("windows"), length))
    return done.select("doc.*", "out.removed", "out.kept")


def without(text: Column, windows: Column, length: int) -> Column:
    @F.arrow_udf("struct<removed: array<struct<start: long, end: long>>, kept: binary>")
    def cut(texts: pa.Array, lists: pa.Array) -> pa.Array:
        removed, kept = [], []
        for text, found in zip(texts.cast(pa.binary()), lists):
            text, spans = text.as_py() or b"", []
            for w in sorted(found.as_py() or (), key=lambda w: w["low"]):
                if spans and w["low"] <= spans[-1]["end"]:
                    spans[-1]["end"] = max(spans[-1]["end"], w["high"] + length)
                else:
                    spans.append({"start": w["low"], "end": w["high"] + length})
            starts, ends = [0, *(s["end"] for s in spans)], [*(s["start"] for s in spans), len(text)]
            removed.append(spans)
            kept.append(b"".join(text[a:b] for a, b in zip(starts, ends)))
        return pa.StructArray.from_arrays(
            [pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())], ["removed", "kept"])

    return cut(text, windows)
