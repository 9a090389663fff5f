"""Lines that occur again, exactly or with one word in ten changed, removed from all documents but the earliest place.

Edits are counted in words. Lines that may have one edit meet by their deletion neighbourhood: each emits its first words with one
of them deleted, in all variants, and two lines within one edit have a variant in common. Longer lines may have more edits, whose
variants would run into hundreds a line. They are cut into phrases instead, of which more are separate than the line may have
edits, so that one of them has none: each line emits its phrases with the least hashes, as many as that takes.

A key comes with how many words of its line stand before and from it on. Edits can shift a phrase only by as many words, so lines
that have it elsewhere are told apart without their texts. The others meet in portions of bounded size. There the counts of their words rule out most pairs, the edit distance of
the whole lines settles the others, and what comes out is only which lines are near an earlier one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from operator import ne

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.context import settle
from ledgerline.llm.meetings import in_portions, whole_runs
from ledgerline.llm.rolling import Slices, Words, chunks, mixed

LEAST_WORDS = 10  # one word in so many may differ; shorter lines must be equal
WINDOW = 6  # first words of a line whose deletion variants it emits
PHRASE = 4  # words
SHARES = [0.14, 0.16, 0.18, 0.2, 0.23, 0.27, 0.33, 0.4, 0.5, 0.7, 1]  # of a line's phrases, tried in turn
STRETCH = 256  # words of a long line that are looked through at a time
BINS = 64
SECOND = np.uint64(0x5851F42D4C957F2D)
ROWS_AT_ONCE = 1 << 16
STEPS = 30
FEW = 50  # edits


def parsed(docs: DataFrame, columns: str, read: Callable[[Words, np.ndarray, np.ndarray], tuple[np.ndarray, list[np.ndarray]]]) -> DataFrame:
    """What ``read`` finds in texts: the first word of the line that each result belongs to, and the results.

    ``docs`` has ``text`` last; its other columns are returned beside the results.
    """
    schema = StructType([*docs.schema[:-1], *StructType.fromDDL(columns)])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_text, content, borders in chunks(batch.columns[-1]):
                words = Words(content, borders)
                at, results = read(words, *words.lines())
                texts = pa.array(first_text + words.text[at])
                yield pa.RecordBatch.from_arrays([*(c.take(texts) for c in batch.columns[:-1]), *(pa.array(r.view(np.int64)) for r in results)], schema.names)

    return docs.withColumn("text", F.coalesce("text", F.lit(""))).mapInArrow(parse, schema)


def lines_of(docs: DataFrame) -> DataFrame:
    """Every line with words: its ``number`` in the text and two independent hashes of its words, ``line`` and ``check``."""

    def read(words: Words, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        return first, [words.line[first], words.slices.of(first, end), Slices(mixed(words.hashes ^ SECOND)).of(first, end)]

    return parsed(docs, "number long, line long, check long", read)


def keys_of(docs: DataFrame, least_words: int) -> DataFrame:
    """``key``, ``line`` and ``around`` for every key by which near lines meet: ``around`` has the words before it and from it on."""

    def read(words: Words, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        lines, once = np.unique(words.slices.of(first, end), return_index=True)  # a common line needs its keys once
        first, end = first[once], end[once]
        of, keys, at = meeting_keys(words, first, end, least_words)
        return first[of], [keys, lines[of], at - first[of] << 32 | end[of] - at]

    return parsed(docs.select("text"), "key long, line long, around long", read)


def meeting_keys(words: Words, first: np.ndarray, end: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Line, hash and first word of every key; two lines within their edits have one in common."""
    n = end - first
    one, more = np.flatnonzero((n >= least_words) & (n <= 2 * least_words)), np.flatnonzero(n >= 2 * least_words)
    of, phrases, at = least_phrases(words, first[more], end[more], least_words)
    start, size = first[one], min(WINDOW, least_words)
    variants = [words.slices.without(start, start + i, start + size) for i in range(size)]
    return np.concatenate([more[of], np.tile(one, size)]), np.concatenate([phrases, *variants]), np.concatenate([at, np.tile(start, size)])


def least_phrases(words: Words, first: np.ndarray, end: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Line, hash and first word of each line's phrases up to a hash below which more of them are separate than the line may have edits."""
    size, total = min(PHRASE, least_words // 2), len(words.text)
    at = np.arange(max(0, total - size + 1))
    hashes = words.slices.of(at, at + size)
    line, begin = spread(first, -(-(end - first) // STRETCH), STRETCH)
    stop = np.minimum(begin + STRETCH, end[line])
    needed, limit, enough = (end - first) // least_words + 1, np.zeros(len(first), np.uint64), np.zeros(len(first), bool)
    for share in SHARES:
        live = np.flatnonzero(~enough[line])
        if not len(live):
            break
        following = np.full(total + size + 1, total + size)  # the next phrase below the limit
        following[:len(at)] = np.where(hashes <= np.uint64(min(int(share * 2**64), 2**64 - 1)), at, total + size)
        following = np.minimum.accumulate(following[::-1])[::-1]
        taken, greatest, place = np.zeros(len(first), np.int64), np.zeros(len(first), np.uint64), following[begin[live]]
        while len(live):
            fits = place + size <= stop[live]
            live, place = live[fits], place[fits]
            np.add.at(taken, line[live], 1)
            np.maximum.at(greatest, line[live], hashes[place])
            lacking = taken[line[live]] < needed[line[live]]
            live, place = live[lacking], following[place[lacking] + size]
        done = ~enough & (taken >= needed)
        limit[done], enough = greatest[done], enough | done
    of, at = spread(first, np.maximum(end - first - size + 1, 0))
    low = hashes[at] <= limit[of]
    return of[low], hashes[at[low]], at[low]


def spread(first: np.ndarray, counts: np.ndarray, step: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """For each item so many places, ``step`` apart from its first one on: the item's number and the place."""
    of = np.repeat(np.arange(len(first)), counts)
    return of, first[of] + step * (np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts))


def shared_keys(keyed: DataFrame, least_words: int) -> DataFrame:
    """``key`` and ``line``, for lines that share a key with others at about the same place. A line may come with a key more than once.

    Keys with the same lines say the same, so a key is replaced by a hash of its lines, unless it has very many.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0  # what the last key may go on with, and batches too small to look at alone
        crowded = None  # a key whose first lines have left already
        for batch in batches:
            held.append([c.to_numpy() for c in batch.columns])
            size += len(batch)
            if size > 2 * ROWS_AT_ONCE:
                rows = [np.concatenate(c) for c in zip(*held)]
                last = int(np.searchsorted(rows[0], rows[0][-1]))
                yield named(*(c[:last] for c in rows), crowded)
                held, size = [[c[last:] for c in rows]], size - last
                if size > ROWS_AT_ONCE or rows[0][-1] == crowded:
                    crowded = rows[0][-1]
                    yield pa.RecordBatch.from_arrays([*map(pa.array, held[0][:2])], ["key", "line"])
                    held, size = [], 0
        if held:
            yield named(*(np.concatenate(c) for c in zip(*held)), crowded)

    def named(keys: np.ndarray, lines: np.ndarray, around: np.ndarray, crowded: int | None) -> pa.RecordBatch:
        several = np.append(False, keys[1:] == keys[:-1])[:len(keys)]
        several[:-1] |= several[1:]
        if crowded is not None:
            several |= keys == crowded
        keys, lines, around = keys[several], lines[several], around[several]
        order = np.lexsort((lines, around, keys))
        keys, lines, around = keys[order], lines[order], around[order]
        shared = in_place(keys, lines, around >> 32, around & 0xFFFFFFFF, least_words)
        if crowded is not None:
            shared |= keys == crowded
        keys, lines = keys[shared], lines[shared]
        order = np.lexsort((lines, keys))
        keys, lines = keys[order], lines[order]
        new = np.append(True, (keys[1:] != keys[:-1]) | (lines[1:] != lines[:-1]))[:len(keys)]
        keys, lines = keys[new], lines[new]
        if len(keys):
            starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            name = np.add.reduceat(mixed(lines.view(np.uint64) ^ SECOND), starts).view(np.int64)
            name = np.where(keys[starts] == crowded, keys[starts], name) if crowded is not None else name
            keys = np.repeat(name, np.diff(np.append(starts, len(keys))))
        return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(lines)], ["key", "line"])

    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(read, "key long, line long").distinct()


def in_place(keys: np.ndarray, lines: np.ndarray, before: np.ndarray, after: np.ndarray, least_words: int) -> np.ndarray:
    """Whether another line has the same key no farther off than edits can shift it. Rows are sorted by key and ``before``.

    Where that isn't settled after so many ``STEPS`` to either side, the answer is yes: the texts will tell.
    """
    most, found = (before + after) // least_words, np.zeros(len(keys), bool)
    for way in (1, -1):
        one, step = np.flatnonzero(~found), way
        while len(one) and abs(step) <= STEPS:
            one = one[(one + step >= 0) & (one + step < len(keys))]
            other = one + step
            on = (keys[one] == keys[other]) & (np.abs(before[one] - before[other]) <= most[one])
            one, other = one[on], other[on]
            shifted = np.abs(before[one] - before[other]) + np.abs(after[one] - after[other])
            near = (lines[one] != lines[other]) & (shifted <= np.minimum(most[one], most[other]))
            found[one[near]] = True
            one, step = one[~near], step + way
        found[one] = True
    return found


def chosen_lines(text: Column, wanted: Column) -> Column:
    """The lines of a text that ``wanted`` numbers, with ``n``, how many words they have, and ``bag``, how many fall into each bin."""

    @F.arrow_udf("array<struct<line: long, check: long, number: long, keys: array<long>, words: string, n: int, bag: binary>>")
    def choose(texts: pa.Array, lists: pa.Array) -> pa.Array:
        found = [w.as_py() for w in lists]
        lines = [split[w["number"]] for text, ws in zip(texts, found) for split in [text.as_py().split("\n")] for w in ws]
        n, bags = [np.empty(0, np.int64)], []
        for _, content, borders in chunks(pa.array(lines, pa.string())):
            words = Words(content, borders)
            table = np.bincount(words.text * BINS + (words.hashes >> np.uint64(58)).astype(np.int64), minlength=(len(borders) - 1) * BINS).reshape(-1, BINS)
            n.append(table.sum(1))
            bags += [bag.tobytes() for bag in np.minimum(table, 255).astype(np.uint8)]
        flat = [w for ws in found for w in ws]
        items = pa.StructArray.from_arrays(
            [*(pa.array([w[c] for w in flat], pa.int64()) for c in ("line", "check", "number")), pa.array([w["keys"] for w in flat], pa.list_(pa.int64())),
             pa.array(lines, pa.string()), pa.array(np.concatenate(n), pa.int32()), pa.array(bags, pa.binary())],
            ["line", "check", "number", "keys", "words", "n", "bag"])
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum([len(ws) for ws in found])), pa.int32()), items)

    return choose(text, wanted)


def near_earlier(least_words: int):
    """Of lines sorted by key and place: those within their edits of one that stands before them under the same key."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_runs(batches):
            keys, n = rows["key"].to_numpy(), rows["n"].to_numpy()
            words = [w.encode().split() for w in rows["words"].to_pylist()]
            bags = np.frombuffer(b"".join(rows["bag"].to_pylist()), np.uint8).reshape(-1, BINS).astype(np.int16)
            most, found = n // least_words, np.zeros(len(keys), bool)

            def compare(one: np.ndarray, other: np.ndarray) -> None:
                edits = np.minimum(most[one], most[other])
                apart = np.abs(bags[one] - bags[other]).sum(1, dtype=np.int32) + np.abs(n[one] - n[other])
                for i in np.flatnonzero(apart <= 2 * edits):  # an edit changes two counts, or one and the length
                    found[one[i]] = within(words[one[i]], words[other[i]], edits[i])

            first = np.searchsorted(keys, keys)
            left = np.flatnonzero(first < np.arange(len(keys)))
            compare(left, first[left])  # the earliest line settles most
            step = 1
            while len(left := left[~found[left] & (first[left] < left - step)]):
                compare(left, left - step)
                step += 1
            yield from rows.select(["row", "number"]).filter(pa.array(found)).to_batches()

    return read


def within(a: list[bytes], b: list[bytes], edits: int) -> bool:
    """Whether so many edits turn one into the other. Mostly words are only replaced, which is quickly seen."""
    if len(a) == len(b) and sum(map(ne, a, b)) <= edits:
        return True
    return few_edits(a, b, edits) if edits <= FEW else distance(a, b) <= edits


def few_edits(a: list[bytes], b: list[bytes], most: int) -> bool:
    """Whether ``most`` edits are enough, from how far each number of edits gets on every diagonal of the table of distances."""
    n, last = len(a), len(b) - len(a)
    if abs(last) > most:
        return False
    a, b = [*a, None], [*b, b""]  # ends that equal nothing
    middle = most + 1
    far = [-2] * (2 * most + 3)
    far[middle] = -1
    for edits in range(most + 1):
        low, high = max(-edits, last - most + edits), min(edits, last + most - edits)  # others can't come back in time
        left, own = far[middle + low - 1], far[middle + low]
        for diagonal in range(low, high + 1):
            right = far[middle + diagonal + 1]
            at = min(max(own + 1, left, right + 1), n, n + last - diagonal)
            left, own = own, right
            if at >= 0:
                while a[at] == b[at + diagonal]:
                    at += 1
                far[middle + diagonal] = at
        if far[middle + last] == n:
            return True
    return False


def distance(a: list[bytes], b: list[bytes]) -> int:
    """Words to insert, delete or replace. A column of the table of distances is kept as the bits of its steps up and down."""
    shorter = min(len(a), len(b))
    head = next((i for i in range(shorter) if a[i] != b[i]), shorter)
    tail = next((i for i in range(shorter - head) if a[-1 - i] != b[-1 - i]), shorter - head)
    a, b = a[head:len(a) - tail], b[head:len(b) - tail]
    if not a or not b:
        return len(a) + len(b)
    places: dict[bytes, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    every, last = (1 << len(a)) - 1, len(a) - 1
    up, down, edits = every, 0, len(a)
    for word in b:
        same = places.get(word, 0)
        level = (((same & up) + up) ^ up) | same | down
        right_up, right_down = down | every & ~(level | up), up & level
        edits += (right_up >> last & 1) - (right_down >> last & 1)
        right_up, right_down = right_up << 1 | 1, right_down << 1
        up, down = every & (right_down | ~(same | down | right_up)), every & right_up & (same | down)
    return edits


def near_lines(lines: DataFrame, texts: DataFrame, least_words: int) -> DataFrame:
    """``row``, ``number``: first places of lines near one that occurs earlier. ``lines`` has each distinct line with its ``first`` place."""
    shared = settle(shared_keys(keys_of(texts, least_words), least_words))
    portions = in_portions(shared, ["key"], "line").select(F.xxhash64("key", "portion").alias("key"), "line")
    meeting = lines.select("line", "check", "first").join(portions.groupBy("line").agg(F.collect_list("key").alias("keys")).hint("shuffle_hash"), "line")
    wanted = settle(meeting.groupBy("first.row").agg(F.collect_list(F.struct("line", "check", "first.number", "keys")).alias("wanted")))
    holding = texts.join(wanted.hint("shuffle_hash"), "row").dropDuplicates(["row"])
    found = holding.select("row", "id", F.explode(chosen_lines(F.col("text"), F.col("wanted"))).alias("l"))
    dealt = found.select(F.explode("l.keys").alias("key"), F.struct("id", "row", "l.number").alias("first"), "l.line", "l.check", "l.n", "l.bag", "l.words")
    dealt = dealt.repartition("key").sortWithinPartitions("key", "first", "line", "check")
    compared = dealt.select("key", "first.row", "first.number", "n", "bag", "words")
    return settle(compared.mapInArrow(near_earlier(least_words), compared.select("row", "number").schema))


def remove_repeated_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with repeated lines taken out of the text, and ``removed``, how many went.

    A line stays in its earliest place, by document id (NULL last) and line number, and goes everywhere else. Lines of
    ``least_words`` (2 at least) or more words also go where an earlier line differs in no more than one word in ``least_words`` of
    the shorter one, even if that one goes itself. White space between words doesn't matter. Lines without words always stay, and so
    do documents, even with nothing left. A NULL text stays NULL. Rows that repeat in id and text count as one document. A column
    named ``removed`` is replaced; all others stay, whatever their names.
    """
    if least_words < 2:
        raise ValueError("least_words must be 2 or more")
    own = docs.drop("removed")
    row = F.struct(F.xxhash64(doc_id, text).alias("a"), F.xxhash64(F.lit(2), doc_id, text).alias("b"))
    keyed = own.select(F.struct(*[F.col(f"`{c}`") for c in own.columns]).alias("doc"), row.alias("row"))
    order = F.struct(F.col(f"doc.{doc_id}").isNull().alias("absent"), F.col(f"doc.{doc_id}").alias("id"))
    texts = keyed.select("row", order.alias("id"), F.col(f"doc.{text}").alias("text"))
    places = settle(lines_of(texts).select("line", "check", F.struct("id", "row", "number").alias("place")))
    lines = settle(places.groupBy("line", "check").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("places")))
    again = places.join(lines.where("places > 1").select("line", "check", "first").hint("shuffle_hash"), ["line", "check"]).where(F.col("place") != F.col("first"))
    gone = again.select("place.row", "place.number").unionByName(near_lines(lines, texts, least_words))
    numbers = settle(gone.groupBy("row").agg(F.collect_set("number").alias("numbers")))
    cut = F.when(F.col("numbers").isNull(), F.col(f"doc.{text}")).otherwise(without_lines(F.col(f"doc.{text}"), F.col("numbers")))
    return keyed.join(numbers.hint("shuffle_hash"), "row", "left").withColumn("cut", cut).select(
        *[F.col("cut").alias(c) if c == text else F.col(f"doc.`{c}`") for c in own.columns], F.coalesce(F.size("numbers"), F.lit(0)).alias("removed"))


def without_lines(text: Column, numbers: Column) -> Column:
    @F.arrow_udf("string")
    def cut(texts: pa.Array, lists: pa.Array) -> pa.Array:
        out = []
        for text, gone in zip(texts, lists):
            text, gone = text.as_py(), set(gone.as_py() or ())
            out.append("\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone) if gone else text)
        return pa.array(out, pa.string())

    return cut(text, numbers)
