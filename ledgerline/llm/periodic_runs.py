"""Stretches of a text in which the same words come round again and again, found exactly and reduced to their first round.

A run is a stretch of consecutive words with smallest period q (words q apart are equal) that holds four rounds and six words at
least and can't be extended. Every word of a run occurs at least four times in it. So a word that is rarer within its segment of
the text splits the segment there, which makes further words rare, until nothing splits any more. In ordinary prose little or
nothing survives.

Surviving segments are scanned for lags at which blocks of words return: blocks of 1, 2, 4, ... words, where a block's number comes
from the numbers of its two halves. In a run, a block at least as long as the period next returns exactly one period later. So a
run of period q shows as a row of blocks that all return after q words, in the scan of the shortest blocks that aren't shorter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS, LEAST_WORDS = 4, 6
WORDS_AT_ONCE = 1 << 18
RUNS = "array<struct<start: long, length: long, period: long>>"


def frequent_segments(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The places whose word occurs ``ROUNDS`` times in its segment, after all splits. ``text`` numbers each word's text."""
    order = np.lexsort((words, text))  # equal words of a text side by side, in the order of their places
    of = text[order] * (int(words.max(initial=0)) + 1) + words[order]
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    first, last = np.searchsorted(text, text), np.searchsorted(text, text, "right")  # the segment of each word
    at, settled = np.arange(len(words)), [np.empty(0, np.int64)]
    while len(at):
        enough = np.zeros(len(at), bool)
        for before in range(ROUNDS):  # so many of the ROUNDS occurrences stand before this one
            low, high = rank[at] - before, rank[at] - before + ROUNDS - 1
            inside = (low >= 0) & (high < len(order))
            low, high = np.where(inside, low, 0), np.where(inside, high, 0)
            enough |= inside & (of[low] == of[high]) & (order[low] >= first) & (order[high] < last)
        new = np.append(True, (at[1:] != at[:-1] + 1) | (first[1:] != first[:-1]))[:len(at)]
        segment = np.cumsum(new) - 1
        whole = np.bincount(segment, ~enough)[segment] == 0
        settled.append(at[whole])
        at = at[enough & ~whole]
        start = np.append(True, (at[1:] != at[:-1] + 1) | (text[at[1:]] != text[at[:-1]]))[:len(at)]
        starts = np.flatnonzero(start)
        sizes = np.diff(np.append(starts, len(at)))
        first, last = np.repeat(at[starts], sizes), np.repeat(at[starts] + sizes, sizes)
        long_ = np.repeat(sizes >= LEAST_WORDS, sizes)
        at, first, last = at[long_], first[long_], last[long_]
    return np.sort(np.concatenate(settled))


def scan_lags(words: np.ndarray, text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Start, length and period of every run that lies within the places ``at``."""
    total, size = len(words), 1
    block = np.full(total, -1, np.int64)  # number of the block that starts here, -1 where it can't lie in a run
    key = text[at] * (int(words.max(initial=0)) + 1) + words[at]
    found = [np.empty((3, 0), np.int64)]
    while len(at):
        order = np.argsort(key, kind="stable")
        same = np.append(key[order][1:] == key[order][:-1], False)
        lag = np.zeros(len(at), np.int64)  # to the next equal block
        lag[order[:-1]] = np.where(same[:-1], at[order[1:]] - at[order[:-1]], 0)
        edge = np.append(True, (at[1:] != at[:-1] + 1) | (lag[1:] != lag[:-1]))
        starts = np.flatnonzero(edge)
        period, start = lag[starts], at[starts]
        length = np.diff(np.append(starts, len(at))) - 1 + size + period
        runs = (period > size // 2) & (period <= size) & (length >= np.maximum(LEAST_WORDS, ROUNDS * period))
        found.append(np.stack([start, length, period])[:, runs])

        returning = np.zeros(len(at), bool)
        returning[order] = same | np.append(False, same[:-1])
        number = np.empty(len(at), np.int64)
        number[order] = np.cumsum(np.append(0, ~same[:-1]))
        block[at] = np.where(returning, number, -1)
        kept = at[returning]
        starts = np.flatnonzero(np.append(True, kept[1:] != kept[:-1] + 1)[:len(kept)])
        sizes = np.diff(np.append(starts, len(kept)))
        kept = kept[np.repeat(sizes > (ROUNDS - 1) * size, sizes)]  # longer periods need longer rows of returning blocks
        ahead = kept + size
        ahead = np.where(ahead < total, ahead, 0)
        both = (kept + size < total) & (block[ahead] >= 0)
        following = kept[both]
        key = block[following] * total + block[following + size]
        block[at] = -1
        at, size = following, size * 2
    return np.concatenate(found, axis=1)


def runs_of(texts: list[list[bytes]]) -> list[np.ndarray]:
    """For each text, given as its words, the runs by start and period; a row has start, length and period."""
    numbers: dict[bytes, int] = {}
    words = np.fromiter((numbers.setdefault(w, len(numbers)) for t in texts for w in t), np.int64)
    text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    begins = np.append(0, np.cumsum([len(t) for t in texts]))
    start, length, period = scan_lags(words, text, frequent_segments(words, text))
    order = np.lexsort((period, start))
    start, length, period = start[order], length[order], period[order]
    of = text[start]
    runs = np.stack([start - begins[of], length, period], axis=1)
    return np.split(runs, np.searchsorted(of, np.arange(1, len(texts))))


def first_rounds(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words that no run contains after its first period."""
    if not len(runs):
        return words
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(depth)[:-1] == 0)]


def find_runs(text: Column) -> Column:
    """A struct of ``runs`` (start, length and period in words, by start and period) and ``collapsed``.

    ``collapsed`` has the words that are left when each run keeps its first round only, joined by single spaces. Words are what
    ASCII white space separates. A NULL or empty text has no runs and an empty ``collapsed``. Runs may overlap, and all count.
    """

    @F.arrow_udf(f"struct<runs: {RUNS}, collapsed: string>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            runs, collapsed, waiting, n = [], [], [], 0

            def flush() -> None:
                for words, found in zip(waiting, runs_of(waiting)):
                    runs.append(found)
                    collapsed.append(b" ".join(first_rounds(words, found)))
                waiting.clear()

            for value in column.cast(pa.large_binary()):
                waiting.append((value.as_py() or b"").split())
                n += len(waiting[-1])
                if n >= WORDS_AT_ONCE:
                    flush()
                    n = 0
            if waiting:
                flush()
            start, length, period = np.concatenate([np.empty((0, 3), np.int64), *runs]).T
            items = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], ["start", "length", "period"])
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum([len(r) for r in runs])), pa.int32()), items)
            yield pa.StructArray.from_arrays([lists, pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    return find(text)
