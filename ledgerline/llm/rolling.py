"""Hashes of any slice of a sequence in constant time, for whole batches of texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
BYTES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)  # a value for each byte
ENDS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)  # keeps the first bytes of eight
LONG = 64  # bytes
CHUNK = 1 << 20

_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def powers(of: int, n: int) -> np.ndarray:
    """1, of, of squared and so on, modulo 2 ** 64."""
    if len(_powers[of]) < n:
        steps = np.full(n + n // 4, of, np.uint64)
        steps[0] = 1
        _powers[of] = np.cumprod(steps)
    return _powers[of][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread what tells hashes apart over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


class Slices:
    """``of(start, stop)`` depends only on the values between the two, not on where they stand."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(BASE, len(values)), out=self.sums[1:])
        self.back = powers(INVERSE, len(values) + 1)

    def of(self, start: np.ndarray | slice, stop: np.ndarray | slice) -> np.ndarray:
        return mixed((self.sums[stop] - self.sums[start]) * self.back[start])

    def without(self, start: np.ndarray, gap: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """The hash of a slice from which the value at ``gap`` is deleted."""
        return mixed((self.sums[gap] - self.sums[start]) * self.back[start] + (self.sums[stop] - self.sums[gap + 1]) * self.back[start + 1])


def chunks(texts: pa.Array, most: int = CHUNK) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Whole texts as bytes, up to ``most`` at a time unless one is longer: the first text's place, the bytes, the borders."""
    data = texts.cast(pa.large_binary())
    borders = np.frombuffer(data.buffers()[1], np.int64)[data.offset:data.offset + len(data) + 1]
    content = np.frombuffer(data.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(data):
        last = max(first + 1, int(np.searchsorted(borders, borders[first] + most, "right")) - 1)
        yield first, content[borders[first]:borders[last]], borders[first:last + 1] - borders[first]
        first = last


def passed(marks: np.ndarray, places: np.ndarray) -> np.ndarray:
    """How many of the marks, which are far fewer, lie at or before each place. Both are sorted."""
    return np.cumsum(np.bincount(np.searchsorted(places, marks), minlength=len(places) + 1)[:len(places)])


def word_hashes(content: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A hash of each word's bytes, taken eight at a time; the few long words go byte by byte."""
    blocks = np.ndarray(len(content) + 1, "<u8", np.append(content, np.zeros(8, np.uint8)), strides=(1,))
    left = stops - starts
    hashes, rest = mixed(left.astype(np.uint64) * np.uint64(BASE)), np.flatnonzero(left <= LONG)
    place, left = starts[rest], left[rest]
    while len(rest):
        hashes[rest] = mixed(mixed(hashes[rest] ^ blocks[place] & ENDS[np.minimum(left, 8)]))
        more = left > 8
        rest, place, left = rest[more], place[more] + 8, left[more] - 8
    long = np.flatnonzero(stops - starts > LONG)
    if len(long):
        hashes[long] = Slices(BYTES[content]).of(starts[long], stops[long])
    return hashes


class Words:
    """The words of some texts and hashes of word sequences; words are what ASCII white space separates."""

    def __init__(self, content: np.ndarray, borders: np.ndarray):
        space = (content == 32) | (content - np.uint8(9) < 5)
        edge = np.zeros(len(content) + 1, bool)
        edge[borders] = True
        begins = ~space & (edge[:-1] | np.append(True, space[:-1])[:len(space)])
        ends = ~space & (edge[1:] | np.append(space[1:], True)[:len(space)])
        starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        breaks = np.flatnonzero(content == 10)
        self.text = passed(borders, starts) - 1
        self.line = passed(breaks, starts) - np.searchsorted(breaks, borders)[self.text]
        self.hashes = word_hashes(content, starts, stops)
        self.slices = Slices(self.hashes)

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """First word and end of every line that has words."""
        new = np.ones(len(self.text), bool)
        new[1:] = (self.text[1:] != self.text[:-1]) | (self.line[1:] != self.line[:-1])
        first = np.flatnonzero(new)
        return first, np.append(first[1:], len(new)).astype(np.int64)
