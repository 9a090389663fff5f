"""SentencePiece encoding with a merge-type vocabulary, and decoding.

Each word is encoded once per task: its characters start as symbols, an agenda holds every adjacent pair that is a piece
of the vocabulary, and the pair with the best score (the leftmost of equals) is merged until none is left. Every word
that an Arrow batch brings up for the first time is checked against the sentencepiece library.
"""

from __future__ import annotations

import heapq
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"  # how the vocabulary writes a space
CACHED_WORDS = 500_000
SHORT = 40  # symbols
NEVER = float("inf")
ROWS = 256  # texts encoded and returned together: a batch has thousands, and their pieces take several times the memory
UNCONFIRMED = 20_000  # words


class Encoder(dict):
    """Word to piece ids, filled on demand; ``fresh`` lists the words that the library has yet to confirm."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self.library = sp = SentencePieceProcessor(model_proto=model)
        ids = range(sp.get_piece_size())
        self.pieces = {sp.id_to_piece(i): i for i in ids if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))}
        self.ranks = {piece: -sp.get_score(i) for piece, i in self.pieces.items()}  # least is best
        self.bytes = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.fresh: list[str] = []
        if not sp.normalize("a").startswith(SPACE) or any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.pieces):
            raise ValueError("the vocabulary must mark the start of each word and have no piece that spans two words")

    def __missing__(self, word: str) -> tuple[int, ...]:
        self[word] = ids = self.merge(word)
        if word != SPACE:  # the library adds this sign to a text, and has no text for it alone
            self.fresh.append(word)
        return ids

    def merge(self, word: str) -> tuple[int, ...]:
        symbols = self.merge_short(word) if len(word) <= SHORT else self.merge_long(word)
        try:
            return tuple(map(self.pieces.__getitem__, symbols))
        except KeyError:  # characters without a piece are written as bytes
            known = self.pieces.get
            return tuple(chain.from_iterable((i,) if (i := known(s)) is not None else [self.bytes[b] for b in s.encode()] for s in symbols))

    def merge_short(self, word: str) -> list[str]:
        """The agenda is a plain list with a rank for each pair: for few symbols, a scan is faster than a heap."""
        symbols, rank = list(word), self.ranks.get
        agenda = [rank(pair, NEVER) for pair in map(str.__add__, symbols, symbols[1:])]
        while agenda and (best := min(agenda)) != NEVER:
            at = agenda.index(best)
            del agenda[at]
            symbols[at] = merged = symbols[at] + symbols.pop(at + 1)
            if at < len(agenda):
                agenda[at] = rank(merged + symbols[at + 1], NEVER)
            if at:
                agenda[at - 1] = rank(symbols[at - 1] + merged, NEVER)
        return symbols

    def merge_long(self, word: str) -> list[str]:
        symbols, after, before, rank = list(word), list(range(1, len(word) + 1)), list(range(-1, len(word))), self.ranks.get
        agenda = [(r, left) for left, pair in enumerate(map(str.__add__, symbols, symbols[1:])) if (r := rank(pair)) is not None]
        heapq.heapify(agenda)
        while agenda:
            best, left = heapq.heappop(agenda)
            right = after[left]
            if right == len(word) or not symbols[left] or rank(pair := symbols[left] + symbols[right]) != best:
                continue  # one of the two has been merged with another neighbour since
            symbols[left], symbols[right] = pair, ""
            after[left] = right = after[right]
            before[right] = left
            if right < len(word) and (r := rank(pair + symbols[right])) is not None:
                heapq.heappush(agenda, (r, left))
            if left and (r := rank(symbols[before[left]] + pair)) is not None:
                heapq.heappush(agenda, (r, before[left]))
        return [s for s in symbols if s]

    def encode(self, text: str) -> list[int]:
        words = re.findall(f"{SPACE}+[^{SPACE}]*", self.library.normalize(text))
        return [*chain.from_iterable(map(self.__getitem__, words)), self.library.eos_id()]

    def confirm(self) -> None:
        """Compare the fresh words with the library's own encoding; forget the latest words when there are very many."""
        if self.fresh:
            theirs = self.library.encode([w[1:].replace(SPACE, " ") for w in self.fresh], num_threads=1)
            for word, ids in zip(self.fresh, theirs):
                if list(self[word]) != ids:
                    raise ValueError(f"{word!r} is {self[word]} here and {ids} in the sentencepiece library")
            self.fresh.clear()
        if len(self) > CACHED_WORDS:
            for word in list(self)[CACHED_WORDS // 2:]:
                del self[word]


@lru_cache(maxsize=1)
def encoder_for(model: bytes) -> Encoder:
    """The encoder of this worker process, with the words that earlier tasks have met."""
    return Encoder(model)


def encode_and_decode(text: Column, model_file: str) -> Column:
    """A struct of ``ids`` (the pieces of the whole text and an end id) and ``decoded`` (the text these ids stand for).

    A NULL or empty text gives the end id alone and an empty string. ``model_file`` is read here, once, and sent along
    with the tasks.
    """
    with open(model_file, "rb") as f:
        model = f.read()

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoder_for(model)
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                yield encoded(encoder, batch.slice(start, ROWS))

    return pieces(text)


def encoded(encoder: Encoder, texts: pa.Array) -> pa.Array:
    ids, ends, decoded = array("i"), [0], []
    for text in texts:
        own = encoder.encode(text.as_py() or "")
        decoded.append(encoder.library.decode(own))
        ids.extend(own)
        ends.append(len(ids))
        if len(encoder.fresh) > UNCONFIRMED:
            encoder.confirm()
    encoder.confirm()
    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))
    return pa.StructArray.from_arrays([lists, pa.array(decoded, pa.string())], ["ids", "decoded"])
