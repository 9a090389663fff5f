"""Encoding against the sentencepiece library on whole texts."""

import os
import random

import pytest
from pyspark.sql import functions as F

from ledgerline.llm.pieces import Encoder, encode_and_decode

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def texts():
    rnd = random.Random(8)
    signs = "aeth  \n\t▁éüß漢字🙂\x00\x07<s>ﬁ½"
    odd = ["".join(rnd.choice(signs) for _ in range(rnd.randint(0, 60))) for _ in range(200)]
    return [None, "", " ", "   ", "▁", "</s> <0x41>", "aaaa" * 900, "word " * 3000, " lead and trail  ", *odd]


def test_ids_and_texts_equal_the_library(spark):
    library = Encoder(open(MODEL, "rb").read()).library
    rows = [(i, t, "own column") for i, t in enumerate(texts())]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = df.select("doc_id", encode_and_decode(F.col("text"), MODEL).alias("p")).collect()
    assert len(got) == len(rows)
    for r in got:
        want = library.encode(rows[r["doc_id"]][1] or "", add_eos=True)
        assert r["p"]["ids"] == (want or [library.eos_id()])
        assert r["p"]["decoded"] == library.decode(want)


def test_a_difference_from_the_library_is_an_error():
    encoder = Encoder(open(MODEL, "rb").read())
    encoder.ranks = {piece: -rank for piece, rank in encoder.ranks.items()}
    encoder.encode("something that merges in another order")
    with pytest.raises(ValueError, match="in the sentencepiece library"):
        encoder.confirm()
