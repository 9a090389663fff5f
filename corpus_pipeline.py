"""From raw documents to training tokens: five stages, each written as a table that the next one reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.context import settle
from ledgerline.llm.jobs import GOOD, piece_model, quality_rules, table
from ledgerline.llm.mixing import mix_sources
from ledgerline.llm.pieces import encode_and_decode
from ledgerline.llm.quality import with_quality
from ledgerline.llm.repeated_lines import remove_repeated_lines
from ledgerline.llm.simhash import near_duplicate_groups


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return with_quality(docs, quality_rules(spark, sf_dir), column="_score").where(F.col("_score") >= GOOD).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take repeated lines out of the texts. Documents stay, even when nothing is left of them."""
    cut = remove_repeated_lines(docs)
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group whose fingerprints nearly agree, and one of rows that repeat it.

    Where no document of a group has an id, one for each fingerprint stays.
    """
    first = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return near_duplicate_groups(docs).where(first).dropDuplicates(["component_id", "fingerprint"]).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source comes to its share of words."""
    return mix_sources(docs).withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of every document, and whether they decode to its text."""
    pieces = docs.select("doc_id", "source", "text", encode_and_decode(F.col("text"), piece_model()).alias("p"))
    return pieces.select("doc_id", "source", "p.ids", (F.col("p.decoded") == F.coalesce("text", F.lit(""))).alias("exact"))


STAGES = [
    ("quality", keep_good_documents),
    ("repeated lines", drop_repeated_lines),
    ("similar documents", keep_one_of_similar),
    ("source mix", mix),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), "corpus")
    return docs
