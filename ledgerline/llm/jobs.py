"""Jobs over the tables of a text collection: each takes a session and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.context import work_root
from ledgerline.llm.extraction import extract_main_text
from ledgerline.llm.mixing import mix_sources
from ledgerline.llm.periodic_runs import find_runs
from ledgerline.llm.pieces import encode_and_decode
from ledgerline.llm.prefixes import ends_digests, shared_prefixes
from ledgerline.llm.quality import Rules, learn_rules, with_quality
from ledgerline.llm.repeated_lines import remove_repeated_lines
from ledgerline.llm.repeats import remove_repeats
from ledgerline.llm.simhash import near_duplicate_groups
from ledgerline.llm.similar_vectors import similar_vectors
from ledgerline.llm.top_products import top_products
from ledgerline.llm.url_filters import judge_urls
from ledgerline.llm.warc import merged_index, read_captures, write_archives

PIECE_MODEL = "piece_bpe_32k.model"
CRAWLED = "2026-01-01T00:00:00Z"  # pages carry no time of their own


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def archive_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages as WARC records, read the archives back and index the captures by URL."""
    folder = work_root(spark, "archives")
    write_archives(table(spark, source_dir, "pages"), folder, CRAWLED)
    return merged_index(read_captures(spark, folder)).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = table(spark, source_dir, "pages").select("page_id", "url", extract_main_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def similar_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of embeddings that are nearly the same."""
    return similar_vectors(table(spark, source_dir, "embeddings"))


def unrepeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines that an earlier place has already, and how many went."""
    return remove_repeated_lines(table(spark, source_dir, "documents").select("doc_id", "text"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without passages that occur anywhere else, with counts and a digest.

    A cut may go through a character; ``text`` shows what is left of it as a replacement character, the digest covers the bytes as they are.
    """
    cut = remove_repeats(table(spark, source_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return cut.select(
        "doc_id", (F.octet_length("kept") + removed).cast("long").alias("n_bytes"), removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"), F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def piece_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document in the vocabulary's pieces and back, as counts and digests."""
    pieces = table(spark, source_dir, "documents").select("doc_id", encode_and_decode(F.col("text"), piece_model()).alias("p")).select("doc_id", "p.*")
    return pieces.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints nearly agree."""
    groups = near_duplicate_groups(table(spark, source_dir, "documents").select("doc_id", "text"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def best_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding."""
    return top_products(table(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each document contributes to a mix of the sources by weight."""
    mix = mix_sources(table(spark, source_dir, "documents").select("doc_id", "source", "text"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


GOOD = 0.3  # from this score on, a document counts as good


def held_out() -> Column:
    """A fifth of the documents, by their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def quality_rules(spark: SparkSession, source_dir: str) -> Rules:
    """Rules learnt from the quality labels of the documents that aren't held out."""
    labels = table(spark, source_dir, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    return learn_rules(table(spark, source_dir, "documents").select("doc_id", "text").join(labels, "doc_id"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality score of every document, and which ones were held out from learning."""
    scored = with_quality(table(spark, source_dir, "documents").select("doc_id", "text"), quality_rules(spark, source_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def word_loops(docs: DataFrame) -> DataFrame:
    """The runs of words that come round again and again in each document of ``docs``: the strongest, and digests of all and of what stays.

    The strongest run has the most rounds; of equals, the first and then the shortest period.
    """
    found = docs.select("doc_id", find_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    more = F.aggregate("runs", F.lit(None).cast("struct<start: long, length: long, period: long>"), lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], F.concat(run["period"], F.lit("\n"))))
    return found.withColumn("best", more).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


#: Which parts of which domains to take pages from
URL_RULES = """SELECT * FROM VALUES
    ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
    ('com', '/fr/', 'allow'), ('com', '/de/', 'block') AS rules(host, path, verdict)"""


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return judge_urls(table(spark, source_dir, "pages").select("page_id", "url"), spark.sql(URL_RULES)).drop("url")


def conversation_tree(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every beginning that conversations share, with what processing it once would save, and a digest of the conversations that end there."""
    nodes, ends = shared_prefixes(turns, conversations)
    return nodes.join(ends_digests(ends), "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))).drop("node")
