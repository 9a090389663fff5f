"""Which URLs a list of rules allows or blocks, for lists of any length.

A rule names a host and the start of a path; it fits the host itself and all its subdomains, and the longest rule that fits a URL
decides. Rules come in few shapes, by how many labels their host has and how many characters their path. So a URL can only be
fitted by the rules that equal one of its own cuts to these shapes.

Most cuts are on no list. A blocked Bloom filter tells them apart before anything is shuffled: each listed rule sets a few bits in
one block of 64, and a cut passes if its block has all of its bits. What passes is joined with the rules themselves, which removes
the false positives. Blocks are rows of a small table whose length is a parameter, so it can be broadcast however long the list is.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCKS = 1 << 17  # 64 bits each, a few megabytes: one false positive in hundreds for a million rules
BITS = 4  # of its block that a rule sets
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, URL, 1), string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def labels(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def block_and_bits(host: Column, path: Column, blocks: int) -> tuple[Column, Column]:
    """The block of a rule, and the bits that it sets there."""
    key = F.xxhash64(host, path)
    places = [F.shiftrightunsigned(key, 64 - 6 * (i + 1)).bitwiseAND(F.lit(63)).cast("int") for i in range(BITS)]
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), at) for at in places]
    return F.pmod(key.bitwiseAND(F.lit((1 << 40) - 1)), F.lit(blocks)), reduce(lambda a, b: a.bitwiseOR(b), bits)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", unlisted: str = "allow", blocks: int = BLOCKS) -> DataFrame:
    """The rows of ``pages`` with ``host``, ``path``, the ``rule`` that decides and its ``verdict``.

    ``rules`` has string columns ``host``, ``path`` and ``verdict``. The longest rule (host and path together) wins, of equals the
    one with the longer host, then the least verdict. URLs that no rule fits get ``unlisted`` and a NULL rule; a NULL URL and one
    without ``://`` have neither host nor path. Rules without a host or path (NULL) fit nothing. Rows may repeat. Columns named
    like the results are replaced.
    """
    results = ["host", "path", "rule", "verdict"]
    own = pages.drop(*results)
    judged = own.withColumn("host", host_of(F.col(url))).withColumn("path", path_of(F.col(url)))
    listed = rules.where("host is not null and path is not null").groupBy("host", "path").agg(F.min("verdict").alias("verdict"))

    block, bits = block_and_bits(F.col("host"), F.col("path"), blocks)
    bloom = listed.select(block.alias("block"), bits.alias("bits")).groupBy("block").agg(F.bit_or("bits").alias("set"))
    shapes = listed.agg(F.collect_set(F.struct(labels(F.col("host")).alias("labels"), F.length("path").alias("characters"))))

    fitting = F.filter("shapes", lambda s: (s["labels"] <= labels(F.col("_host"))) & (s["characters"] <= F.length("_path")))
    cuts = judged.select(F.col("host").alias("_host"), F.col("path").alias("_path"), shapes.scalar().alias("shapes")).select(
        "_host", "_path", F.explode(fitting).alias("s")).select(
        "_host", "_path", F.call_function("substring_index", F.col("_host"), F.lit("."), -F.col("s.labels")).alias("host"),
        F.substring("_path", F.lit(1), F.col("s.characters")).alias("path"))
    possible = cuts.withColumn("block", block).withColumn("bits", bits).join(F.broadcast(bloom), "block").where(
        F.col("set").bitwiseAND(F.col("bits")) == F.col("bits")).select("_host", "_path", "host", "path").distinct()

    rule = F.concat("host", "path")
    longest = F.struct(F.length(rule).alias("length"), F.length("host").alias("of_host"))
    fits = possible.join(listed, ["host", "path"]).groupBy("_host", "_path").agg(
        F.max_by(F.struct(rule.alias("rule"), "verdict"), longest).alias("_fit"))
    both = judged.join(fits, (F.col("host") == F.col("_host")) & (F.col("path") == F.col("_path")), "left")
    return both.select(*own.columns, "host", "path", F.col("_fit.rule").alias("rule"), F.coalesce("_fit.verdict", F.lit(unlisted)).alias("verdict"))
