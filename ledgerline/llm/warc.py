"""Web archives: WARC records written and read by Spark, and one index of all captures in the order of their URLs.

A record is text here, since pages are, so Spark's text writer makes the archives: a file's records follow one another, and the
line separator is what ends a record. Any file system that Spark knows will do, and tasks can be repeated.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.context import settle

VERSION = "WARC/1.0\r\n"
END = "\r\n\r\n"
REVISIT = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
CAPTURE = pa.schema([("url_key", pa.string()), ("captured", pa.string()), ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                     ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("refers_to", pa.int64()), ("run", pa.int64()), ("place", pa.int64())])
ORDER = ["url_key", "captured", "page_id"]
RUN_ROWS = 100_000  # captures in a sorted run
RANGE_ROWS = 200_000  # captures that one task merges


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a string's UTF-8 bytes in upper-case base32: eight digits for each ten of the hexadecimal form."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload.cast("binary")), at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def write_archives(pages: DataFrame, folder: str, captured: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   least_bytes: int = 0) -> None:
    """Write a WARC record for every row of ``pages`` to gzip-compressed archives in ``folder``.

    The payload is the html in UTF-8, empty for NULL. Of records with equal payloads of ``least_bytes`` or more, the one with
    the smallest id is a response and the others are revisits that refer to it; smaller ones are all responses. Rows that
    repeat the smallest id are responses too. ``captured`` is the capture time, as in 2026-01-31T12:00:00Z.
    """
    rows = pages.select(F.col(page_id).alias("id"), F.regexp_replace(url, r"[\x00-\x20\x7f]", "").alias("url"), F.coalesce(html, F.lit("")).alias("body"))
    rows = rows.withColumn("digest", base32_sha1(F.col("body"))).withColumn("bytes", F.octet_length("body"))
    firsts = rows.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    again = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes"), F.lit(END))
    block = F.concat(http, F.when(again, "").otherwise(F.col("body")))
    record = F.concat(
        F.lit(VERSION), F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response"), F.lit("\r\nWARC-Record-ID: "), _urn("id"),
        F.when(again, F.concat(F.lit(f"WARC-Profile: {REVISIT}\r\nWARC-Refers-To: "), _urn("first"))).otherwise(""),
        F.coalesce(F.concat(F.lit("WARC-Target-URI: "), "url", F.lit("\r\n")), F.lit("")), F.lit(f"WARC-Date: {captured}\r\nWARC-Payload-Digest: sha1:"),
        F.col("digest"), F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block), F.lit(END), block)
    rows.join(firsts, "digest", "left").select(record.alias("value")).write.text(folder, compression="gzip", lineSep=END)


def _urn(column: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">\r\n"))


def _number(urn: str) -> int | None:
    number = urn.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def url_key(url: str | None) -> str:
    """Host from the top domain down, then path and query: captures of one site and of one page stand together."""
    try:
        parts = urlsplit((url or "").lower())
        host = ",".join(reversed((parts.hostname or "").removeprefix("www.").split(".")))
    except ValueError:
        return url or ""
    return f"{host}){parts.path or '/'}{'?' + parts.query if parts.query else ''}"


def capture(head: str, block: bytes) -> dict:
    """The index entry of one record. A response's payload must have the digest that its record states."""
    fields = dict(line.split(": ", 1) for line in head.split("\r\n") if ": " in line)
    http, _, payload = block.partition(END.encode())
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    response = fields["WARC-Type"] == "response"
    if response and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"{fields['WARC-Record-ID']} does not hold what its digest says")
    url = fields.get("WARC-Target-URI")
    return {"url_key": url_key(url), "captured": fields["WARC-Date"], "page_id": _number(fields["WARC-Record-ID"]), "url": url,
            "record_type": fields["WARC-Type"], "payload_digest": digest, "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
            "refers_to": None if response else _number(fields["WARC-Refers-To"])}


def order(entry: dict) -> tuple:
    return entry["url_key"], entry["captured"], entry["page_id"] is not None, entry["page_id"] or 0


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Index entries of all records in the archives of ``folder``, in sorted runs; ``place`` counts within a ``run``.

    A compressed archive is read by one task, from start to end, and split at version lines. A payload may hold such a line
    itself; the record's length tells, and the parts are put together again.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, entries, record = TaskContext.get().partitionId() << 32, [], b""
        for batch in batches:
            for part in batch.column(0):
                record = record + VERSION.encode() + part.as_py() if record else part.as_py()
                head, _, block = record.partition(END.encode())
                if record and len(block) >= int(head.rpartition(b"Content-Length: ")[2]) + len(END):
                    entries.append(capture(head.decode(), block[:-len(END)]))
                    record = b""
            if len(entries) >= RUN_ROWS:
                yield _run(entries, number)
                number, entries = number + 1, []
        if record:
            raise ValueError("an archive ends within a record")
        yield _run(entries, number)

    parts = spark.read.text(folder, lineSep=VERSION).select(F.col("value").cast("binary"))
    return parts.mapInArrow(runs, to_ddl(CAPTURE))


def _run(entries: list[dict], number: int) -> pa.RecordBatch:
    entries.sort(key=order)
    return pa.RecordBatch.from_pylist([{**e, "run": number, "place": i} for i, e in enumerate(entries)], CAPTURE)


def merge(runs: list[list]) -> Iterator[tuple[int, int]]:
    """Run and place of each item, in the order of all, from sorted runs.

    A tree keeps the loser of each match between runs, so the next item takes one comparison for each level.
    """
    k, at = len(runs), [0] * len(runs)

    def head(run: int) -> tuple:
        return (0, runs[run][at[run]]) if at[run] < len(runs[run]) else (1,)

    players, losers = [0] * k + list(range(k)), [0] * k
    for match in range(k - 1, 0, -1):
        players[match], losers[match] = sorted(players[2 * match:2 * match + 2], key=head)
    winner = players[1] if k > 1 else 0
    while k and at[winner] < len(runs[winner]):
        yield winner, at[winner]
        at[winner] += 1
        match = (k + winner) // 2
        while match:
            if head(losers[match]) < head(winner):
                winner, losers[match] = losers[match], winner
            match //= 2


def merged_index(captures: DataFrame) -> DataFrame:
    """All captures by URL key, time and id: ranges of keys in order, the slices of the runs merged within each."""
    captures = settle(captures)
    ranges = captures.count() // RANGE_ROWS + 1

    def merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, CAPTURE).combine_chunks()
        entries, runs = table.select(ORDER).to_pylist(), table["run"].to_numpy()
        starts = [0, *(np.flatnonzero(np.diff(runs)) + 1).tolist()] if len(runs) else []
        keys = [[order(e) for e in entries[a:b]] for a, b in zip(starts, [*starts[1:], len(runs)])]
        yield from table.take(pa.array([starts[run] + place for run, place in merge(keys)], pa.int64())).to_batches(10_000)

    slices = captures.repartitionByRange(ranges, *ORDER).sortWithinPartitions("run", "place")
    return slices.mapInArrow(merge_range, to_ddl(CAPTURE)).drop("run", "place")


def to_ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {'long' if f.type == pa.int64() else 'string'}" for f in schema)
