"""Archives: a round trip of pages made up for the tests, and the order of the index."""

import base64
import gzip
import hashlib
import random
from pathlib import Path

import pytest

from ledgerline.llm import warc


def made_up_pages():
    bodies = ["<p>same</p>", "", "short", "é" * 50, f"holds {warc.VERSION}WARC-Type: response\r\n\r\n a record\r\n\r\n", "ends in breaks\r\n\r\n", "\r\n", None]
    rows = [(i, f"http://www.Site{i % 5}.org/p/{i % 3}?q={i}", bodies[i % len(bodies)], "own column") for i in range(60)]
    return rows + [(100, None, "no url", ""), (101, "http://[bad", "bad url", ""), (102, "http://x/\r\nEvil: header", "x" * 300_000, ""), (None, "http://n/", "no id", "")]


@pytest.mark.parametrize("least_bytes", [0, 6])
def test_round_trip(spark, scratch, least_bytes, monkeypatch):
    monkeypatch.setattr(warc, "RUN_ROWS", 7)
    rows = made_up_pages()
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    folder = f"{scratch}/archives"
    warc.write_archives(pages, folder, "2026-01-31T12:00:00Z", least_bytes=least_bytes)
    got = warc.merged_index(warc.read_captures(spark, folder)).collect()
    assert len(got) == len(rows)
    payloads = {i: (html or "").encode() for i, _, html, _ in rows}
    first = {}
    for i, payload in payloads.items():
        if i is not None:
            first[payload] = min(i, first.get(payload, i))
    for r in got:
        payload = payloads[r["page_id"]]
        revisit = len(payload) >= least_bytes and first.get(payload, r["page_id"]) != r["page_id"]
        assert r["payload_bytes"] == len(payload)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r["record_type"], r["refers_to"]) == (("revisit", first[payload]) if revisit else ("response", None))
    keys = [warc.order(r.asDict()) for r in got]
    assert keys == sorted(keys)
    raw = b"".join(gzip.decompress(p.read_bytes()) for p in Path(folder).glob("*.gz"))
    assert raw.startswith(b"WARC/1.0\r\nWARC-Type: ") and b"\r\nEvil" not in raw


def test_a_changed_payload_is_noticed(spark, scratch):
    warc.write_archives(spark.createDataFrame([(1, "http://a/", "true text")], "page_id long, url string, html string"), f"{scratch}/a", "2026-01-31T12:00:00Z")
    Path(f"{scratch}/b").mkdir()
    for p in Path(f"{scratch}/a").glob("*.gz"):
        Path(f"{scratch}/b/{p.name}").write_bytes(gzip.compress(gzip.decompress(p.read_bytes()).replace(b"true text", b"fake text")))
    with pytest.raises(Exception, match="does not hold what its digest says"):
        warc.read_captures(spark, f"{scratch}/b").collect()


def test_no_pages(spark, scratch):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none", "2026-01-31T12:00:00Z")
    assert warc.merged_index(warc.read_captures(spark, f"{scratch}/none")).collect() == []


def test_merge_of_sorted_runs():
    rnd = random.Random(6)
    for k in range(12):
        runs = [sorted(rnd.randint(0, 30) for _ in range(rnd.randint(0, 9))) for _ in range(k)]
        assert [runs[r][i] for r, i in warc.merge(runs)] == sorted(x for run in runs for x in run)
