"""Verdicts on URLs against a comparison with every rule, on URLs and rules made up for the tests."""

import os
import random

import duckdb
import pytest

from ledgerline.llm import jobs
from ledgerline.llm.sql import load
from ledgerline.llm.url_filters import judge_urls


def plain_verdict(url, rules, unlisted):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = rest[:min((i for i, c in enumerate(rest) if c in "/?#"), default=len(rest))]
        path = rest[len(host):]
        path = path[:min((i for i, c in enumerate(path) if c in "?#"), default=len(path))]
        host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if h is not None and p is not None and (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, key=lambda f: f[:2], default=(0, 0, None, unlisted))
    return host, path, best[2], best[3]


def made_up_urls():
    rnd = random.Random(4)
    parts = ["a", "b", "é", "É", "A", "org", "b.org", "a.b.org", ""]
    urls = [None, "", "no scheme", "x://", "://a.org", "x://b.org", "http://B.ORG?x://c/d", "http://b.org#/a", "http://a\nb.org/a\nb", "http://org./a"]
    return urls + ["http://" + ".".join(rnd.choices(parts, k=rnd.randint(1, 5))) + "".join(
        rnd.choice(["/", "/a", "a", "é", "?", "#"]) for _ in range(rnd.randint(0, 6))) for _ in range(800)]


@pytest.mark.parametrize("blocks", [1, 1 << 17])  # with one block, nearly everything passes the filter
def test_verdicts_equal_a_comparison_with_every_rule(spark, blocks):
    rules = [("org", "/", "allow"), ("b.org", "/a", "block"), ("b.org", "/", "block"), ("a.b.org", "", "allow"), ("b.org", "/aa", "allow"),
             ("é", "/é", "block"), ("a", "a/", "block"), (None, "/", "block"), ("b", None, "block")]
    rows = [(i, u, "own", "own") for i, u in enumerate(made_up_urls())]
    rows += [rows[5]] * 3 + [(None, "http://b.org/a", None, None)]
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string, labels string, verdict string"),
                     spark.createDataFrame(rules, "host string, path string, verdict string"), unlisted="block", blocks=blocks)
    assert got.columns == ["page_id", "url", "labels", "host", "path", "rule", "verdict"]
    want = [(i, u, own, *plain_verdict(u, rules, "block")) for i, u, own, _ in rows]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))


def test_nothing_listed_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    assert [tuple(r) for r in judge_urls(pages, rules).collect()] == [(1, "http://a.org/", "a.org", "/", None, "allow")]
    assert judge_urls(pages.limit(0), rules).collect() == []


def test_verdicts_of_all_pages_equal_sql(spark, sf001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS SELECT * FROM read_parquet('{os.path.join(sf001, 'pages.parquet')}')")
    got = jobs.url_verdicts(spark, sf001)
    assert got.columns == ["page_id", "host", "path", "rule", "verdict"]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, con.execute(load("url_verdicts")).fetchall()))
