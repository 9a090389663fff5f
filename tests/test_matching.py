"""Customer matching: connected components against a brute-force union-find on made-up records."""

import random
from datetime import datetime

from ledgerline.operators import matching as M
from ledgerline.sources import schemas


def union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: min((m for m in nodes if find(m) == find(n))) for n in nodes}


def test_components_match_union_find(spark):
    rnd = random.Random(11)
    nodes = [f"R{i:03d}" for i in range(120)]
    edges = [(n, f"K{rnd.randint(0, 60)}") for n in nodes for _ in range(rnd.randint(0, 2))]
    edges += [(f"R{i:03d}", "CHAIN") for i in (5, 77)]
    df = spark.createDataFrame(edges, "record_id string, key string")
    got = {r["record_id"]: r["component"] for r in M.parties(df).collect()}
    linked = {n for n, _ in edges}
    by_key = {}
    for n, k in edges:
        by_key.setdefault(k, []).append(n)
    pairs = [(v[0], x) for v in by_key.values() for x in v[1:]]
    want = union_find(pairs, sorted(linked))
    assert got == want


def test_crm_erp_groups(spark):
    # made-up customer records for the test
    at = datetime(2025, 1, 1)
    crm = spark.createDataFrame([
        ("A1", "Ann", " Ann@X.com ", "555-000-1111", None, None, None, None, None, None, 1, at, at),
        ("A2", "Bob", "bob@x.com", None, None, None, None, None, None, None, 1, at, at),
        ("A3", "Cy", "not-an-email", "123", None, None, None, None, None, None, 1, at, at),
    ], schemas.CRM_ACCOUNTS)
    erp = spark.createDataFrame([
        ("K1", "ANN", "ann@x.com", None, None, None, None, None, None, None, at),
        ("K2", "Bobby", None, "(555) 000-1111", None, None, None, None, None, None, at),
        ("K3", "Dee", "not-an-email", "123", None, None, None, None, None, None, at),
    ], schemas.ERP_CUSTOMERS)
    out = {r["record_id"]: r for r in M.customer_match_crm_erp(crm, erp).collect()}
    assert set(out) == {"CRM:A1", "ERP:K1", "ERP:K2"}
    assert {r["group_id"] for r in out.values()} == {"CRM:A1"}
    assert all(r["group_size"] == 3 and r["has_both"] == "Y" for r in out.values())
    headers = spark.createDataFrame([(1, "ORD-1", " K2 ", at, "NEW", "cash", None, at), (2, "ORD-2", "A1", at, "NEW", "cash", None, at),
                                     (2, "ORD-2", "A1", at, "NEW", "cash", None, at)], schemas.ORDER_HEADERS)
    parties = {r["party_id"]: r for r in M.unified_customer_master(crm, erp, headers).collect()}
    assert parties["CRM:A1"]["member_count"] == 3 and parties["CRM:A1"]["order_count"] == 2
    assert parties["CRM:A1"]["customer_name"] == "Ann" and parties["CRM:A1"]["email"] == "ann@x.com"
    assert parties["CRM:A3"]["member_count"] == 1 and parties["CRM:A3"]["email"] is None
