"""Staging and cleansing on built extracts with odd rows (repeats, blanks, NULLs, late lines)."""

from datetime import datetime
from decimal import Decimal as D

from ledgerline.context import RunContext
from ledgerline.operators import cleansing as C
from ledgerline.operators import staging as S
from ledgerline.sources import schemas

AS_OF = datetime(2026, 1, 1)
CTX = RunContext.create(AS_OF)


def crm(spark, rows):
    return spark.createDataFrame(rows, schemas.CRM_ACCOUNTS)


def crm_row(aid, name="Ann Lee", email=" Ann@Example.com ", active=1, created=datetime(2025, 12, 20), at=datetime(2025, 12, 21), phone="555-111-2222"):
    return (aid, name, email, phone, "1 Main St", "Town", "NY", "10001", "US", "Retail", active, created, at)


def test_crm_current_row_window_and_trimming(spark):
    rows = [
        crm_row("A1", at=datetime(2025, 12, 21)),
        crm_row("A1", name="  ", at=datetime(2025, 12, 22)),   # later extract: blank name
        crm_row("A1", name="  ", at=datetime(2025, 12, 22)),   # exact repeat
        crm_row("A2", active=0),
        crm_row("A3", created=datetime(2025, 11, 1)),
        crm_row("A4", created=None),
        crm_row("A5", created=datetime(2025, 12, 2)),           # exactly 30 days before as_of
    ]
    out = {r["source_id"]: r for r in S.stage_customers_crm(crm(spark, rows), CTX).collect()}
    assert set(out) == {"A1", "A5"}
    assert out["A1"]["customer_name"] is None and out["A1"]["email"] == "ann@example.com"
    assert out["A1"]["source_system"] == "CRM_SALESFORCE" and out["A1"]["load_timestamp"] == AS_OF


def test_erp_deletion_flags_and_groups(spark):
    at = datetime(2025, 12, 1)
    rows = [("K1", "Bo", None, None, None, None, "DE", None, "0001", None, at),
            ("K2", "Cy", None, None, None, None, "DE", None, "0003", "   ", at),
            ("K3", "Di", None, None, None, None, "DE", None, None, "", at),
            ("K4", "Ed", None, None, None, None, "DE", None, "0002", "X", at),
            ("K5", "Fa", None, None, None, None, "DE", None, " 0002 ", "x", at),
            ("K5", "Fa", None, None, None, None, "DE", None, " 0002 ", None, datetime(2025, 12, 2))]
    out = {r["source_id"]: r for r in S.stage_customers_erp(spark.createDataFrame(rows, schemas.ERP_CUSTOMERS), CTX).collect()}
    assert set(out) == {"K1", "K2", "K3", "K5"}
    assert [out[k]["customer_type"] for k in ["K1", "K2", "K3", "K5"]] == ["RETAIL", "WHOLESALE", "ENTERPRISE", "RETAIL"]
    assert out["K1"]["state"] == "DE" and out["K1"]["country"] == "DE"


def test_customer_ids_never_collide_across_sources(spark):
    at = datetime(2025, 12, 21)
    c = crm(spark, [crm_row(f"A{i}", at=at) for i in range(20)])
    e = spark.createDataFrame([(f"K{i}", "N", None, None, None, None, "US", None, None, None, at) for i in range(20)], schemas.ERP_CUSTOMERS)
    ids = [r["stg_customer_id"] for r in S.stage_customers(c, e, CTX).collect()]
    assert len(ids) == 40 and len(set(ids)) == 40


def headers(spark, rows):
    return spark.createDataFrame(rows, schemas.ORDER_HEADERS)


def lines(spark, rows):
    return spark.createDataFrame(rows, schemas.ORDER_LINES)


def test_stage_orders_amounts_status_and_lines(spark):
    t1, t2 = datetime(2025, 12, 10), datetime(2025, 12, 15)
    h = headers(spark, [
        (1, "ORD-1", "C1", datetime(2025, 12, 9), "Completed", "visa", D("10.00"), t1),
        (1, "ORD-1", "C1", datetime(2025, 12, 9), "Completed", "visa", D("10.00"), t2),
        (2, "ORD-2", "C2", datetime(2025, 12, 9), "DRAFT", "cash", None, t1),
        (3, "ORD-3", "C3", datetime(2025, 12, 9), "draft", "cash", None, t1),
        (4, "ORD-4", "C4", datetime(2025, 12, 9), None, "cash", None, t1),
        (5, "ORD-5", "C5", datetime(2025, 10, 1), "PENDING", "cash", None, t1),
    ])
    ln = lines(spark, [
        (1, "SKU-1", D(3), D("19.99"), t1),        # line of the older extract: not current
        (1, "SKU-1", D(3), D("19.99"), t2),
        (1, "SKU-1", D(3), D("19.99"), t2),        # exact repeat
        (1, "SKU-2", D(1), D("5.00"), datetime(2025, 12, 16)),  # landed a day late
        (3, "SKU-1", D(1), D("1.00"), t1),
        (5, "SKU-1", D(1), D("1.00"), t1),
        (9, "SKU-1", D(1), D("1.00"), t1),         # no header
    ])
    out = S.stage_orders(h, ln, CTX).collect()
    by = {(r["order_id"], r["product_id"]): r for r in out}
    assert set(by) == {("ORD-1", "SKU-1"), ("ORD-1", "SKU-2"), ("ORD-3", "SKU-1")}
    r = by[("ORD-1", "SKU-1")]
    assert r["total_amount"] == D("53.97") and r["tax_amount"] == D("4.80") and r["customer_id"] == "C1"
    assert len({x["stg_order_id"] for x in out}) == 3


def test_stage_orders_quarantines_overflow(spark):
    t = datetime(2025, 12, 10)
    h = headers(spark, [(1, "ORD-1", "C1", datetime(2025, 12, 9), "NEW", "cash", None, t)])
    ln = lines(spark, [(1, "SKU-1", D("9999999999"), D("9999999999.99"), t), (1, "SKU-2", D(1), D("1.00"), t)])
    staged, bad = S.stage_orders_with_quarantine(h, ln, CTX)
    assert [r["product_id"] for r in staged.collect()] == ["SKU-2"]
    held = [(r["order_id"], r["product_id"], r["total_amount"], r["reason"]) for r in bad.collect()]
    assert held == [("ORD-1", "SKU-1", D("99999999989900000000.01"), "TOTAL_OVERFLOW")]


def test_overflowing_lines_are_held_back_once_and_by_reason(spark):
    t = datetime(2025, 12, 10)
    h = headers(spark, [(1, "ORD-1", "C1", datetime(2025, 12, 9), "NEW", "cash", D("95.00"), t)])
    price = D("100000000.00")
    ln = lines(spark, [(1, "LIMIT", D(1999), price, t), (1, "TAX", D(1999), price, t), (1, "TAX", D(1999), price, t),
                       (1, "TOTAL", D(2000), price, t), (1, "NONE", None, price, t)])
    staged, bad = S.stage_orders_with_quarantine(h, ln, CTX)
    # 2,000 x 100,000,000 less 95 percent is the first total of ten billion; its tax on the full amount is 8 percent
    assert {(r["product_id"], r["reason"]) for r in bad.collect()} == {("LIMIT", "TAX_OVERFLOW"), ("TAX", "TAX_OVERFLOW"), ("TOTAL", "TOTAL_OVERFLOW")}
    assert bad.count() == 3 and [r["product_id"] for r in staged.collect()] == ["NONE"]


def test_stage_products_filter(spark):
    at = datetime(2025, 12, 1)
    rows = [("P1", "SKU-1", " Desk ", "home", None, "SUP", "Y", "Y", None, D("2.00"), at),
            ("P2", "SKU-2", "Lamp", "home", None, "SUP", "N", "N", D("1.00"), None, at),
            ("P3", "SKU-3", "Rug", "home", None, "SUP", "Y", "N", D("1.00"), D("2.00"), at),
            ("P4", "SKU-4", "Mat", "home", None, "SUP", None, "N", D("1.00"), D("2.00"), at),
            ("P5", "SKU-5", "Cup", "home", None, "SUP", "N", "y", D("1.00"), D("2.00"), at)]
    out = {r["source_id"]: r for r in S.stage_products(spark.createDataFrame(rows, schemas.PRODUCT_MASTER), CTX).collect()}
    assert set(out) == {"P1", "P2", "P5"}
    assert out["P1"]["unit_cost"] == D("0.00") and out["P1"]["is_discontinued"] == "Y" and out["P1"]["product_name"] == "Desk"
    assert out["P2"]["unit_price"] == D("0.00") and out["P5"]["is_discontinued"] == "N"


def test_dedup_keeps_greatest_staging_row(spark):
    rows = [(1, "O1", "C", "SKU-2", None, D(1), D("5.00"), D("5.00"), None, D("0.40"), "NEW", "cash", "S", "O1", AS_OF, 1),
            (2, "O1", "C", "SKU-10", None, D(9), D("5.00"), D("45.00"), None, D("3.60"), "NEW", "cash", "S", "O1", AS_OF, 1),
            (3, "O1", "C", None, None, D(9), D("9.00"), D("81.00"), None, D("6.48"), "NEW", "cash", "S", "O1", AS_OF, 1),
            (4, None, "C", "SKU-9", None, D(1), D("1.00"), D("1.00"), None, D("0.08"), "NEW", "cash", "S", None, AS_OF, 1)]
    stg = spark.createDataFrame(rows, schemas.STG_ORDERS)
    out = C.dedup_latest(stg).collect()
    assert [(r["order_id"], r["product_id"]) for r in out] == [("O1", "SKU-2")]
    by_product = C.dedup_latest(stg, ["order_id", "product_id"]).collect()
    assert sorted((r["product_id"] or "") for r in by_product) == ["", "SKU-10", "SKU-2"]


def test_cleanse_and_clean_customers(spark):
    rows = [(2, "o'BRIEN smith-jones", "X@Y.COM", " 555-111-2222 ", None, "T", "S", "Z", "US", "b2b", "CRM_SALESFORCE", "A1", AS_OF, "Y", 1),
            (4, None, "a@b.com", None, None, None, None, None, None, None, "CRM_SALESFORCE", "A2", AS_OF, "Y", 1)]
    stg = spark.createDataFrame(rows, schemas.STG_CUSTOMERS)
    cleansed = C.cleanse_customers(stg).collect()
    assert [r["customer_name"] for r in cleansed] == ["O'Brien Smith-Jones"]
    assert cleansed[0]["email"] == "x@y.com" and cleansed[0]["phone"] == "555-111-2222"
    clean = C.build_clean_customers(C.cleanse_customers(stg)).collect()[0]
    assert clean["email_valid"] == "Y" and clean["phone_valid"] == "Y" and clean["customer_type_standardized"] == "WHOLESALE"
    assert clean["data_quality_score"] == 100 - 10 - 6


def test_clean_customer_keys_survive_upsert(spark):
    rows = [(2, "Ann", None, None, None, None, None, None, None, None, "ERP_SAP", "K1", 1),
            (4, "Bob", None, None, None, None, None, None, None, None, "ERP_SAP", "K2", 1)]
    first = C.build_clean_customers(spark.createDataFrame(rows, schemas.INT_CUSTOMERS))
    keys = {r["source_customer_id"]: r["clean_customer_id"] for r in first.collect()}
    second_rows = [(6, "Bob B", None, None, None, None, None, None, None, None, "ERP_SAP", "K2", 2),
                   (8, "Cat", None, None, None, None, None, None, None, None, "ERP_SAP", "K3", 2)]
    second = C.build_clean_customers(spark.createDataFrame(second_rows, schemas.INT_CUSTOMERS), first)
    table = {r["source_customer_id"]: r for r in C.upsert(first, second, "source_customer_id").collect()}
    assert table["K2"]["clean_customer_id"] == keys["K2"] and table["K2"]["customer_name"] == "Bob B"
    assert table["K3"]["clean_customer_id"] > max(keys.values()) and table["K1"]["clean_customer_id"] == keys["K1"]


def _brute_versions(h, ln):
    """Every stageable header extract with its greatest line by (sku, quantity, price), NULLs lowest, done by pairing."""
    from decimal import ROUND_HALF_UP

    def rnd(x):
        return None if x is None else x.quantize(D("0.01"), ROUND_HALF_UP)

    def key(r):
        return tuple((v is not None, v if v is not None else 0) for v in (r["sku"], r["quantity"], r["unit_price"]))

    out = {}
    versions = {(r["order_id"], r["extracted_at"]): r for r in h if r["order_status"] is not None and r["order_status"] not in ("DRAFT", "DELETED")}
    lines = {tuple(r) for r in ln}
    cols = ["order_id", "sku", "quantity", "unit_price", "extracted_at"]
    for (oid, ts), v in versions.items():
        best = None
        for t in lines:
            r = dict(zip(cols, t))
            if r["order_id"] != oid or r["extracted_at"] < ts:
                continue
            q, p = r["quantity"], r["unit_price"]
            if q is not None and p is not None:
                d = v["discount_pct"] if v["discount_pct"] is not None else D(0)
                if abs(rnd(q * p * (1 - d / 100))) >= 10 ** 10 or abs(rnd(q * p * D("0.08"))) >= 10 ** 10:
                    continue
            if best is None or key(r) > key(best):
                best = r
        if best is not None:
            q, p = best["quantity"], best["unit_price"]
            d = v["discount_pct"] if v["discount_pct"] is not None else D(0)
            total = rnd(q * p * (1 - d / 100)) if q is not None and p is not None else D(0)
            tax = rnd(q * p * D("0.08")) if q is not None and p is not None else D(0)
            out[(v["order_number"], ts)] = total + tax
    return out


def test_order_versions_match_pairing(spark, sf0001):
    from ledgerline.sources.extracts import Extracts

    ex = Extracts(spark, sf0001)
    want = _brute_versions(ex.order_headers.collect(), ex.order_lines.collect())
    got = {(r["order_id"], r["extracted_at"]): r["final_amount"] for r in C.order_versions(ex.order_headers, ex.order_lines).collect()}
    assert got == want


def test_order_versions_with_huge_amounts(spark):
    t1, t2 = datetime(2025, 1, 1), datetime(2025, 1, 2)
    h = headers(spark, [(1, "O1", "C", t1, "NEW", "cash", D("0.00"), t1), (1, "O1", "C", t1, "NEW", "cash", D("-200.00"), t2)])
    ln = lines(spark, [(1, "SKU-9", D("5000"), D("1000000.00"), t2), (1, "SKU-1", D(1), D("1.00"), t2)])
    got = {r["extracted_at"]: r["final_amount"] for r in C.order_versions(h, ln).collect()}
    want = _brute_versions(h.collect(), ln.collect())
    assert got == {k[1]: v for k, v in want.items()}


def test_order_versions_shuffle_lines_once(spark):
    """Versions and their lines meet in one shuffle; only lines with huge amounts travel once more."""
    t = datetime(2025, 1, 1)
    h = headers(spark, [(1, "O1", "C", t, "NEW", "cash", D("0.00"), t)])
    ln = lines(spark, [(1, "SKU-1", D(1), D("1.00"), t)] * 2)
    versions = C.order_versions(h, ln)
    assert [r["final_amount"] for r in versions.collect()] == [D("1.08")]
    plan = versions._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Scan ExistingRDD") == 3  # headers, lines, and lines with huge amounts
