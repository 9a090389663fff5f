"""Validation, standardization and measure rules on small hand-made rows, including odd values."""

from datetime import datetime
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import rules as R


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def results(df, expr):
    return [r[0] for r in df.select(expr.alias("out")).collect()]


def test_email_pattern(spark):
    values = ["john@example.com", "invalid.email", None, "a@b.c", " john@example.com", "john@example.com\n",
              "JOHN@EXAMPLE.COM", "x@y.c|m", "a@@b.com", "a@b.co"]
    got = results(one_col(spark, values), R.email_valid(F.col("v")))
    assert got == ["Y", "N", "N", "N", "N", "N", "Y", "Y", "N", "Y"]


def test_phone_digits_and_validity(spark):
    values = ["5551234567", "555-123-4567", "123", "(555) 123-4567", "+1 555 123 4567", None, "n/a", "555.123.4567 ext. 12"]
    df = one_col(spark, values)
    assert results(df, R.phone_valid(F.col("v"))) == ["Y", "Y", "N", "Y", "N", "N", "N", "N"]
    assert results(df, R.phone_digits(F.col("v")))[6] == ""


def test_postal_codes(spark):
    rows = [("12345-6789", "US"), ("1234", "US"), ("K1A 0B1", "CA"), ("k1a 0b1", "CA"), ("SW1A 1AA", "UK"),
            ("M11AE", "UK"), ("x", "DE"), ("x", None), (None, "US"), ("12345\n", "US"), ("1234", "USA"), ("K1A0B1", "CA")]
    df = spark.createDataFrame(rows, "code string, country string")
    assert results(df, R.postal_code_valid(F.col("code"), F.col("country"))) == ["Y", "N", "Y", "N", "Y", "N", "Y", "Y", "N", "N", "Y", "Y"]


def test_date_range_rules(spark):
    as_of = datetime(2026, 1, 1, 15, 30)
    rows = [datetime(2026, 1, 1, 0, 0), datetime(2026, 1, 1, 0, 1), datetime(2025, 6, 1), None]
    df = one_col(spark, rows, "timestamp_ntz")
    assert results(df, R.date_in_range(F.col("v"), as_of)) == ["Y", "N", "Y", "N"]
    bounded = R.date_in_range(F.col("v"), as_of, min_date=datetime(2025, 6, 1), not_future="N")
    assert results(df, bounded) == ["Y", "Y", "Y", "N"]


def test_numeric_range_rules(spark):
    df = one_col(spark, [D("0"), D("-5"), D("7"), None], "decimal(10,0)")
    assert results(df, R.number_in_range(F.col("v"))) == ["N", "Y", "Y", "N"]
    assert results(df, R.number_in_range(F.col("v"), min_value=7)) == ["N", "N", "Y", "N"]
    assert results(df, R.number_in_range(F.col("v"), exclude_zero="N")) == ["Y", "Y", "Y", "N"]


PAIRS = [(D("100"), D("110")), (D("100"), D("109.99")), (D("100"), D("1099.99")), (D("100"), D("1100")), (D("0"), D("5")),
         (D("80"), D("100")), (D("100"), D("80")), (D("1"), D("11")), (None, D("5")), (D("3"), None)]


def test_pricing_rule(spark):
    df = spark.createDataFrame(PAIRS, "cost decimal(12,2), price decimal(12,2)")
    got = results(df, R.pricing_valid(F.col("cost"), F.col("price")))
    assert got == ["Y", "N", "Y", "N", "N", "Y", "N", "N", "N", "N"]


def test_profit_percent(spark):
    df = spark.createDataFrame(PAIRS, "cost decimal(12,2), price decimal(12,2)")
    got = results(df, R.profit_percent(F.col("cost"), F.col("price")))
    assert got[5] == D("25.00") and got[6] == D("0.00") and got[4] == D("0.00") and got[7] == D("0.00")
    assert got[0] == D("10.00") and got[3] == D("0.00") and got[8] == D("0.00")


def test_profit_amount(spark):
    rows = [(D(3), D("10"), D("4")), (D(3), D("4"), D("10")), (None, D("1"), D("1")), (D(1), None, D("1")),
            (D("9999999999"), D("9999999999.99"), D("0"))]
    df = spark.createDataFrame(rows, "q decimal(10,0), p decimal(12,2), c decimal(12,2)")
    got = results(df, R.profit_amount(F.col("q"), F.col("p"), F.col("c")))
    assert got == [D("18.00"), D("-18.00"), D("0.00"), D("0.00"), D("0.00")]


@pytest.mark.parametrize("flags,score", [
    (("Y", "Y", "Y", 0), 100), (("N", "Y", "Y", 1), 79), (("N", "N", "N", 8), 15), (("Y", "Y", "Y", None), None),
    ((None, "Y", "Y", 0), 100),
])
def test_quality_score(spark, flags, score):
    df = spark.createDataFrame([flags], "e string, p string, a string, n int")
    got = results(df, R.quality_score(F.col("e"), F.col("p"), F.col("a"), F.col("n"), 8))
    assert got == [score]


def test_quality_score_without_fields(spark):
    df = spark.createDataFrame([("N", "Y", "Y", 3)], "e string, p string, a string, n int")
    assert results(df, R.quality_score(F.col("e"), F.col("p"), F.col("a"), F.col("n"), 0)) == [85]


def test_standardizers(spark):
    df = one_col(spark, [" visa ", "CREDIT_CARD", "refunded", "CANCELED", "retail", "B2B", "Electronics", "SPORTS & OUTDOORS", None, "  "])
    assert results(df, R.standard_payment_method(F.col("v")))[:2] == ["CREDIT_CARD", "OTHER"]
    assert results(df, R.standard_order_status(F.col("v")))[2:4] == ["CANCELLED", "UNKNOWN"]
    assert results(df, R.standard_customer_type(F.col("v")))[4:6] == ["RETAIL", "WHOLESALE"]
    cats = results(df, R.standard_category(F.col("v")))
    assert cats[6] == "ELECTRONICS" and cats[7] == "OTHER" and cats[8] == "OTHER" and cats[9] == "OTHER"


def test_cleanse_status(spark):
    df = one_col(spark, [" shipped ", "Canceled", "  ", None, " new ", "complete"])
    assert results(df, R.cleanse_status(F.col("v"))) == ["COMPLETED", "CANCELLED", "UNKNOWN", "UNKNOWN", "new", "COMPLETED"]


def test_title_case(spark):
    df = one_col(spark, ["o'BRIEN smith-jones", "ÉMILE  du-PONT", "3m company", None, "ł"])
    assert results(df, R.title_case(F.col("v"))) == ["O'Brien Smith-Jones", "Émile  Du-Pont", "3m Company", None, "Ł"]


def test_line_amounts(spark):
    df = spark.createDataFrame([(D(3), D("19.99"), D("10.00")), (D(2), D("5.00"), None)], "q decimal(10,0), p decimal(12,2), d decimal(5,2)")
    totals = results(df, R.line_amount(F.col("q"), F.col("p"), F.col("d")))
    taxes = results(df, R.tax_amount(F.col("q"), F.col("p")))
    assert [D(t) for t in totals] == [D("53.97"), D("10.00")]
    assert [D(t) for t in taxes] == [D("4.80"), D("0.80")]


def test_blank_to_null(spark):
    df = one_col(spark, ["  a ", "   ", "", None, "\tb"])
    assert results(df, R.blank_to_null(F.col("v"))) == ["a", None, None, None, "\tb"]
