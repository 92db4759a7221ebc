import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.functions.dates import date_format_label, parse_date_multi
from tillroll.functions.money import half_up_quotient
from tillroll.functions.text import canonical_category, title_words


def test_parse_dates_three_layouts_and_rejects(spark):
    raw = ["2023-01-05", " 2023-1-5 ", "05-01-2023", "5/1/2023", "31/02/2023", "2023-02-31", "15.03.2023",
           "", None, "junk", "1/13/2023", "2024-02-29"]
    df = spark.createDataFrame([(r,) for r in raw], "d string")
    got = {r.d: (r.p, r.f) for r in df.select("d", parse_date_multi(F.col("d")).alias("p"),
                                              date_format_label(F.col("d")).alias("f")).collect()}
    jan5 = dt.date(2023, 1, 5)
    assert got["2023-01-05"] == (jan5, "YYYY-MM-DD")
    assert got[" 2023-1-5 "] == (jan5, "YYYY-MM-DD")
    assert got["05-01-2023"] == (jan5, "DD-MM-YYYY")
    assert got["5/1/2023"] == (jan5, "DD/MM/YYYY")
    assert got["2024-02-29"] == (dt.date(2024, 2, 29), "YYYY-MM-DD")
    for bad in ["31/02/2023", "2023-02-31", "15.03.2023", "", None, "junk", "1/13/2023"]:
        assert got[bad] == (None, None), bad


def test_canonical_category_is_idempotent(spark):
    raw = ["Grocery", "groceries ", "  ELECTRONICS", "home  decor", " ", None, "t-SHIRT"]
    df = spark.createDataFrame([(r,) for r in raw], "c string")
    once = df.select("c", canonical_category(F.col("c")).alias("k"))
    twice = once.select("c", "k", canonical_category(F.col("k")).alias("k2"))
    got = {r.c: (r.k, r.k2) for r in twice.collect()}
    assert got["Grocery"][0] == "Groceries"
    assert got["groceries "][0] == "Groceries"
    assert got["  ELECTRONICS"][0] == "Electronics"
    assert got["home  decor"][0] == "Home  Decor"
    assert got["t-SHIRT"][0] == "T-shirt"
    assert got[" "] == (None, None) and got[None] == (None, None)
    assert all(k == k2 for k, k2 in got.values())
    assert spark.range(1).select(title_words(F.lit("hELLO wORLD")).alias("t")).first().t == "Hello World"


def test_half_up_quotient_rounds_once_from_exact_value(spark):
    cases = [(Decimal("0.05"), 10, Decimal("0.01")),      # 0.005 -> 0.01 (half up)
             (Decimal("-0.05"), 10, Decimal("-0.01")),    # away from zero
             (Decimal("2.00"), 3, Decimal("0.67")),
             (Decimal("1.00"), 0, None)]
    df = spark.createDataFrame([(a, b) for a, b, _ in cases], "a decimal(10,2), b bigint")
    got = [r.q for r in df.select(half_up_quotient(F.col("a"), F.col("b"), 2).alias("q")).collect()]
    assert got == [c for _, _, c in cases]
    # A quotient just below a rounding boundary by less than 1e-6 must round down.
    n = 2_000_001
    big = spark.createDataFrame([(Decimal(n) * Decimal("0.005") - Decimal("0.01"), n)], "a decimal(20,2), b bigint")
    assert big.select(half_up_quotient(F.col("a"), F.col("b"), 2).alias("q")).first().q == Decimal("0.00")
