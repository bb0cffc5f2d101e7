"""Strict parsing of delivered text and exact money arithmetic."""

from decimal import Decimal

from pyspark.sql import functions as F

from stockstar.functions import clean_text, line_total, parse_date, parse_decimal, parse_int


def _one(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_clean_text_trims_spaces_and_blanks_become_null(spark):
    assert _one(spark, ["  a b ", "   ", "", None, "x"], clean_text) == ["a b", None, None, None, "x"]


def test_parse_date_accepts_only_real_days(spark):
    got = _one(spark, ["2021-02-28", " 2024-02-29 ", "2021-02-29", "2021-13-01", "2021/01/01", "21-01-01", "2021-1-01", "", None], parse_date)
    assert [str(x) if x else None for x in got] == ["2021-02-28", "2024-02-29", None, None, None, None, None, None, None]


def test_parse_int_takes_sign_and_digits_only(spark):
    got = _one(spark, ["12", " -3 ", "+4", "1.0", "1e3", "abc", "", "99999999999999999999"], parse_int)
    assert got == [12, -3, 4, None, None, None, None, None]


def test_parse_decimal_allows_one_dot(spark):
    got = _one(spark, ["12.50", ".5", "7.", "1.2.3", "-0.25", "x", " 3 "], lambda c: parse_decimal(c, 18, 2))
    assert got == [Decimal("12.50"), Decimal("0.50"), Decimal("7.00"), None, Decimal("-0.25"), None, Decimal("3.00")]


def test_line_total_is_exact(spark):
    df = spark.createDataFrame([(3, Decimal("1234.57"), Decimal("12.50"))], "q bigint, p decimal(18,2), d decimal(5,2)")
    got = df.select(line_total("q", "p", "d").alias("t")).first()["t"]
    assert got == Decimal(3) * Decimal("1234.57") * (Decimal(100) - Decimal("12.50")) * Decimal("0.01")
    assert df.select(line_total("q", "p", "d").alias("t")).schema["t"].dataType.simpleString() == "decimal(38,6)"
