from decimal import Decimal

from pyspark.sql import functions as F

from authlens.functions import cleaning


def _one(spark, expr, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_blank_trims_spaces_only(spark):
    assert _one(spark, cleaning.blank, ["  a b ", "", "   ", None, "\tx"]) == ["a b", None, None, None, "\tx"]


def test_partial_clock_rounds_half_to_even_and_rejects_trailing_text(spark):
    got = _one(spark, cleaning.partial_clock_seconds,
               ["12:59.6", "0:30.5", "0:31.5", "07:05", "12:34.5\n", "1:02:03", "n/a", None, " 1:00", "123:00"])
    assert got == [780, 30, 32, 425, None, None, None, None, None, None]


def test_positive_integer_text(spark):
    got = _one(spark, cleaning.positive_integer_text,
               ["411111", "00412345", "0", "000000", "-1", "4.1E5", "12.5", None, " 411111 ", "+5"])
    assert got == [True, True, False, False, False, False, False, False, True, True]


def test_decimal_text(spark):
    got = _one(spark, cleaning.decimal_text, ["12", "1,299.00", "N/A", "-3.5", "", "9.99", "1e3", None, ".5"])
    assert got == [Decimal("12.00"), None, None, Decimal("-3.50"), None, Decimal("9.99"), None, None,
                   Decimal("0.50")]


def test_standard_name_treats_non_ascii_as_separator(spark):
    got = _one(spark, cleaning.standard_name, ["Sutton Bank, N.A.", "ÖSTERMARK", "  ", "acme--bank"])
    assert got == ["SUTTON BANK N A", "STERMARK", None, "ACME BANK"]


def test_card_scheme_prefers_visa(spark):
    df = spark.createDataFrame(
        [("visa", None), ("mc", "MasterCard World"), ("CC", "visa master"), ("PIX", None), ("CC", ""), (None, None)],
        "m string, v string",
    )
    got = [r[0] for r in df.select(cleaning.card_scheme("m", "v")).collect()]
    assert got == ["Visa", "Mastercard", "Visa", "PIX", "Unknown", "Unknown"]


def test_null_sentinels(spark):
    df = spark.createDataFrame([(" 5 ",), ("55",), (None,), ("",)], "x string")
    value, hit = cleaning.null_sentinels("x", ["5"])
    got = [tuple(r) for r in df.select(value, hit).collect()]
    assert got == [(None, True), ("55", False), (None, False), (None, False)]
