"""Edge values of the column helpers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from arbiscope import functions as AF


def one(spark, expr, value, ddl="x string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("y")).first()["y"]


@pytest.mark.parametrize("text,expected", [
    ("A (x) B (FT) C", "A  C"), ("Alpha (Field-Tested)", "Alpha "), ("No parens", "No parens"),
    ("Open ( only", "Open ( only"), (None, None),
])
def test_name_strip_parens(spark, text, expected):
    assert one(spark, AF.name_strip_parens(F.col("x")), text) == expected


@pytest.mark.parametrize("text,expected", [("A (x) B (FT) C", "A "), ("Plain", "Plain"), (None, None)])
def test_name_cut_at_paren(spark, text, expected):
    assert one(spark, AF.name_cut_at_paren(F.col("x")), text) == expected


def test_strip_matches_python(spark):
    samples = ["  a b  ", "\ta\n", " x　", "", "   ", "x"]
    df = spark.createDataFrame([(s,) for s in samples], "x string")
    got = [r["y"] for r in df.select(AF.strip(F.col("x")).alias("y")).collect()]
    assert got == [s.strip() for s in samples]


@pytest.mark.parametrize("label,code", [
    ("Factory New", "FN"), ("Minimal Wear", "MW"), ("Field-Tested", "FT"), ("Well-Worn", "WW"),
    ("Battle-Scarred", "BS"), ("Other", "Other"), ("", ""),
])
def test_quality_from_english(spark, label, code):
    assert one(spark, AF.quality_from_english(F.col("x")), label) == code


@pytest.mark.parametrize("label,code", [
    ("Прямо с завода", "FN"), ("Немного поношенное", "MW"), ("После полевых испытаний", "FT"),
    ("Поношенное", "WW"), ("Закаленное в боях", "BS"), ("Other", ""), ("Поношенное ", ""),
    ("ПОНОШЕННОЕ", ""), (None, ""),
])
def test_quality_from_russian(spark, label, code):
    assert one(spark, AF.quality_from_russian(F.col("x")), label) == code


@pytest.mark.parametrize("text,value", [
    ("12.5", 12.5), (" 12.5 ", 12.5), ("-3", -3.0), ("+4.25", 4.25), ("High Grade Key", None),
    ("9.999.00", None), ("99.000.00", None), ("1,05", None), ("NaN", None), ("inf", None),
    ("1e3", None), ("", None), (None, None), (".5", None), ("5.", None),
])
def test_parse_plain_decimal(spark, text, value):
    assert one(spark, AF.parse_plain_decimal(F.col("x")), text) == value


@pytest.mark.parametrize("text,value", [("$1,234.50", 1234.5), ("$7", 7.0), ("No Market Price", None)])
def test_parse_money(spark, text, value):
    assert one(spark, AF.parse_money(F.col("x")), text) == value


@pytest.mark.parametrize("x", [2.675, 0.125, 1.005, 0.375, 1234.565, 10.0, 0.0, 154.49999999])
def test_round2_matches_python(spark, x):
    assert one(spark, AF.round2(F.col("x")), x, "x double") == round(x, 2)


@pytest.mark.parametrize("x", [2.67455, 0.12345, 1.23456789, 100.0, 105.00005])
def test_round4_matches_python(spark, x):
    assert one(spark, AF.round4(F.col("x")), x, "x double") == round(x, 4)


def test_price_arithmetic(spark):
    df = spark.createDataFrame([(10000.0, 10, 2.5, 3, 60.0)], "minor double, fee1 int, usd double, fee2 int, rate double")
    row = df.select(
        AF.price_from_minor_units(F.col("minor"), AF.fee_fraction(F.col("fee1"))).alias("a"),
        AF.price_from_minor_units(F.col("minor"), AF.legacy_fee_fraction(F.col("fee1"), F.lit("dump"))).alias("b"),
        AF.price_with_fee_and_fx(F.col("usd"), AF.fee_fraction(F.col("fee2")), F.col("rate")).alias("c"),
        AF.price_with_fee_and_fx(F.lit(2.675), F.lit(0.0), F.lit(1.0)).alias("d"),
    ).first()
    assert (row["a"], row["b"], row["c"], row["d"]) == (110.0, 100.0, 154.5, 2.67)


@pytest.mark.parametrize("p2,profit", [(115.0, 14), (130.0, 30), (140.0, 39), (251.0, 150)])
def test_profit_truncates_in_doubles(spark, p2, profit):
    assert one(spark, AF.profit_percent(F.lit(100.0), F.col("x")), p2, "x double") == profit


def test_profit_of_zero_price_is_null(spark):
    assert one(spark, AF.profit_percent(F.lit(0.0), F.col("x")), 10.0, "x double") is None


@pytest.mark.parametrize("price,suggested,label", [
    (7.0, 8.0, "12% OFF"), (7.0, 7.0, ""), (7.0, None, ""), (8.0, 7.0, ""), (7.0, 0.0, ""),
    (3.0, 4.0, "25% OFF"),
])
def test_discount_label(spark, price, suggested, label):
    df = spark.createDataFrame([(price, suggested)], "p double, s double")
    assert df.select(AF.discount_label(F.col("p"), F.col("s")).alias("y")).first()["y"] == label


def test_wear_and_breaks(spark):
    assert one(spark, AF.strip_wear_label(F.col("x")), "  Wear: 21.5% ") == "21.5%"
    assert one(spark, AF.strip_line_breaks(F.col("x")), " a\r\nb ") == " ab "


def test_defaults(spark):
    df = spark.createDataFrame([(None,), ("",), (" ",), ("Other",)], "x string")
    q = [r["y"] for r in df.select(AF.default_quality(F.col("x")).alias("y")).collect()]
    u = [r["y"] for r in df.select(AF.default_url(F.col("x")).alias("y")).collect()]
    assert q == ["--", "--", " ", "Other"]
    assert u == ["--", "", " ", "Other"]


def test_format_elapsed(spark):
    assert one(spark, AF.format_elapsed(F.col("x")), 3725, "x long") == "1:02:05"
    assert one(spark, AF.format_elapsed(F.col("x")), 90061, "x long") == "25:01:01"
