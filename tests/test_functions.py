from decimal import Decimal

import datetime as dt
import pytest
from pyspark.sql import functions as F

from larder.functions.calendar import period_start, weekday_name
from larder.functions.categories import CategoryRule, classify_product, display_name
from larder.functions.parse import parse_currency, parse_date, parse_number
from larder.functions.text import clean_text

RULES = [
    CategoryRule(1, "null", None, "Unknown"),
    CategoryRule(2, "prefix", "$", "Topping"),
    CategoryRule(3, "contains", "extra soup", "Topping"),
    CategoryRule(4, "contains", "tea", "Drink"),
    CategoryRule(5, "contains", "ice cream", "Dessert"),
    CategoryRule(6, "contains", "karaage", "Side"),
    CategoryRule(7, "contains", "don", "Side"),
    CategoryRule(8, "contains", "chicken", "Main"),
    CategoryRule(9, "contains", None, "Main"),
    CategoryRule(10, "any", None, "Other"),
]


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text,expected",
    [("12", Decimal("12")), (" 2.5 ", Decimal("2.5")), ("-1", Decimal("-1")), (".5", Decimal("0.5")),
     ("1,200", None), ("12 cs", None), ("N/A", None), ("-", None), ("", None), (None, None), ("1e3", None),
     (" 3 ", Decimal("3"))],
)
def test_parse_number(spark, text, expected):
    assert one(spark, parse_number, text) == expected


@pytest.mark.parametrize(
    "text,expected",
    [("$1.00", Decimal("1")), ('$1,200.50', Decimal("1200.5")), ("-$5.00", Decimal("-5")),
     ("($2.00)", None), (" $12.00", Decimal("12")), (None, None)],
)
def test_parse_currency(spark, text, expected):
    assert one(spark, parse_currency, text) == expected


@pytest.mark.parametrize(
    "text,expected",
    [("2/1/2026", dt.date(2026, 2, 1)), ("02/05/2026", dt.date(2026, 2, 5)), ("2026-01-05", dt.date(2026, 1, 5)),
     ("2/30/2026", None), ("13/1/2026", None), ("not a date", None), ("#ERROR", None), ("2026-1-5", None),
     ("2/5/20266", None), ("pending", None), (None, None)],
)
def test_parse_date(spark, text, expected):
    assert one(spark, parse_date, text) == expected


def test_clean_text(spark):
    assert one(spark, clean_text, "  Soft  Eggs ") == "soft  eggs"
    assert one(spark, clean_text, "   ") == ""
    assert one(spark, clean_text, None) is None


@pytest.mark.parametrize(
    "name,category",
    [(None, "Unknown"), ("$Egg", "Topping"), (" $Egg", "Topping"), ("Steak Bowl", "Drink"),
     ("Green Tea Ice Cream", "Drink"), ("Chicken Karaage", "Side"), ("Udon", "Side"), ("EXTRA SOUP", "Topping"),
     ("Plain Water Bottle", "Other")],
)
def test_classify_first_matching_rule(spark, name, category):
    assert one(spark, lambda c: classify_product(c, RULES), name) == category


@pytest.mark.parametrize("name,shown", [("$Egg ", "Egg"), (" $Egg", "$Egg"), ("Miso  ", "Miso"), (None, None)])
def test_display_name(spark, name, shown):
    assert one(spark, display_name, name) == shown


def test_calendar(spark):
    d = spark.createDataFrame([(dt.date(2026, 4, 26),)], "d date")
    row = d.select(weekday_name(F.col("d")).alias("w"), period_start(F.col("d")).alias("p"),
                   period_start(F.col("d"), "month").alias("m")).first()
    assert row["w"] == "Sunday"
    assert row["p"] == dt.date(2026, 4, 20)
    assert row["m"] == dt.date(2026, 4, 1)
