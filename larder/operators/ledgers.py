"""Typed loaders for the stock count and purchase ledgers.

Both ledgers hold text exactly as typed. The loaders normalise ingredient
names, parse numbers and dates, and either drop a row (stock counts) or
replace a bad value (purchase lines). Companion operators list what was
dropped or replaced, with the first reason, so nothing disappears silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.parse import parse_date, parse_number
from larder.functions.text import clean_text

STOCK_COLUMNS = ["shop_code", "ingredient", "stock", "date"]
PURCHASE_COLUMNS = ["shop_code", "date", "ingredient", "ordered_qty", "expected_delivery", "received_date"]


def _typed_stock(raw: DataFrame) -> DataFrame:
    return raw.select(
        "shop_code",
        clean_text(F.col("ingredient")).alias("ingredient"),
        parse_number(F.col("stock")).alias("stock"),
        parse_date(F.col("date")).alias("date"),
    )


def clean_stock_counts(raw: DataFrame) -> DataFrame:
    """Typed counts ``shop_code, ingredient, stock, date``.

    A row is kept only when its ingredient is present, its stock is a plain
    number and its date is a real ``M/d/yyyy`` or ``yyyy-MM-dd`` day. A blank
    count is dropped rather than zeroed, so the interval spans the gap.
    Repeated rows stay repeated.
    """
    typed = _typed_stock(raw)
    return typed.where(F.col("ingredient").isNotNull() & F.col("stock").isNotNull() & F.col("date").isNotNull())


def stock_count_rejects(raw: DataFrame) -> DataFrame:
    """Raw count rows that ``clean_stock_counts`` drops, with the first reason."""
    reason = (
        F.when(F.col("ingredient").isNull(), F.lit("missing_ingredient"))
        .when(parse_number(F.col("stock")).isNull(), F.lit("bad_stock"))
        .when(parse_date(F.col("date")).isNull(), F.lit("bad_date"))
    )
    return raw.select(*STOCK_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


def clean_purchase_lines(raw: DataFrame) -> DataFrame:
    """Typed purchase lines.

    Only a missing ingredient drops a row. A bad quantity becomes 0 and a bad
    date null; a null ``received_date`` means the order is still open, whatever
    the raw text said (``pending``, ``TBD`` or an impossible date).
    """
    return raw.where(F.col("ingredient").isNotNull()).select(
        "shop_code",
        parse_date(F.col("date")).alias("date"),
        clean_text(F.col("ingredient")).alias("ingredient"),
        F.coalesce(parse_number(F.col("ordered_qty")), F.lit(0).cast("decimal(18,4)")).alias("ordered_qty"),
        parse_date(F.col("expected_delivery")).alias("expected_delivery"),
        parse_date(F.col("received_date")).alias("received_date"),
    )


def purchase_line_issues(raw: DataFrame) -> DataFrame:
    """Raw purchase lines dropped or changed while loading, with the first issue."""
    issue = (
        F.when(F.col("ingredient").isNull(), F.lit("missing_ingredient"))
        .when(parse_number(F.col("ordered_qty")).isNull(), F.lit("bad_qty"))
        .when(parse_date(F.col("date")).isNull(), F.lit("bad_order_date"))
        .when(parse_date(F.col("expected_delivery")).isNull(), F.lit("bad_expected_delivery"))
        .when(
            F.col("received_date").isNotNull() & parse_date(F.col("received_date")).isNull(),
            F.lit("bad_received_date"),
        )
    )
    return raw.select(*PURCHASE_COLUMNS, issue.alias("issue")).where(F.col("issue").isNotNull())


def normalize_policy(policy: DataFrame) -> DataFrame:
    """Stock policy with ingredient names normalised like the ledgers."""
    return policy.select(
        "shop_code",
        clean_text(F.col("ingredient")).alias("ingredient"),
        F.col("required_stock").cast("decimal(18,4)").alias("required_stock"),
        F.col("order_multiple").cast("decimal(18,4)").alias("order_multiple"),
    )
