"""Sales analytics over the categorised sales table.

All operators are grouped aggregates with partial (map-side) aggregation.
Rankings first aggregate to one row per ranked entity and then rank inside
small groups (products of a shop week, shops of a week) with a group limit,
so no group of raw sales rows is ever gathered on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.calendar import period_start
from larder.functions.parse import QUANTITY_TYPE
from larder.functions.text import clean_text
from larder.operators.scan import bring_together


def _zero():
    return F.lit(0).cast(QUANTITY_TYPE)


def _qty_sum(col: str = "qty_sold"):
    """Sum of non-null quantities, 0 when there are none."""
    return F.coalesce(F.sum(col), _zero()).cast(QUANTITY_TYPE)


def _money_sum(col: str = "revenue"):
    """Sum of non-null amounts, null when every amount is null."""
    return F.sum(col).cast(QUANTITY_TYPE)


def with_week(sales: DataFrame, period: str = "week") -> DataFrame:
    return sales.withColumn("period_start", period_start(F.col("date"), period))


def weekly_sales_by_category(sales: DataFrame) -> DataFrame:
    return with_week(sales).groupBy("shop_code", "period_start", "category").agg(
        _qty_sum().alias("qty_sold"), _money_sum().alias("revenue"), F.count(F.lit(1)).alias("sale_lines")
    )


def daily_product_sales(sales: DataFrame) -> DataFrame:
    return sales.groupBy("shop_code", "date", "product_name").agg(
        _qty_sum().alias("qty_sold"),
        _money_sum().alias("revenue"),
        F.count(F.lit(1)).alias("sale_lines"),
        F.count_if(F.col("transaction_type") == "Refund").cast("bigint").alias("refund_lines"),
    )


def monthly_shop_sales(sales: DataFrame) -> DataFrame:
    refund = F.col("transaction_type") == "Refund"
    return sales.groupBy("shop_code", "year", "month").agg(
        _qty_sum().alias("qty_sold"),
        _money_sum().alias("revenue"),
        F.count_distinct("document_number").alias("documents"),
        F.count_if(refund).cast("bigint").alias("refund_lines"),
        F.coalesce(F.sum(F.when(refund, F.col("revenue"))), _zero()).cast(QUANTITY_TYPE).alias("refund_revenue"),
    )


def sales_by_weekday(sales: DataFrame) -> DataFrame:
    return sales.groupBy("shop_code", "weekday", "category").agg(
        _qty_sum().alias("qty_sold"), F.count_distinct("date").alias("days")
    )


def top_products_weekly(sales: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` best-selling products (trimmed, lower-cased) per shop week."""
    per = (
        with_week(sales)
        .withColumn("product", clean_text(F.col("product_name")))
        .where(F.col("product").isNotNull())
        .groupBy("shop_code", "period_start", "product")
        .agg(_qty_sum().alias("qty_sold"))
    )
    w = Window.partitionBy("shop_code", "period_start").orderBy(F.col("qty_sold").desc(), F.col("product").asc())
    return (
        per.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("shop_code", "period_start", "rank", "product", "qty_sold")
    )


def document_totals(sales: DataFrame) -> DataFrame:
    """Lines, units and revenue per receipt.

    The rows of a receipt are brought together first, so that its distinct
    products and its sums need one shuffle between them.
    """
    receipt = ["shop_code", "document_number"]
    rows = sales.where(F.col("document_number").isNotNull()).select(*receipt, "product_name", "qty_sold", "revenue", "date")
    return (
        bring_together(rows, *receipt)
        .groupBy(*receipt)
        .agg(
            F.count(F.lit(1)).alias("sale_lines"),
            F.count_distinct("product_name").alias("products"),
            _qty_sum().alias("qty_sold"),
            _money_sum().alias("revenue"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def category_share_weekly(sales: DataFrame) -> DataFrame:
    """Share of each category in the shop's weekly units (null quantity is 0).

    Category totals are aggregated first; the shop-week total is a window
    over those few rows per shop week.
    """
    per = (
        with_week(sales)
        .groupBy("shop_code", "period_start", "category")
        .agg(F.coalesce(F.sum(F.coalesce(F.col("qty_sold"), _zero())), _zero()).cast(QUANTITY_TYPE).alias("qty_sold"))
    )
    total = F.sum("qty_sold").over(Window.partitionBy("shop_code", "period_start"))
    return per.withColumn(
        "share", F.when(total != 0, F.col("qty_sold").cast("double") / total.cast("double"))
    )


def chain_weekly_sales(sales: DataFrame) -> DataFrame:
    return with_week(sales).groupBy("period_start", "category").agg(
        _qty_sum().alias("qty_sold"), _money_sum().alias("revenue"), F.count_distinct("shop_code").alias("shops")
    )


def product_unit_prices(sales: DataFrame) -> DataFrame:
    rows = sales.where(
        (F.col("qty_sold") > 0) & F.col("revenue").isNotNull() & F.col("product_name").isNotNull()
    ).withColumn("price", F.col("revenue").cast("double") / F.col("qty_sold").cast("double"))
    return rows.groupBy("shop_code", "product_name", "year", "month").agg(
        F.min("price").alias("min_price"), F.max("price").alias("max_price"), F.count(F.lit(1)).alias("lines")
    )


# HyperLogLog sketch size: 2^14 registers give a relative standard error
# near 0.8%, so estimates land well inside a 5% band; small sets are
# counted exactly by the sketch's list mode.
HLL_LG_K = 14


def approx_weekly_product_count(sales: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Weekly units (exact) and distinct products (sketch) per shop."""
    cleaned = with_week(sales).select(
        "shop_code",
        "period_start",
        F.coalesce(F.col("qty_sold"), _zero()).alias("qty_sold"),
        clean_text(F.col("product_name")).alias("product"),
    )
    return cleaned.groupBy("shop_code", "period_start").agg(
        _qty_sum().alias("total_sold_qty"),
        F.hll_sketch_estimate(F.hll_sketch_agg("product", lg_k)).cast("bigint").alias("product_count_approx"),
    )


def approx_distinct_documents_monthly(sales: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    return sales.groupBy("shop_code", "year", "month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("document_number", lg_k)).cast("bigint").alias("documents_approx"),
        F.count(F.lit(1)).alias("sale_lines"),
    )


def shop_weekly_ranking(sales: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` shops with the highest weekly revenue, per week."""
    per = (
        with_week(sales)
        .groupBy("period_start", "shop_code")
        .agg(_money_sum().alias("revenue"))
        .where(F.col("revenue").isNotNull())
    )
    w = Window.partitionBy("period_start").orderBy(F.col("revenue").desc(), F.col("shop_code").asc())
    return (
        per.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("period_start", "rank", "shop_code", "revenue")
    )
