"""Named Parquet tables in a folder, and column checks.

A folder holds one ``<name>.parquet`` per table. Readers select only the
columns an operator needs, so Parquet column pruning and filter pushdown
reach the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


#: The columns that jobs use of each table; tables may have more.
TABLE_COLUMNS = {
    "report_lines": ("file_name", "line_no", "line", "shop_code", "landed_at"),
    "stock_counts": ("shop_code", "ingredient", "stock", "date"),
    "purchase_lines": ("shop_code", "date", "ingredient", "ordered_qty", "expected_delivery", "received_date"),
    "stock_policy": ("shop_code", "ingredient", "required_stock", "order_multiple"),
    "category_keywords": ("rule_no", "match_kind", "keyword", "category"),
}


def read_table(spark: SparkSession, folder: str, name: str, optional: Iterable[str] = ()) -> DataFrame:
    """The declared columns of table ``name``; absent ``optional`` ones are null text."""
    path = table_path(folder, name)
    table = spark.read.parquet(path)
    table = table.withColumns({c: F.lit(None).cast("string") for c in set(optional).difference(table.columns)})
    absent = set(TABLE_COLUMNS[name]).difference(table.columns)
    if absent:
        raise ValueError(f"{path} has no {', '.join(sorted(absent))}; it has {', '.join(table.columns)}")
    return table.select(*TABLE_COLUMNS[name])


def report_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "report_lines")


def stock_counts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stock_counts")


def purchase_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase lines; without a ``received_date`` column every line is unreceived."""
    return read_table(spark, folder, "purchase_lines", optional=["received_date"])


def stock_policy(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stock_policy")


def category_keywords(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "category_keywords")
