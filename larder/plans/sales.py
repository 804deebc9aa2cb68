"""Sales jobs over a folder holding ``report_lines`` and ``category_keywords``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from larder.functions.categories import load_rules
from larder.operators import baskets, forecast, reports
from larder.operators import sales as ops
from larder.operators.consumption import period_sales as _period_sales
from larder.operators.joins import materialize
from larder.plans.storage import save
from larder.sources import tables

SALES_SCHEMA = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("qty_sold", T.DecimalType(18, 4)),
        T.StructField("revenue", T.DecimalType(18, 4)),
        T.StructField("date", T.DateType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("weekday", T.StringType()),
        T.StructField("document_number", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("shop_code", T.StringType()),
    ]
)


def rules(spark: SparkSession, folder: str):
    return load_rules(tables.category_keywords(spark, folder))


def lines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.report_lines(spark, folder)


def flatten_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    rows, _ = reports.flatten_sales_report(lines(spark, folder), rules(spark, folder))
    return rows


def sales(spark: SparkSession, folder: str) -> DataFrame:
    """The deduplicated sales table as a lazy plan (no checks, no writes)."""
    table, _ = reports.combine_sales_reports(lines(spark, folder), rules(spark, folder))
    return table


def sales_or_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, or an empty table with the same columns when no export is usable."""
    table, status = reports.combine_sales_reports(lines(spark, folder), rules(spark, folder))
    try:
        reports.require_accepted(status)
    except ValueError:
        return spark.createDataFrame([], SALES_SCHEMA)
    return table


def sales_ingest_audit(spark: SparkSession, folder: str) -> DataFrame:
    _, status = reports.combine_sales_reports(lines(spark, folder), rules(spark, folder))
    return status.select(*reports.AUDIT_COLUMNS)


def combine_sales_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The ingestion job: audit every export, fail when none is usable, then
    overwrite the sales table and the audit table and return the sales."""
    table, status = reports.combine_sales_reports(lines(spark, folder), rules(spark, folder))
    audit = save(spark, status.select(*reports.AUDIT_COLUMNS, "landed_at"), "sales_ingest_audit")
    reports.require_accepted(audit)
    return save(spark, table, "sales")


def newest_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales that count every shop day once; the combined table is written first, as it is read twice."""
    table, status = reports.combine_sales_reports(lines(spark, folder), rules(spark, folder))
    return reports.newest_per_shop_day(materialize(table, "sales"), status)


def sales_without_reexports(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite and return the sales table in which overlapping exports count once."""
    return save(spark, newest_sales(spark, folder), "sales_without_reexports")


def report_header_lines(spark: SparkSession, folder: str) -> DataFrame:
    return reports.header_lines(lines(spark, folder)).select(
        "file_name", "header_line_no", "header_columns", "preamble_lines"
    ).withColumnRenamed("file_name", "source_file")


def product_categories(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_categories(lines(spark, folder), rules(spark, folder))


def report_subtotal_check(spark: SparkSession, folder: str) -> DataFrame:
    return reports.subtotal_check(lines(spark, folder))


def report_unparsed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return reports.unparsed_lines(lines(spark, folder))


def sales_duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    return reports.duplicate_sale_lines(lines(spark, folder), rules(spark, folder))


def overlapping_exports(spark: SparkSession, folder: str) -> DataFrame:
    return reports.overlapping_exports(sales(spark, folder))


def unknown_category_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.unknown_category_sales(sales(spark, folder))


def export_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    table, status = reports.combine_sales_reports(lines(spark, folder), rules(spark, folder))
    return reports.export_file_summary(table, status)


def sales_preview_first10(spark: SparkSession, folder: str) -> DataFrame:
    return reports.preview_sales(sales(spark, folder), 10).select(
        "category",
        "product_name",
        "qty_sold",
        "revenue",
        "date",
        "document_number",
        "transaction_type",
        "source_file",
        "shop_code",
    )


def period_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _period_sales(sales(spark, folder))


def weekly_sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return ops.weekly_sales_by_category(sales(spark, folder))


def daily_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    return ops.daily_product_sales(sales(spark, folder))


def monthly_shop_sales(spark: SparkSession, folder: str) -> DataFrame:
    return ops.monthly_shop_sales(sales(spark, folder))


def sales_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return ops.sales_by_weekday(sales(spark, folder))


def top_products_weekly(spark: SparkSession, folder: str) -> DataFrame:
    return ops.top_products_weekly(sales(spark, folder))


def document_totals(spark: SparkSession, folder: str) -> DataFrame:
    return ops.document_totals(sales(spark, folder))


def category_share_weekly(spark: SparkSession, folder: str) -> DataFrame:
    return ops.category_share_weekly(sales(spark, folder))


def chain_weekly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return ops.chain_weekly_sales(sales(spark, folder))


def product_unit_prices(spark: SparkSession, folder: str) -> DataFrame:
    return ops.product_unit_prices(sales(spark, folder))


def approx_weekly_product_count(spark: SparkSession, folder: str) -> DataFrame:
    return ops.approx_weekly_product_count(sales(spark, folder))


def approx_distinct_documents_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return ops.approx_distinct_documents_monthly(sales(spark, folder))


def shop_weekly_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return ops.shop_weekly_ranking(sales(spark, folder))


def product_pair_counts_bounded(spark: SparkSession, folder: str) -> DataFrame:
    """How many receipts of each shop hold both of two products, for all pairs."""
    return baskets.product_pair_counts(sales(spark, folder))


def basket_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which products draw which others onto the same receipt across the chain."""
    return baskets.basket_rules(sales(spark, folder))


def daily_sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each shop's units per day for the next four weeks, and a test over the last four."""
    return forecast.forecast_daily_units(materialize(forecast.daily_units(newest_sales(spark, folder)), "daily-units"))
