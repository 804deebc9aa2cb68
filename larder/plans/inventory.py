"""Inventory jobs over a folder holding ``stock_counts``, ``purchase_lines``
and ``stock_policy`` (plus the report tables for the period report).

Jobs whose result other teams read as a table overwrite that table and return
it. The plans they are made of (``counts``, ``purchases``, ``intervals``,
``report``, ``suggestions``) write nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators import consumption as cons
from larder.operators import item_days, ledgers
from larder.operators import replenishment as repl
from larder.operators.forecast import daily_units
from larder.plans.storage import save
from larder.sources import tables


def counts(spark: SparkSession, folder: str) -> DataFrame:
    return ledgers.clean_stock_counts(tables.stock_counts(spark, folder))


def purchases(spark: SparkSession, folder: str) -> DataFrame:
    return ledgers.clean_purchase_lines(tables.purchase_lines(spark, folder))


def policy(spark: SparkSession, folder: str) -> DataFrame:
    return ledgers.normalize_policy(tables.stock_policy(spark, folder))


def clean_stock_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the typed count table, and the quarantine of dropped rows with their reasons."""
    save(spark, stock_count_rejects(spark, folder), "stock_count_rejects")
    return save(spark, counts(spark, folder), "stock_counts")


def stock_count_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return ledgers.stock_count_rejects(tables.stock_counts(spark, folder))


def clean_purchase_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the typed purchase table."""
    return save(spark, purchases(spark, folder), "purchase_lines")


def purchase_line_issues(spark: SparkSession, folder: str) -> DataFrame:
    return ledgers.purchase_line_issues(tables.purchase_lines(spark, folder))


def count_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return cons.count_intervals(counts(spark, folder))


def receipts_between_counts(spark: SparkSession, folder: str) -> DataFrame:
    return cons.receipts_between_counts(counts(spark, folder), purchases(spark, folder))


def intervals(spark: SparkSession, folder: str, period: str = "week") -> DataFrame:
    return cons.stock_consumption(counts(spark, folder), purchases(spark, folder), period)


def stock_consumption(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the interval table."""
    return save(spark, intervals(spark, folder), "stock_consumption")


def period_consumption(spark: SparkSession, folder: str, period: str = "week") -> DataFrame:
    return cons.period_consumption(intervals(spark, folder, period))


def stock_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    c, p = counts(spark, folder), purchases(spark, folder)
    return cons.stock_reconciliation(c, p, cons.stock_consumption(c, p))


def rolling_recent_consumption(spark: SparkSession, folder: str, n: int = 4) -> DataFrame:
    return repl.rolling_recent_consumption(period_consumption(spark, folder), n)


def chain_ingredient_consumption(spark: SparkSession, folder: str) -> DataFrame:
    return cons.chain_ingredient_consumption(period_consumption(spark, folder))


def consumption_week_over_week(spark: SparkSession, folder: str) -> DataFrame:
    return cons.consumption_week_over_week(period_consumption(spark, folder))


def approx_consumption_rate_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return cons.consumption_rate_quantiles(intervals(spark, folder))


def latest_stock(spark: SparkSession, folder: str) -> DataFrame:
    return repl.latest_stock(counts(spark, folder))


def pending_orders(spark: SparkSession, folder: str) -> DataFrame:
    return repl.pending_orders(purchases(spark, folder))


def pending_summary(spark: SparkSession, folder: str) -> DataFrame:
    return repl.pending_summary(repl.pending_orders(purchases(spark, folder)))


def same_day_counts(spark: SparkSession, folder: str) -> DataFrame:
    return repl.same_day_counts(counts(spark, folder))


def count_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return repl.count_coverage(counts(spark, folder))


def stale_counts(spark: SparkSession, folder: str, max_age_days: int = 14) -> DataFrame:
    return repl.stale_counts(repl.latest_stock(counts(spark, folder)), max_age_days)


def purchase_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    return repl.purchase_lead_times(purchases(spark, folder))


def overdue_orders(spark: SparkSession, folder: str) -> DataFrame:
    return repl.overdue_orders(repl.pending_orders(purchases(spark, folder)), counts(spark, folder))


def receipts_after_last_count(spark: SparkSession, folder: str) -> DataFrame:
    return repl.receipts_after_last_count(purchases(spark, folder), repl.latest_stock(counts(spark, folder)))


def recent_periods(spark: SparkSession, folder: str, n: int = 4) -> DataFrame:
    return repl.recent_periods(period_consumption(spark, folder), n)


def recent_consumption(spark: SparkSession, folder: str, n: int = 4) -> DataFrame:
    periods = period_consumption(spark, folder)
    return repl.recent_consumption(periods, repl.recent_periods(periods, n))


def suggestions(spark: SparkSession, folder: str, n: int = 4) -> DataFrame:
    c, p = counts(spark, folder), purchases(spark, folder)
    periods = cons.period_consumption(cons.stock_consumption(c, p))
    return repl.order_suggestion(policy(spark, folder), c, p, periods, n)


def order_suggestion(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the order suggestion table."""
    return save(spark, suggestions(spark, folder), "order_suggestion")


def order_suggestion_top30(spark: SparkSession, folder: str) -> DataFrame:
    return repl.top_suggestions_per_shop(suggestions(spark, folder), 30)


def uncounted_policy_items(spark: SparkSession, folder: str) -> DataFrame:
    return repl.uncounted_policy_items(policy(spark, folder), counts(spark, folder))


def unpolicied_items(spark: SparkSession, folder: str) -> DataFrame:
    return repl.unpolicied_items(policy(spark, folder), counts(spark, folder))


def chain_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    return repl.chain_order_totals(suggestions(spark, folder))


def stock_days_of_cover(spark: SparkSession, folder: str) -> DataFrame:
    return repl.stock_days_of_cover(suggestions(spark, folder))


def report(spark: SparkSession, folder: str, period: str = "week") -> DataFrame:
    from larder.plans.sales import sales_or_empty

    return cons.period_report(intervals(spark, folder, period), sales_or_empty(spark, folder), period)


def period_report(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the period report and adjustment alert tables; the report is returned in order."""
    table = save(spark, report(spark, folder), "period_report")
    save(spark, cons.adjustment_alerts(table), "adjustment_alerts")
    return cons.sort_period_report(table)


def period_report_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return cons.sort_period_report(report(spark, folder, "month"))


def adjustment_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return cons.adjustment_alerts(report(spark, folder))


def stockout_spells(spark: SparkSession, folder: str) -> DataFrame:
    """When each ingredient ran out, for how long, and what was on order then."""
    return item_days.stockout_spells(counts(spark, folder), purchases(spark, folder))


def placed_orders_vs_policy(spark: SparkSession, folder: str) -> DataFrame:
    """Every order next to what the order rule would have suggested that day."""
    return item_days.placed_orders_vs_policy(purchases(spark, folder), counts(spark, folder), policy(spark, folder))


def ingredient_usage_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Each shop's ingredient usage per unit sold, compared with the chain's median."""
    from larder.plans.sales import newest_sales

    units = daily_units(newest_sales(spark, folder))
    return cons.usage_benchmark(period_consumption(spark, folder), units)
