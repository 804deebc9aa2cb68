"""Consumption from stock counts and deliveries, per interval and per period.

Usage between two consecutive counts of an ingredient is
``previous stock + deliveries received in (previous date, current date] -
current stock``. It may be negative (miscounts, deliveries not yet shelved);
such intervals are flagged and clamped at 0 for averages.

Scale design. A naive plan orders all counts of one shop and ingredient in a
single window and joins every interval with every delivery of the item in a
range. Both put a whole item on one task and the range join is quadratic.
Here the work is split by day instead:

* counts taken on the same day are paired inside a ``(shop, ingredient, day)``
  window;
* the first count of a day pairs with the last count of the previous count
  day, found on a per-item *timeline* that has one row per distinct day
  (count days and delivery days), so its size is bounded by the calendar,
  not by the number of rows;
* deliveries are summed per day first; a running sum on the timeline turns
  "received in (p, d]" into a difference of two cumulative totals, exact in
  decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.calendar import days_between, period_start
from larder.functions.parse import QUANTITY_TYPE

KEY = ["shop_code", "ingredient"]

INTERVAL_COLUMNS = [
    "shop_code",
    "ingredient",
    "previous_count_date",
    "current_count_date",
    "previous_stock",
    "current_stock",
    "days_between_counts",
]

RECEIPT_COLUMNS = [
    "shop_code",
    "ingredient",
    "previous_count_date",
    "current_count_date",
    "previous_stock",
    "current_stock",
    "received_qty_between_counts",
]

CONSUMPTION_COLUMNS = [
    "shop_code",
    "ingredient",
    "period_start",
    "previous_count_date",
    "current_count_date",
    "previous_stock",
    "current_stock",
    "received_qty_between_counts",
    "estimated_consumption",
    "consumption_for_average",
    "days_between_counts",
    "avg_daily_consumption_interval",
    "adjustment_flag",
]

PERIOD_CONSUMPTION_COLUMNS = [
    "shop_code",
    "period_start",
    "ingredient",
    "estimated_consumption",
    "consumption_for_average",
    "avg_daily_consumption",
    "count_intervals",
    "adjustment_count",
]


def _dec(col):
    return col.cast(QUANTITY_TYPE)


def _item_timeline(counts: DataFrame, purchases: DataFrame | None) -> DataFrame:
    """One row per item and distinct day with a count or a delivery.

    Carries, for count days, the last count of the previous count day and the
    deliveries received since that day.
    """
    # Counts and receipts as one stream of dated events, aggregated per
    # item and day in a single shuffle.
    events = counts.select(*KEY, "date", F.col("stock").alias("day_last_stock"), F.lit(None).cast(QUANTITY_TYPE).alias("received"))
    if purchases is not None:
        events = events.unionByName(
            purchases.where(F.col("received_date").isNotNull()).select(
                *KEY,
                F.col("received_date").alias("date"),
                F.lit(None).cast(QUANTITY_TYPE).alias("day_last_stock"),
                F.col("ordered_qty").cast(QUANTITY_TYPE).alias("received"),
            )
        )
    days = events.groupBy(*KEY, "date").agg(
        F.max("day_last_stock").alias("day_last_stock"),
        F.coalesce(F.sum("received"), F.lit(0)).alias("day_received"),
    )
    w_run = Window.partitionBy(*KEY).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_before = Window.partitionBy(*KEY).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    is_count_day = F.col("day_last_stock").isNotNull()
    days = days.withColumn("received_to_date", F.sum("day_received").over(w_run))
    return (
        days.withColumns(
            {
                "prev_count_date": F.last(F.when(is_count_day, F.col("date")), ignorenulls=True).over(w_before),
                "prev_day_last_stock": F.last(F.when(is_count_day, F.col("day_last_stock")), ignorenulls=True).over(w_before),
                "received_at_prev": F.last(F.when(is_count_day, F.col("received_to_date")), ignorenulls=True).over(w_before),
            }
        )
        .where(is_count_day)
        .select(
            *KEY,
            "date",
            "prev_count_date",
            "prev_day_last_stock",
            _dec(F.col("received_to_date") - F.col("received_at_prev")).alias("received_since_prev"),
        )
    )


def receipts_between_counts(counts: DataFrame, purchases: DataFrame | None) -> DataFrame:
    """Pair each count with the item's previous count and credit deliveries.

    Counts are ordered by date, then stock ascending; n counts give n - 1
    rows. ``received_qty_between_counts`` sums ``ordered_qty`` of lines with
    ``previous date < received_date <= current date`` (0 when none), so a
    delivery on a count day belongs to the interval ending that day, and
    deliveries on or before the first count or after the last belong to none.
    Same-day recounts form a one-day interval with no deliveries.
    """
    w_day = Window.partitionBy(*KEY, "date").orderBy("stock")
    within_day = counts.select(*KEY, "date", "stock").withColumns(
        {
            "rank_in_day": F.row_number().over(w_day),
            "prev_stock_in_day": F.lag("stock").over(w_day),
        }
    )
    timeline = _item_timeline(counts, purchases)
    joined = within_day.join(timeline, [*KEY, "date"], "inner")
    first_of_day = F.col("rank_in_day") == 1
    out = joined.where(~first_of_day | F.col("prev_count_date").isNotNull()).select(
        *KEY,
        F.when(first_of_day, F.col("prev_count_date")).otherwise(F.col("date")).alias("previous_count_date"),
        F.col("date").alias("current_count_date"),
        _dec(F.when(first_of_day, F.col("prev_day_last_stock")).otherwise(F.col("prev_stock_in_day"))).alias("previous_stock"),
        _dec(F.col("stock")).alias("current_stock"),
        F.when(first_of_day, F.coalesce(F.col("received_since_prev"), F.lit(0).cast(QUANTITY_TYPE)))
        .otherwise(F.lit(0).cast(QUANTITY_TYPE))
        .cast(QUANTITY_TYPE)
        .alias("received_qty_between_counts"),
    )
    return out


def count_intervals(counts: DataFrame) -> DataFrame:
    """Each count with the item's previous count; n counts give n - 1 rows."""
    return receipts_between_counts(counts, None).select(
        *RECEIPT_COLUMNS[:6],
        days_between(F.col("previous_count_date"), F.col("current_count_date")).alias("days_between_counts"),
    )


def consumption_from_receipts(intervals: DataFrame, period: str = "week") -> DataFrame:
    """Add consumption, the adjustment flag, clamped usage, days and rate.

    An interval is credited wholly to the period its current count falls in.
    """
    est = _dec(F.col("previous_stock") + F.col("received_qty_between_counts") - F.col("current_stock"))
    out = intervals.withColumns(
        {
            "estimated_consumption": est,
            "period_start": period_start(F.col("current_count_date"), period),
            "days_between_counts": days_between(F.col("previous_count_date"), F.col("current_count_date")),
        }
    )
    out = out.withColumns(
        {
            "adjustment_flag": F.col("estimated_consumption") < 0,
            "consumption_for_average": _dec(F.greatest(F.col("estimated_consumption"), F.lit(0))),
        }
    )
    out = out.withColumn(
        "avg_daily_consumption_interval",
        F.col("consumption_for_average").cast("double") / F.col("days_between_counts").cast("double"),
    )
    return out.select(*CONSUMPTION_COLUMNS)


def stock_consumption(counts: DataFrame, purchases: DataFrame, period: str = "week") -> DataFrame:
    """One row per count interval with deliveries and estimated usage."""
    return consumption_from_receipts(receipts_between_counts(counts, purchases), period)


def period_consumption(intervals: DataFrame) -> DataFrame:
    """Per shop, period and ingredient: signed and clamped sums, mean daily
    rate (unweighted mean of interval rates), interval and flagged counts."""
    return intervals.groupBy("shop_code", "period_start", "ingredient").agg(
        _dec(F.sum("estimated_consumption")).alias("estimated_consumption"),
        _dec(F.sum("consumption_for_average")).alias("consumption_for_average"),
        F.avg("avg_daily_consumption_interval").alias("avg_daily_consumption"),
        F.count(F.lit(1)).alias("count_intervals"),
        F.count_if(F.col("adjustment_flag")).cast("bigint").alias("adjustment_count"),
    ).select(*PERIOD_CONSUMPTION_COLUMNS)


def clean_sales_for_periods(sales: DataFrame) -> DataFrame:
    """Sales as the period report uses them: null quantity is 0 and product
    names are compared trimmed and lower-cased."""
    from larder.functions.text import clean_text

    return sales.select(
        "shop_code",
        "date",
        F.coalesce(F.col("qty_sold"), F.lit(0).cast(QUANTITY_TYPE)).alias("qty_sold"),
        clean_text(F.col("product_name")).alias("product"),
    )


def period_sales(sales: DataFrame, period: str = "week") -> DataFrame:
    """Units sold and exact distinct products per shop and period."""
    cleaned = clean_sales_for_periods(sales)
    return cleaned.groupBy("shop_code", period_start(F.col("date"), period).alias("period_start")).agg(
        _dec(F.sum("qty_sold")).alias("total_sold_qty"),
        F.count_distinct("product").alias("product_count"),
    )


def attach_period_sales(consumption: DataFrame, sales_by_period: DataFrame) -> DataFrame:
    """Left join the shop's period sales onto each consumption row.

    Sales totals repeat on every ingredient row of the period, so they must
    not be summed. Periods with sales but no interval give no rows.
    """
    joined = consumption.join(sales_by_period, ["shop_code", "period_start"], "left")
    return joined.select(
        *PERIOD_CONSUMPTION_COLUMNS,
        F.coalesce(F.col("total_sold_qty"), F.lit(0).cast(QUANTITY_TYPE)).alias("total_sold_qty"),
        F.coalesce(F.col("product_count"), F.lit(0).cast("bigint")).alias("product_count"),
    )


def period_report(intervals: DataFrame, sales: DataFrame, period: str = "week") -> DataFrame:
    """Consumption per shop, period and ingredient next to the shop's sales."""
    return attach_period_sales(period_consumption(intervals), period_sales(sales, period))


def sort_period_report(df: DataFrame) -> DataFrame:
    return df.orderBy("shop_code", "period_start", "ingredient")


def adjustment_alerts(report: DataFrame) -> DataFrame:
    """Period rows with at least one negative interval."""
    return report.where(F.col("adjustment_count") > 0)


def stock_reconciliation(counts: DataFrame, purchases: DataFrame, intervals: DataFrame) -> DataFrame:
    """Per item with two or more counts: does the interval usage add up?

    ``balanced`` is true when the summed signed usage equals first stock +
    deliveries received in (first date, last date] - last stock, exactly.
    """
    ends = counts.groupBy(*KEY).agg(
        F.min(F.struct("date", "stock")).alias("first"),
        F.max(F.struct("date", "stock")).alias("last"),
        F.count(F.lit(1)).alias("n"),
    ).where(F.col("n") >= 2)
    ends = ends.select(
        *KEY,
        F.col("first.date").alias("first_date"),
        F.col("first.stock").alias("first_stock"),
        F.col("last.date").alias("last_date"),
        F.col("last.stock").alias("last_stock"),
    )
    received = (
        purchases.where(F.col("received_date").isNotNull())
        .join(ends.select(*KEY, "first_date", "last_date"), KEY, "inner")
        .where((F.col("received_date") > F.col("first_date")) & (F.col("received_date") <= F.col("last_date")))
        .groupBy(*KEY)
        .agg(F.sum("ordered_qty").alias("received"))
    )
    usage = intervals.groupBy(*KEY).agg(F.sum("estimated_consumption").alias("total_consumption"))
    out = ends.join(received, KEY, "left").join(usage, KEY, "left")
    received_col = _dec(F.coalesce(F.col("received"), F.lit(0)))
    total = _dec(F.coalesce(F.col("total_consumption"), F.lit(0)))
    return out.select(
        *KEY,
        _dec(F.col("first_stock")).alias("first_stock"),
        _dec(F.col("last_stock")).alias("last_stock"),
        received_col.alias("received"),
        total.alias("total_consumption"),
        (total == _dec(F.col("first_stock") + received_col - F.col("last_stock"))).alias("balanced"),
    )


def chain_ingredient_consumption(periods: DataFrame) -> DataFrame:
    """Chain-wide consumption per period and ingredient."""
    return periods.groupBy("period_start", "ingredient").agg(
        _dec(F.sum("estimated_consumption")).alias("estimated_consumption"),
        _dec(F.sum("consumption_for_average")).alias("consumption_for_average"),
        F.count(F.lit(1)).alias("shops"),
        F.sum("adjustment_count").cast("bigint").alias("adjustment_count"),
    )


def consumption_week_over_week(periods: DataFrame) -> DataFrame:
    """Clamped usage against the item's previous reported period.

    The window holds one row per reported period of an item, so its size is
    bounded by the calendar.
    """
    w = Window.partitionBy("shop_code", "ingredient").orderBy("period_start")
    prev = F.lag("consumption_for_average").over(w)
    out = periods.select(
        "shop_code",
        "ingredient",
        "period_start",
        "consumption_for_average",
        F.lag("period_start").over(w).alias("previous_period_start"),
        prev.alias("previous_consumption"),
    )
    return out.withColumn("change", _dec(F.col("consumption_for_average") - F.col("previous_consumption")))


def consumption_rate_quantiles(intervals: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of daily rates per ingredient.

    ``percentile_approx`` keeps a bounded sketch per group, so a hot
    ingredient costs no more memory than a rare one; the rank error is at
    most ``1 / accuracy`` of the interval count.
    """
    q = F.percentile_approx("avg_daily_consumption_interval", [0.5, 0.9], accuracy)
    return intervals.groupBy("ingredient").agg(F.count(F.lit(1)).alias("intervals"), q.alias("q")).select(
        "ingredient", "intervals", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def usage_benchmark(periods: DataFrame, units: DataFrame) -> DataFrame:
    """Each shop's usage of an ingredient per unit sold, next to the chain's median.

    ``units`` are the shops' ``daily_units``. Only weeks in which a shop sold
    more than it took back count, for usage and units alike. Every shop weighs
    the same in the median, which is exact: one value per shop is gathered for
    an ingredient. ``usage_ratio`` is null where the median is 0.
    """
    weekly = (
        units.groupBy("shop_code", period_start(F.col("date"), "week").alias("period_start"))
        .agg(_dec(F.sum("units")).alias("units"))
        .where(F.col("units") > 0)
    )
    shops = (
        periods.join(weekly, ["shop_code", "period_start"])
        .groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("weeks"),
            _dec(F.sum("consumption_for_average")).alias("consumption"),
            _dec(F.sum("units")).alias("units_sold"),
        )
        .withColumn("usage_per_unit", F.col("consumption").cast("double") / F.col("units_sold").cast("double"))
    )
    chain = shops.groupBy("ingredient").agg(F.count(F.lit(1)).alias("shops"), F.median("usage_per_unit").alias("chain_median"))
    ratio = F.when(F.col("chain_median") != 0, F.col("usage_per_unit") / F.col("chain_median"))
    return shops.join(chain, "ingredient").select(
        *KEY, "weeks", "consumption", "units_sold", "usage_per_unit", "shops", "chain_median", ratio.alias("usage_ratio")
    )
