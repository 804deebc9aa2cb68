"""Replenishment: latest stock, open orders, recent usage and the order rule.

The order quantity depends only on the target, the stock on hand and the
quantity on order: ``max(required - (current + pending), 0)`` rounded up to
the pack size. Recent consumption is reported next to it for review but
never changes the quantity.

Every per-item input is aggregated before it is joined to the policy, so the
joins see one row per shop and ingredient on each side and hot items cannot
skew them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.orders import order_status, round_up_to_multiple, shortfall
from larder.functions.parse import QUANTITY_TYPE

KEY = ["shop_code", "ingredient"]

SUGGESTION_COLUMNS = [
    "shop_code",
    "ingredient",
    "order_status",
    "suggested_order_qty",
    "current_stock",
    "pending_order_qty",
    "effective_stock",
    "required_stock",
    "raw_order_suggestion",
    "avg_daily_consumption",
    "avg_period_consumption",
    "total_recent_consumption",
    "periods_used",
    "stock_count_date",
    "next_expected_delivery",
    "adjustment_count_recent",
    "order_multiple",
]



def _zero():
    return F.lit(0).cast(QUANTITY_TYPE)


def latest_stock(counts: DataFrame) -> DataFrame:
    """Newest count per item, however old.

    Counts on the same day are ordered by stock ascending and the last wins,
    so the largest value of the latest day is taken. ``max`` over a struct is
    a partial aggregate: no item is ever gathered on one task.
    """
    return counts.groupBy(*KEY).agg(F.max(F.struct("date", "stock")).alias("m")).select(
        *KEY,
        F.col("m.stock").cast(QUANTITY_TYPE).alias("current_stock"),
        F.col("m.date").alias("stock_count_date"),
    )


def pending_orders(purchases: DataFrame) -> DataFrame:
    """Open lines: no received date, however overdue."""
    return purchases.where(F.col("received_date").isNull()).select(
        "shop_code", "date", "ingredient", "ordered_qty", "expected_delivery"
    )


def pending_summary(pending: DataFrame) -> DataFrame:
    """Quantity on order and the earliest non-null expected delivery per item."""
    return pending.groupBy(*KEY).agg(
        F.sum("ordered_qty").cast(QUANTITY_TYPE).alias("pending_order_qty"),
        F.min("expected_delivery").alias("next_expected_delivery"),
    )


def recent_periods(periods: DataFrame, n: int = 4) -> DataFrame:
    """The ``n`` latest periods each shop has consumption for, any item.

    The window runs over distinct periods of a shop, so its size is bounded
    by the calendar. ``recency`` is 1 for the latest period.
    """
    distinct = periods.select("shop_code", "period_start").distinct()
    w = Window.partitionBy("shop_code").orderBy(F.col("period_start").desc())
    return distinct.withColumn("recency", F.row_number().over(w)).where(F.col("recency") <= n)


def recent_consumption(periods: DataFrame, recent: DataFrame) -> DataFrame:
    """Consumption averages per item over its shop's recent periods.

    Means divide by the periods the item has in that window, not by ``n``.
    """
    rows = periods.join(recent.select("shop_code", "period_start"), ["shop_code", "period_start"], "left_semi")
    return rows.groupBy(*KEY).agg(
        F.avg("avg_daily_consumption").alias("avg_daily_consumption"),
        F.avg(F.col("consumption_for_average").cast("double")).alias("avg_period_consumption"),
        F.sum("consumption_for_average").cast(QUANTITY_TYPE).alias("total_recent_consumption"),
        F.count_distinct("period_start").alias("periods_used"),
        F.sum("adjustment_count").cast("bigint").alias("adjustment_count_recent"),
    )


def rolling_recent_consumption(periods: DataFrame, n: int = 4) -> DataFrame:
    """For every shop period p, item averages over the shop's n latest periods <= p.

    A window is named by its last period. An item row of period p lies in
    the windows ending at p and at the shop's next n - 1 periods, found with
    ``lead`` over the shop's distinct periods (a calendar-bounded window).
    Each row is copied to at most ``n`` windows and then aggregated, so the
    work is linear in the input.
    """
    shop_periods = periods.select("shop_code", "period_start").distinct()
    w = Window.partitionBy("shop_code").orderBy("period_start")
    # Each item row belongs to the windows ending at its own period and at
    # the next n - 1 shop periods; list them explicitly to keep an equi-join.
    ahead = shop_periods.select(
        "shop_code",
        "period_start",
        F.array(
            F.col("period_start"), *[F.lead("period_start", k).over(w) for k in range(1, n)]
        ).alias("ends"),
    )
    rows = periods.join(ahead, ["shop_code", "period_start"], "inner").select(
        "shop_code",
        "ingredient",
        "consumption_for_average",
        "avg_daily_consumption",
        F.explode("ends").alias("window_end"),
    ).where(F.col("window_end").isNotNull())
    return rows.groupBy("shop_code", F.col("window_end").alias("period_start"), "ingredient").agg(
        F.avg(F.col("consumption_for_average").cast("double")).alias("avg_period_consumption"),
        F.avg("avg_daily_consumption").alias("avg_daily_consumption"),
        F.count(F.lit(1)).alias("periods_used"),
    )


def join_policy(policy: DataFrame, latest: DataFrame, pending: DataFrame, recent: DataFrame) -> DataFrame:
    """Left join the per-item inputs to the policy; every policy row stays once."""
    return policy.join(latest, KEY, "left").join(pending, KEY, "left").join(recent, KEY, "left")


def decide_orders(joined: DataFrame) -> DataFrame:
    """Fill missing measures and apply the order rule."""
    filled = joined.withColumns(
        {
            "current_stock": F.coalesce(F.col("current_stock"), _zero()),
            "pending_order_qty": F.coalesce(F.col("pending_order_qty"), _zero()),
            "avg_daily_consumption": F.coalesce(F.col("avg_daily_consumption"), F.lit(0.0)),
            "avg_period_consumption": F.coalesce(F.col("avg_period_consumption"), F.lit(0.0)),
            "total_recent_consumption": F.coalesce(F.col("total_recent_consumption"), _zero()),
            "periods_used": F.coalesce(F.col("periods_used"), F.lit(0)).cast("bigint"),
            "adjustment_count_recent": F.coalesce(F.col("adjustment_count_recent"), F.lit(0)).cast("bigint"),
            "order_multiple": F.coalesce(F.col("order_multiple"), F.lit(1)).cast(QUANTITY_TYPE),
        }
    )
    filled = filled.withColumn(
        "effective_stock", (F.col("current_stock") + F.col("pending_order_qty")).cast(QUANTITY_TYPE)
    )
    filled = filled.withColumn("raw_order_suggestion", shortfall(F.col("required_stock"), F.col("effective_stock")))
    filled = filled.withColumn(
        "suggested_order_qty", round_up_to_multiple(F.col("raw_order_suggestion"), F.col("order_multiple"))
    )
    filled = filled.withColumn("order_status", order_status(F.col("suggested_order_qty")))
    return filled.select(*SUGGESTION_COLUMNS)


def order_suggestion(policy: DataFrame, counts: DataFrame, purchases: DataFrame, periods: DataFrame, n: int = 4) -> DataFrame:
    """One replenishment decision per policy row.

    ``policy`` must already be normalised (``larder.operators.ledgers.normalize_policy``).
    """
    latest = latest_stock(counts)
    pending = pending_summary(pending_orders(purchases))
    recent = recent_consumption(periods, recent_periods(periods, n))
    return decide_orders(join_policy(policy, latest, pending, recent))


def sort_suggestions(df: DataFrame) -> DataFrame:
    """Review order: ``OK`` before ``Order``, larger orders first, then by key."""
    return df.orderBy("order_status", F.col("suggested_order_qty").desc(), "shop_code", "ingredient")


def top_suggestions_per_shop(suggestions: DataFrame, n: int = 30) -> DataFrame:
    """The first ``n`` suggestions of each shop in review order.

    The window is per shop over its policy rows and is cut with a group
    limit, so only ``n`` rows per shop travel past the sort.
    """
    w = Window.partitionBy("shop_code").orderBy("order_status", F.col("suggested_order_qty").desc(), "ingredient")
    return (
        suggestions.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= n)
        .select("shop_code", "position", "ingredient", "order_status", "suggested_order_qty")
    )


def uncounted_policy_items(policy: DataFrame, counts: DataFrame) -> DataFrame:
    """Policy rows with no valid count: they order their full target."""
    return policy.join(counts.select(*KEY), KEY, "left_anti").select(*KEY, "required_stock")


def unpolicied_items(policy: DataFrame, counts: DataFrame) -> DataFrame:
    """Counted items without a policy row: they never get a suggestion."""
    stats = counts.groupBy(*KEY).agg(F.count(F.lit(1)).alias("counts"), F.max("date").alias("last_count_date"))
    return stats.join(policy.select(*KEY), KEY, "left_anti")


def chain_order_totals(suggestions: DataFrame) -> DataFrame:
    """Chain-wide order quantities per ingredient."""
    return suggestions.groupBy("ingredient").agg(
        F.sum("suggested_order_qty").cast(QUANTITY_TYPE).alias("suggested_order_qty"),
        F.count_if(F.col("order_status") == "Order").cast("bigint").alias("shops_ordering"),
        F.count(F.lit(1)).alias("shops"),
    )


def stock_days_of_cover(suggestions: DataFrame) -> DataFrame:
    """Days the effective stock lasts at the recent daily rate; null at rate 0."""
    rate = F.col("avg_daily_consumption")
    return suggestions.select(
        *KEY,
        "effective_stock",
        "avg_daily_consumption",
        F.when(rate != 0, F.col("effective_stock").cast("double") / rate).alias("days_of_cover"),
    )


def same_day_counts(counts: DataFrame) -> DataFrame:
    """Items counted more than once on one day, with the spread of values."""
    return (
        counts.groupBy(*KEY, "date")
        .agg(F.count(F.lit(1)).alias("counts"), F.min("stock").alias("min_stock"), F.max("stock").alias("max_stock"))
        .where(F.col("counts") >= 2)
    )


def count_coverage(counts: DataFrame) -> DataFrame:
    """How regularly each item is counted: counts, days, span and largest gap.

    The gap window runs over distinct count days of an item, bounded by the
    calendar.
    """
    days = counts.groupBy(*KEY, "date").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*KEY).orderBy("date")
    gaps = days.withColumn("gap", F.datediff(F.col("date"), F.lag("date").over(w)))
    return gaps.groupBy(*KEY).agg(
        F.sum("n").cast("bigint").alias("counts"),
        F.count(F.lit(1)).alias("count_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.max("gap").cast("int").alias("max_gap_days"),
    )


def stale_counts(latest: DataFrame, max_age_days: int = 14) -> DataFrame:
    """Items whose latest count lags the shop's latest count by more than ``max_age_days``."""
    shop_last = latest.groupBy("shop_code").agg(F.max("stock_count_date").alias("shop_last_count"))
    out = latest.join(shop_last, "shop_code", "inner").withColumn(
        "age_days", F.datediff(F.col("shop_last_count"), F.col("stock_count_date")).cast("int")
    )
    return out.where(F.col("age_days") > max_age_days).select(*KEY, "stock_count_date", "shop_last_count", "age_days")


def purchase_lead_times(purchases: DataFrame) -> DataFrame:
    """Lead time and punctuality of received lines per item."""
    rows = purchases.where(F.col("date").isNotNull() & F.col("received_date").isNotNull())
    exp = F.col("expected_delivery")
    return rows.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("received_lines"),
        F.avg(F.datediff(F.col("received_date"), F.col("date")).cast("double")).alias("avg_lead_days"),
        F.count_if(exp.isNotNull() & (F.col("received_date") > exp)).cast("bigint").alias("late_lines"),
        F.count_if(exp.isNotNull() & (F.col("received_date") < exp)).cast("bigint").alias("early_lines"),
    )


def overdue_orders(pending: DataFrame, counts: DataFrame) -> DataFrame:
    """Open lines whose promised delivery is before the shop's latest count."""
    as_of = counts.groupBy("shop_code").agg(F.max("date").alias("as_of"))
    out = pending.join(as_of, "shop_code", "inner").where(
        F.col("expected_delivery").isNotNull() & (F.col("expected_delivery") < F.col("as_of"))
    )
    return out.select(
        *KEY,
        "date",
        "ordered_qty",
        "expected_delivery",
        "as_of",
        F.datediff(F.col("as_of"), F.col("expected_delivery")).cast("int").alias("days_overdue"),
    )


def receipts_after_last_count(purchases: DataFrame, latest: DataFrame) -> DataFrame:
    """Deliveries received after the item's last count: neither on hand nor pending."""
    rows = purchases.where(F.col("received_date").isNotNull()).join(latest, KEY, "inner")
    return rows.where(F.col("received_date") > F.col("stock_count_date")).select(
        *KEY, "ordered_qty", "received_date", "stock_count_date"
    )
