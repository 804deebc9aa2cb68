"""What a shop knew about an ingredient on a given day: stock, open orders and stockouts.

Counts and order lines are first reduced to one row for each shop, ingredient
and day. Running values over those rows then tell what was known on any day, so
no order or stockout is joined with all counts or lines of its ingredient. A
window holds the days of one ingredient in one shop, however many rows they had.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.orders import round_up_to_multiple, shortfall
from larder.functions.parse import QUANTITY_TYPE

KEY = ["shop_code", "ingredient"]
DAY = [*KEY, "date"]


def _quantity(col: Column) -> Column:
    return F.coalesce(col, F.lit(0)).cast(QUANTITY_TYPE)


def day_stocks(counts: DataFrame) -> DataFrame:
    """One stock for each counted day: the largest count."""
    return counts.groupBy(*DAY).agg(F.max("stock").alias("stock"))


def on_order_changes(purchases: DataFrame) -> DataFrame:
    """By how much the quantity on order changed each day.

    A line adds its quantity on its order date and takes it off when it is
    received, or on the order date if it is said to have come before. Lines
    without an order date change nothing.
    """
    quantity = F.col("ordered_qty")
    received = F.greatest("date", "received_date")
    steps = F.array(
        F.struct(F.col("date"), quantity.alias("on_order_change")),
        F.struct(F.when(F.col("received_date").isNotNull(), received).alias("date"), (-quantity).alias("on_order_change")),
    )
    changes = purchases.where(F.col("date").isNotNull()).select(*KEY, F.inline(steps)).where(F.col("date").isNotNull())
    return changes.groupBy(*DAY).agg(F.sum("on_order_change").alias("on_order_change"))


def stockout_spells(counts: DataFrame, purchases: DataFrame) -> DataFrame:
    """The spells during which an ingredient was out of stock.

    A spell is a longest run of successive counted days with a stock of 0 or
    less; days without a count do not end it. ``restocked_date`` is the next
    counted day, null while the spell lasts. ``on_order_qty`` was ordered by
    the first day of the spell and had not come by its end.
    """
    by_day = Window.partitionBy(*KEY).orderBy("date")
    so_far, after = by_day.rowsBetween(Window.unboundedPreceding, 0), by_day.rowsBetween(1, Window.unboundedFollowing)
    days = day_stocks(counts).join(on_order_changes(purchases), DAY, "full")
    is_stocked = F.col("stock") > 0
    known = days.select(
        *DAY,
        "stock",
        F.count_if(is_stocked).over(so_far).alias("spell"),
        F.min(F.when(is_stocked, F.col("date"))).over(after).alias("restocked_date"),
        F.sum("on_order_change").over(so_far).alias("on_order_qty"),
    )
    spells = (
        known.where(F.col("stock") <= 0)
        .groupBy(*KEY, "spell")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("last_zero_date"),
            F.max("restocked_date").alias("restocked_date"),
            F.count("*").alias("counted_days"),
            F.min(F.struct("date", "on_order_qty")).alias("first"),
        )
    )
    return spells.select(
        *KEY,
        "start_date",
        "last_zero_date",
        "restocked_date",
        "counted_days",
        F.datediff("restocked_date", "start_date").alias("days_out"),
        _quantity(F.col("first.on_order_qty")).alias("on_order_qty"),
    )


def placed_orders_vs_policy(purchases: DataFrame, counts: DataFrame, policy: DataFrame) -> DataFrame:
    """Each day's orders of an ingredient next to what the order rule suggested that day.

    The rule sees the latest count before the day and the lines that were
    ordered before it and had not come before it. ``excess_qty`` is what was
    ordered beyond the suggestion; it is negative where too little was ordered.
    ``policy`` must be normalised; ingredients without one are left out.
    """
    ordered = purchases.where(F.col("date").isNotNull()).groupBy(*DAY).agg(F.sum("ordered_qty").alias("ordered_qty"))
    days = day_stocks(counts).join(on_order_changes(purchases), DAY, "full").join(ordered, DAY, "full")
    before = Window.partitionBy(*KEY).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    counted = F.when(F.col("stock").isNotNull(), F.struct("date", "stock"))
    known = days.select(
        *DAY,
        "ordered_qty",
        F.last(counted, ignorenulls=True).over(before).alias("latest"),
        F.sum("on_order_change").over(before).alias("pending_order_qty"),
    )
    orders = known.where(F.col("ordered_qty").isNotNull()).join(policy, KEY)
    orders = orders.withColumns(
        {
            "current_stock": _quantity(F.col("latest.stock")),
            "pending_order_qty": _quantity(F.col("pending_order_qty")),
            "multiple": F.coalesce("order_multiple", F.lit(1)).cast(QUANTITY_TYPE),
        }
    )
    lacking = shortfall(F.col("required_stock"), F.col("current_stock") + F.col("pending_order_qty"))
    orders = orders.withColumn("suggested_order_qty", round_up_to_multiple(lacking, F.col("multiple")))
    return orders.select(
        *KEY,
        F.col("date").alias("order_date"),
        F.col("ordered_qty").cast(QUANTITY_TYPE).alias("ordered_qty"),
        "current_stock",
        F.col("latest.date").alias("stock_count_date"),
        "pending_order_qty",
        "required_stock",
        "suggested_order_qty",
        (F.col("ordered_qty") - F.col("suggested_order_qty")).cast(QUANTITY_TYPE).alias("excess_qty"),
    )
