"""Stockouts and placed orders with results worked out by hand (ledgers made up for the tests)."""

import datetime as dt
from decimal import Decimal

from larder.operators import item_days

COUNTS = "shop_code string, ingredient string, stock decimal(18,4), date date"
LINES = "shop_code string, date date, ingredient string, ordered_qty decimal(18,4), expected_delivery date, received_date date"
POLICY = "shop_code string, ingredient string, required_stock decimal(18,4), order_multiple decimal(18,4)"


def day(n):
    return dt.date(2026, 3, n) if n else None


def counts(spark, rows):
    return spark.createDataFrame([("S1", name, Decimal(stock), day(d)) for name, stock, d in rows], COUNTS)


def lines(spark, rows):
    return spark.createDataFrame([("S1", day(d), name, Decimal(q), None, day(r)) for name, q, d, r in rows], LINES)


def test_stockout_spells(spark):
    stock = counts(
        spark,
        # Out on the 2nd and 5th, with uncounted days between; back on the 8th; out again and never restocked.
        [("noodles", 3, 1), ("noodles", 0, 2), ("noodles", 0, 5), ("noodles", 4, 8), ("noodles", -1, 9), ("noodles", 0, 20)]
        # A recount of the same day found some: no stockout.
        + [("miso", 0, 3), ("miso", 2, 3)],
    )
    orders = lines(
        spark,
        # On order on the 2nd: ordered that day, or earlier and not received by then.
        [("noodles", 5, 1, 4), ("noodles", 5, 1, 4), ("noodles", 7, 2, None), ("noodles", 9, 1, 2), ("noodles", 11, 3, None)]
        + [("noodles", 13, None, None), ("miso", 1, 1, None)],
    )
    spells = item_days.stockout_spells(stock, orders).orderBy("start_date").collect()
    assert [tuple(r)[2:] for r in spells] == [
        (day(2), day(5), day(8), 2, 6, Decimal(17)),
        (day(9), day(20), None, 2, None, Decimal(18)),
    ]
    assert item_days.stockout_spells(stock, orders.limit(0)).where("on_order_qty = 0").count() == 2
    assert item_days.stockout_spells(stock.limit(0), orders).count() == 0


def test_placed_orders_see_only_earlier_days(spark):
    stock = counts(spark, [("noodles", 4, 1), ("noodles", 2, 5), ("noodles", 6, 5), ("noodles", 0, 6)])
    orders = lines(
        spark,
        [("noodles", 3, 1, 6), ("noodles", 8, 6, None), ("noodles", 8, 6, None), ("noodles", 5, 9, 2), ("tea", 1, 6, None)],
    )
    policy = spark.createDataFrame([("S1", "noodles", Decimal(20), Decimal(4)), ("S1", "salt", Decimal(1), None)], POLICY)
    placed = item_days.placed_orders_vs_policy(orders, stock, policy).orderBy("order_date").collect()
    assert [tuple(map(str, r[2:])) for r in placed] == [
        # Nothing was counted before the 1st, so the whole target was due.
        ("2026-03-01", "3.0000", "0.0000", "None", "0.0000", "20.0000", "20.0000", "-17.0000"),
        # The line received on the 6th was still open that morning; the count of the 6th came in the evening.
        ("2026-03-06", "16.0000", "6.0000", "2026-03-05", "3.0000", "20.0000", "12.0000", "4.0000"),
        # Both lines of the 6th are open; a line received before its order date never was.
        ("2026-03-09", "5.0000", "0.0000", "2026-03-06", "16.0000", "20.0000", "4.0000", "1.0000"),
    ]
