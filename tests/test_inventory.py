"""Consumption and replenishment on small hand-made ledgers."""

import datetime as dt
import itertools
from decimal import Decimal

from pyspark.sql import functions as F

from larder.operators import consumption as cons
from larder.operators import ledgers
from larder.operators import replenishment as repl

D = dt.date


def counts_df(spark, rows):
    raw = spark.createDataFrame(rows, "shop_code string, ingredient string, stock string, date string")
    return ledgers.clean_stock_counts(raw)


def purchases_df(spark, rows):
    raw = spark.createDataFrame(
        rows, "shop_code string, date string, ingredient string, ordered_qty string, expected_delivery string, received_date string")
    return ledgers.clean_purchase_lines(raw)


def test_fixture_week(spark):
    # Counts 4/9, 4/14, 4/15, 4/16 and deliveries of 12 and 24.
    c = counts_df(spark, [("S1", "Oi Ocha", "3", "4/9/2026"), ("S1", " oi ocha", "0", "4/14/2026"),
                          ("S1", "OI OCHA", "0", "4/15/2026"), ("S1", "oi ocha", "24", "2026-04-16")])
    p = purchases_df(spark, [("S1", "4/10/2026", "oi ocha", "12", "4/12/2026", "4/12/2026"),
                             ("S1", "4/13/2026", "oi ocha", "24", "4/15/2026", "4/15/2026")])
    rows = sorted(cons.stock_consumption(c, p).collect(), key=lambda r: r.current_count_date)
    got = [(r.previous_stock, r.received_qty_between_counts, r.current_stock, r.estimated_consumption,
            r.consumption_for_average, r.days_between_counts, r.avg_daily_consumption_interval, r.adjustment_flag)
           for r in rows]
    assert got == [
        (Decimal(3), Decimal(12), Decimal(0), Decimal(15), Decimal(15), 5, 3.0, False),
        (Decimal(0), Decimal(24), Decimal(0), Decimal(24), Decimal(24), 1, 24.0, False),
        (Decimal(0), Decimal(0), Decimal(24), Decimal(-24), Decimal(0), 1, 0.0, True),
    ]
    week = cons.period_consumption(cons.stock_consumption(c, p)).collect()
    assert [(w.period_start, w.estimated_consumption, w.consumption_for_average, w.avg_daily_consumption,
             w.count_intervals, w.adjustment_count) for w in week] == [
        (D(2026, 4, 13), Decimal(15), Decimal(39), 9.0, 3, 1)]


def test_receipt_edges_and_same_day(spark):
    c = counts_df(spark, [("S1", "rice", "10", "1/5/2026"), ("S1", "rice", "8", "1/8/2026"),
                          ("S1", "rice", "9", "1/8/2026"), ("S1", "rice", "", "1/9/2026"),
                          ("S1", "rice", "4", "1/12/2026"), ("S1", "nori", "5", "1/6/2026")])
    p = purchases_df(spark, [
        ("S1", "1/1/2026", "rice", "5", None, "1/5/2026"),    # on the first count: no interval
        ("S1", "1/1/2026", "rice", "7", None, "1/8/2026"),    # on a count day: interval ending that day
        ("S1", "1/1/2026", "rice", "1", None, "1/12/2026"),
        ("S1", "1/1/2026", "rice", "1", None, "1/12/2026"),   # repeated line counts twice
        ("S1", "1/1/2026", "rice", "3", None, "1/20/2026"),   # after the last count
        ("S1", "1/1/2026", "rice", "9", None, "pending"),
    ])
    rows = sorted(cons.receipts_between_counts(c, p).collect(),
                  key=lambda r: (r.ingredient, r.current_count_date, r.current_stock))
    got = [(r.previous_count_date, r.current_count_date, r.previous_stock, r.current_stock, r.received_qty_between_counts)
           for r in rows]
    assert got == [
        (D(2026, 1, 5), D(2026, 1, 8), Decimal(10), Decimal(8), Decimal(7)),
        (D(2026, 1, 8), D(2026, 1, 8), Decimal(8), Decimal(9), Decimal(0)),
        (D(2026, 1, 8), D(2026, 1, 12), Decimal(9), Decimal(4), Decimal(2)),
    ]
    days = [r.days_between_counts for r in cons.count_intervals(c).orderBy("current_count_date", "current_stock").collect()]
    assert days == [3, 1, 4]


def test_intervals_match_brute_force(spark):
    # Many same-day counts and deliveries on random days, against a direct
    # sort-and-scan in Python.
    import random

    rnd = random.Random(7)
    cr, pr = [], []
    for item in ("a", "b", "c"):
        for _ in range(40):
            cr.append(("S1", item, str(rnd.randint(0, 9)), f"1/{rnd.randint(1, 20)}/2026"))
        for _ in range(15):
            pr.append(("S1", "1/1/2026", item, str(rnd.randint(1, 5)), None, f"1/{rnd.randint(1, 25)}/2026"))
    c, p = counts_df(spark, cr), purchases_df(spark, pr)
    got = sorted((r.ingredient, r.previous_count_date, r.current_count_date, r.previous_stock, r.current_stock,
                  r.received_qty_between_counts) for r in cons.receipts_between_counts(c, p).collect())
    expected = []
    for item, group in itertools.groupby(sorted((r[1], dt.date(2026, 1, int(r[3].split("/")[1])), Decimal(r[2]))
                                                for r in cr), key=lambda x: x[0]):
        seq = [(d, s) for _, d, s in group]
        for (pd, ps), (cd, cs) in zip(seq, seq[1:]):
            rec = sum((Decimal(q) for _, _, i, q, _, rd in pr
                       if i == item and pd < dt.date(2026, 1, int(rd.split("/")[1])) <= cd), Decimal(0))
            expected.append((item, pd, cd, ps, cs, rec))
    assert got == sorted(expected)


def test_order_suggestion_rules(spark):
    c = counts_df(spark, [("S1", "rice", "4", "1/5/2026"), ("S1", "rice", "2", "1/9/2026"),
                          ("S1", "rice", "3", "1/9/2026"), ("S1", "nori", "10", "1/9/2026")])
    p = purchases_df(spark, [("S1", "1/6/2026", "rice", "5", "1/20/2026", None),
                             ("S1", "1/6/2026", "rice", "1", None, "TBD")])
    policy = ledgers.normalize_policy(spark.createDataFrame(
        [("S1", " Rice", Decimal(24), Decimal(6)), ("S1", "nori", Decimal(0.3) + Decimal(10), Decimal("0.5")),
         ("S1", "curry roux", Decimal(5), None)],
        "shop_code string, ingredient string, required_stock decimal(18,4), order_multiple decimal(18,4)"))
    periods = cons.period_consumption(cons.stock_consumption(c, p))
    out = {r.ingredient: r for r in repl.order_suggestion(policy, c, p, periods).collect()}
    rice = out["rice"]
    assert (rice.current_stock, rice.pending_order_qty, rice.effective_stock, rice.raw_order_suggestion,
            rice.suggested_order_qty, rice.order_status, rice.next_expected_delivery) == (
        Decimal(3), Decimal(6), Decimal(9), Decimal(15), Decimal(18), "Order", D(2026, 1, 20))
    assert (out["nori"].suggested_order_qty, out["nori"].order_status) == (Decimal(0), "OK")
    curry = out["curry roux"]
    assert (curry.current_stock, curry.stock_count_date, curry.suggested_order_qty, curry.periods_used) == (
        Decimal(0), None, Decimal(5), 0)
    assert repl.uncounted_policy_items(policy, c).select("ingredient").collect()[0][0] == "curry roux"


def test_recent_periods_are_per_shop(spark):
    rows = [("S1", f"{d}", D(2026, 1, 5) + dt.timedelta(weeks=w), Decimal(w), 1.0 * w, 1, 0)
            for w in range(6) for d in ("x",)] + [("S1", "y", D(2026, 1, 5), Decimal(9), 9.0, 1, 1)]
    periods = spark.createDataFrame(rows, "shop_code string, ingredient string, period_start date, "
                                          "consumption_for_average decimal(18,4), avg_daily_consumption double, "
                                          "count_intervals bigint, adjustment_count bigint")
    recent = repl.recent_periods(periods)
    assert sorted(r.period_start for r in recent.collect()) == [D(2026, 1, 5) + dt.timedelta(weeks=w) for w in (2, 3, 4, 5)]
    rc = {r.ingredient: r for r in repl.recent_consumption(periods, recent).collect()}
    assert "y" not in rc
    assert (rc["x"].avg_period_consumption, rc["x"].periods_used, rc["x"].total_recent_consumption) == (
        3.5, 4, Decimal(14))
    roll = {(r.period_start, r.ingredient): r for r in repl.rolling_recent_consumption(periods).collect()}
    assert roll[(D(2026, 1, 5), "y")].periods_used == 1
    assert roll[(D(2026, 1, 26), "y")].periods_used == 1
    assert (D(2026, 2, 2), "y") not in roll
    assert roll[(D(2026, 2, 9), "x")].avg_period_consumption == 3.5
