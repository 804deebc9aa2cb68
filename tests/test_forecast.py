"""The sales forecast and the usage benchmark (sales made up for the tests)."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from larder.operators import consumption, forecast
from larder.plans import sales

LAST = dt.date(2026, 6, 28)  # a Sunday
UNITS = "shop_code string, date date, units decimal(18,4)"


def test_forecast_uses_the_shops_weekdays(spark):
    days = [LAST - dt.timedelta(days=i) for i in range(84)]
    rows = [("S1", d, Decimal(10 + d.weekday())) for d in days if d.weekday() != 2 or d > LAST - dt.timedelta(days=28)]
    rows += [("S2", LAST, Decimal(-5))]
    found = {(r.shop_code, r.date): r for r in forecast.forecast_daily_units(spark.createDataFrame(rows, UNITS)).collect()}
    assert len(found) == 2 * 56
    for (shop, day), r in found.items():
        assert r.actual_qty == dict(((s, d), q) for s, d, q in rows).get((shop, day))
        if shop == "S2":
            assert r.forecast_qty == 0
        elif day.weekday() == 2 and day <= LAST:  # no Wednesday was known before the test, so all days count
            assert 10 < r.forecast_qty < 16
        else:
            assert abs(r.forecast_qty - (10 + day.weekday())) < 1e-9
    assert forecast.forecast_daily_units(spark.createDataFrame([], UNITS)).count() == 0


def test_forecast_error_and_independence(spark, data_dir):
    units = forecast.daily_units(sales.newest_sales(spark, os.path.join(data_dir, "sf0.01"))).persist()
    rows = forecast.forecast_daily_units(units).collect()
    known = {(r.shop_code, r.date): float(r.units) for r in units.collect()}
    start = max(d for _, d in known) - dt.timedelta(days=27)
    error = usual = 0
    for r in rows:
        before = [known.get((r.shop_code, r.date - dt.timedelta(weeks=w))) for w in range(1, 13) if start - dt.timedelta(56) <= r.date - dt.timedelta(weeks=w) < start]
        before = [q for q in before if q is not None]
        if r.actual_qty is not None and before:
            error += abs(r.forecast_qty - float(r.actual_qty))
            usual += abs(sum(before) / len(before) - float(r.actual_qty))
    assert 0 < error <= 1.1 * usual

    # Other sales during the test change what is to come, but no forecast of the test itself.
    moved = units.withColumn("units", F.when(F.col("date") >= start, F.col("units") * 3).otherwise(F.col("units")).cast("decimal(18,4)"))
    again = {(r.shop_code, r.date): r.forecast_qty for r in forecast.forecast_daily_units(moved).collect()}
    tested = [r for r in rows if r.date < start + dt.timedelta(days=28)]
    assert tested and all(abs(again[r.shop_code, r.date] - r.forecast_qty) < 1e-6 for r in tested)
    assert any(again[r.shop_code, r.date] > 1.5 * r.forecast_qty for r in rows if r not in tested)
    units.unpersist()


def test_usage_benchmark(spark):
    monday = dt.date(2026, 6, 22)
    used = {("S1", "miso"): 1, ("S2", "miso"): 2, ("S3", "miso"): 4, ("S4", "miso"): 9, ("S1", "salt"): 0, ("S2", "salt"): 0, ("S3", "salt"): 5}
    rows = [(shop, monday, item, Decimal(q)) for (shop, item), q in used.items()]
    rows += [("S1", monday - dt.timedelta(weeks=1), "miso", Decimal(7))]  # a week without sales
    periods = spark.createDataFrame(rows, "shop_code string, period_start date, ingredient string, consumption_for_average decimal(18,4)")
    sold = [(f"S{i}", monday + dt.timedelta(days=d), Decimal(5)) for i in range(1, 5) for d in (0, 6)]
    sold += [("S1", monday - dt.timedelta(days=3), Decimal(-1))]
    found = {(r.shop_code, r.ingredient): r for r in consumption.usage_benchmark(periods, spark.createDataFrame(sold, UNITS)).collect()}
    assert set(found) == set(used)
    one, salt = found["S1", "miso"], found["S3", "salt"]
    # Four shops: the median lies between 0.2 and 0.4 units.
    assert (one.weeks, one.consumption, one.units_sold, one.shops) == (1, 1, 10, 4)
    assert abs(one.chain_median - 0.3) < 1e-12 and abs(one.usage_ratio - 1 / 3) < 1e-12
    assert (salt.usage_per_unit, salt.shops, salt.chain_median, salt.usage_ratio) == (0.5, 3, 0.0, None)
