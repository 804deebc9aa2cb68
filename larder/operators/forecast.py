"""Forecast of a shop's daily units from its own recent weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.parse import QUANTITY_TYPE

HORIZON = 28  # days that are forecast, and held back to test the forecast
HALF_LIFE = 14  # days after which a day counts half as much

COLUMNS = f"shop_code string, date date, forecast_qty double, actual_qty {QUANTITY_TYPE}"


def daily_units(sales: DataFrame) -> DataFrame:
    """Units sold per shop and day with sale rows; a missing quantity is 0."""
    return sales.groupBy("shop_code", "date").agg(F.sum(F.coalesce("qty_sold", F.lit(0))).cast(QUANTITY_TYPE).alias("units"))


def forecast_daily_units(units: DataFrame, horizon: int = HORIZON, half_life: int = HALF_LIFE) -> DataFrame:
    """The latest ``horizon`` days as they were forecast before, and as many days to come.

    A day's forecast is the mean of the shop's earlier units on that weekday,
    recent weeks counting more. Without any, it is the mean over all weekdays,
    and 0 if the shop had not sold before. It is never below 0.

    Forecasts of the latest days see only sales from before all of them, so
    comparing them with ``actual_qty`` tests the method. ``actual_qty`` is null
    for days without sale rows, whose exports may be missing.
    """
    spark = units.sparkSession
    last = units.agg(F.max("date")).first()[0]
    if last is None:
        return spark.createDataFrame([], COLUMNS)
    begins = [F.lit(last - dt.timedelta(days=horizon - 1)), F.lit(last + dt.timedelta(days=1))]

    known = units.select("shop_code", "date", "units", F.explode(F.array(*begins)).alias("begin")).where("date < begin")
    weight = F.pow(F.lit(0.5), F.datediff("begin", "date") / half_life)
    known = known.groupBy("shop_code", "begin", F.weekday("date").alias("weekday")).agg(
        F.sum(F.col("units").cast("double") * weight).alias("weighted"), F.sum(weight).alias("weight")
    )
    by_weekday = known.select("shop_code", "begin", "weekday", F.try_divide("weighted", "weight").alias("of_weekday"))
    by_shop = known.groupBy("shop_code", "begin").agg(F.try_divide(F.sum("weighted"), F.sum("weight")).alias("of_shop"))

    day = F.explode(F.sequence(begins[0], F.date_add(begins[1], horizon - 1)))
    days = units.select("shop_code").distinct().withColumn("date", day)
    days = days.withColumns({"begin": F.when(F.col("date") < begins[1], begins[0]).otherwise(begins[1]), "weekday": F.weekday("date")})
    return (
        days.join(by_weekday, ["shop_code", "begin", "weekday"], "left")
        .join(by_shop, ["shop_code", "begin"], "left")
        .join(units, ["shop_code", "date"], "left")
        .select(
            "shop_code",
            "date",
            F.greatest(F.coalesce("of_weekday", "of_shop", F.lit(0.0)), F.lit(0.0)).alias("forecast_qty"),
            F.col("units").alias("actual_qty"),
        )
    )
