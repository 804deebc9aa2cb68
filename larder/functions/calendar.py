"""Calendar expressions: periods, calendar parts and day counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERIODS = ("day", "week", "month", "quarter", "year")


def period_start(date: Column, period: str = "week") -> Column:
    """First day of the period holding ``date``; weeks run Monday to Sunday."""
    if period == "day":
        return date
    if period not in PERIODS:
        raise ValueError(f"unknown period {period!r}; expected one of {PERIODS}")
    return F.trunc(date, period)


def days_between(previous: Column, current: Column) -> Column:
    """Whole days from ``previous`` to ``current``, at least 1."""
    return F.greatest(F.datediff(current, previous), F.lit(1)).cast("bigint")


# English weekday names in dayofweek order (1 = Sunday).
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def weekday_name(date: Column) -> Column:
    """Full English weekday name, such as ``Monday``.

    A lookup by ``dayofweek`` stays inside generated code, unlike a
    per-row date formatter.
    """
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), F.dayofweek(date))


def with_calendar_parts(df: DataFrame, date: str = "date") -> DataFrame:
    """Add ``day``, ``month``, ``year`` and ``weekday`` columns from ``date``."""
    d = F.col(date)
    return df.withColumns(
        {
            "day": F.dayofmonth(d),
            "month": F.month(d),
            "year": F.year(d),
            "weekday": weekday_name(d),
        }
    )
