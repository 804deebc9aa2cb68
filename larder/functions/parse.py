"""Parsing of typed values from text cells, null on failure.

Every parser accepts a string column and never raises: values that do not
follow the expected form become null, so one bad cell cannot stop a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.text import strip_space

QUANTITY_TYPE = "decimal(18,4)"

# A plain decimal number: optional sign, digits, optional decimal point.
# No thousands separators, exponents, units or words.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _month_first(text: Column) -> Column:
    month_day = F.replace(F.substring_index(text, "/", 2), F.lit("/"), F.lit("-"))
    return F.concat(F.substring(text, -4, 4), F.lit("-"), month_day)


def _iso(text: Column) -> Column:
    return text


# Accepted date layouts, tried in this order: the form, and how its text becomes an ISO date.
MONTH_FIRST = (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", _month_first)
ISO_DATE = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", _iso)
DATE_LAYOUTS = (MONTH_FIRST, ISO_DATE)


def parse_number(col: Column, dtype: str = QUANTITY_TYPE) -> Column:
    """Trimmed plain decimal number as ``dtype``; anything else is null.

    ``1,200`` and ``12 cs`` are null: quantities get no separator stripping.
    """

    def plain(text: Column) -> Column:
        return F.when(text.rlike(PLAIN_NUMBER), text.try_cast(dtype))

    # Most cells have no white space around them and need no trimming.
    return F.coalesce(plain(col), plain(strip_space(col)))


def parse_currency(col: Column, dtype: str = QUANTITY_TYPE) -> Column:
    """Money text: every ``$`` and ``,`` removed, then a plain number.

    ``-$5.00`` is -5 and ``"$1,350.00"`` is 1350; ``($5.00)`` is null.
    """
    return parse_number(F.replace(F.replace(col, F.lit("$")), F.lit(",")), dtype)


def parse_date(col: Column, layouts=DATE_LAYOUTS) -> Column:
    """Trimmed text in one of ``layouts`` that names a real calendar day."""

    def day(text: Column) -> list[Column]:
        return [F.when(text.rlike(shape), iso(text).try_cast("date")) for shape, iso in layouts]

    return F.coalesce(*day(col), *day(strip_space(col)))
