"""Lenient casts and day-number dates as native expressions.

Spark runs with ANSI casts, where a bad value fails the whole job. The raw
extracts carry NaN, fractions and out-of-range numbers, so every cast here is a
``try_cast`` that turns an unusable value into NULL instead.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from portolan.schemas import DAY_NUMBER_LIMIT, DAY_ZERO, NOT_PROVIDED


def to_int_truncating(col: Column) -> Column:
    """Integer part of a number or numeric text, truncated toward zero.

    Going through DOUBLE first lets text such as ``'12.7'`` give 12; NaN and
    values outside the INT range give NULL.
    """
    return col.try_cast("double").try_cast("int")


def to_type(col: Column, type_name: str) -> Column:
    """Cast to a working type: integers truncate, everything else is a try-cast."""
    if type_name in ("int", "integer"):
        return to_int_truncating(col)
    return col.try_cast(type_name)


def admitted_until(col: Column) -> Column:
    """The day that eight digits name as MMddyyyy; NULL for all other text."""
    day = F.concat_ws("-", F.substring(col, 5, 4), F.substring(col, 1, 2), F.substring(col, 3, 2))
    return F.when(col.rlike(r"^[0-9]{8}\z") & (F.substring(col, 5, 4) != "0000"), day.try_cast("date"))


def day_number_to_date(col: Column) -> Column:
    """Date that lies ``floor(col)`` days after 1960-01-01.

    NULL, NaN and values beyond plus or minus 100000 days give NULL; fractions
    of a day round down, so -0.5 is 1959-12-31.
    """
    usable = (col >= -DAY_NUMBER_LIMIT) & (col <= DAY_NUMBER_LIMIT)
    start = F.lit(_dt.date.fromisoformat(DAY_ZERO))
    return F.when(usable, F.date_add(start, F.floor(col).cast("int")))


def date_text(col: Column) -> Column:
    """``yyyy-MM-dd`` text of a day number, or 'not provided' when unusable."""
    return F.coalesce(F.date_format(day_number_to_date(col), "yyyy-MM-dd"), F.lit(NOT_PROVIDED))


def parse_date_lenient(col: Column) -> Column:
    """DATE spelt by ``yyyy-MM-dd`` text; anything else, 'not provided' included, gives NULL."""
    shaped = col.rlike(r"^\d{4}-\d{2}-\d{2}$")
    return F.when(shaped, F.try_to_date(col, "yyyy-MM-dd"))
