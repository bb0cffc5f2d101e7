"""Calendar attributes used by the date dimension and the monthly reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(d: Column | str) -> Column:
    """``yyyyMMdd`` as an integer, the join key between facts and the calendar."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def sunday_week_number(d: Column | str) -> Column:
    """Week of the year where weeks start on Sunday and 1 January is always in week 1.

    Not the ISO week: 2021-01-03 (a Sunday) starts week 2 and 2028-12-31 is in week 54.
    """
    d = _col(d)
    jan1_weekday = F.dayofweek(F.trunc(d, "year"))  # 1 = Sunday
    return (F.floor((F.dayofyear(d) + jan1_weekday - 2) / 7) + 1).cast("int")


def month_name(d: Column | str) -> Column:
    return F.date_format(_col(d), "MMMM")


def quarter_name(d: Column | str) -> Column:
    return F.concat(F.lit("Q"), F.quarter(_col(d)).cast("string"))


def year_month(d: Column | str) -> Column:
    return F.date_format(_col(d), "yyyy-MM")
