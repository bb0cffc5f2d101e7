"""Strict parsing of delivered text.

Raw deliveries carry every business field as text. The core layer accepts a value only
when it has an exact shape, so nothing is guessed:

* text is trimmed of spaces and a blank value is NULL;
* a date is ``yyyy-MM-dd`` naming a real day;
* an integer is an optional sign followed by digits;
* a decimal is an optional sign, digits and at most one dot.

Each parser returns NULL for a value it does not accept, so a loader can filter on the
parsed column once and quarantine the rest with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
INTEGER_SHAPE = r"^[+-]?[0-9]+$"
DECIMAL_SHAPE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Trim spaces from both ends; an empty result becomes NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def parse_date(c: Column | str) -> Column:
    """A trimmed ``yyyy-MM-dd`` text naming a real calendar day, else NULL."""
    t = clean_text(c)
    return F.when(t.rlike(DATE_SHAPE), F.try_to_date(t, "yyyy-MM-dd"))


def parse_int(c: Column | str) -> Column:
    """A trimmed signed integer as ``bigint``, else NULL (also on overflow)."""
    t = clean_text(c)
    return F.when(t.rlike(INTEGER_SHAPE), t.try_cast("bigint"))


def parse_decimal(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """A trimmed decimal with at most one dot as ``decimal(precision, scale)``, else NULL.

    Extra fractional digits round half up; a value too large for the type is NULL.
    """
    t = clean_text(c)
    return F.when(t.rlike(DECIMAL_SHAPE), t.try_cast(f"decimal({precision},{scale})"))


def trimmed_flag(c: Column | str) -> Column:
    """1 when the trimmed text is '1', 0 for any other text, NULL when NULL or blank."""
    t = clean_text(c)
    return F.when(t.isNull(), F.lit(None).cast("int")).when(t == "1", F.lit(1)).otherwise(F.lit(0))


def exact_flag(c: Column | str, trim: bool = True) -> Column:
    """1 only when the text is '1' (after trimming unless ``trim`` is False), else 0."""
    t = F.trim(_col(c)) if trim else _col(c)
    return F.when(t == "1", F.lit(1)).otherwise(F.lit(0))
