"""Exact decimal arithmetic for money; doubles never hold an amount."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

ONE_HUNDREDTH = Decimal("0.01")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_total(quantity: Column | str, unit_price: Column | str, discount_percent: Column | str) -> Column:
    """quantity × unit_price × (100 − discount) × 0.01, exact as ``decimal(38,6)``."""
    q = _col(quantity).cast("decimal(20,0)")
    return (q * _col(unit_price) * (F.lit(100) - _col(discount_percent)) * F.lit(ONE_HUNDREDTH)).cast(
        "decimal(38,6)"
    )


def half_up(c: Column | str, scale: int, type_: str) -> Column:
    """Round half away from zero to ``scale`` places and cast to ``type_``."""
    return F.round(_col(c), scale).cast(type_)


def rounded_quotient(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator rounded half away from zero to a whole number.

    Both inputs must hold whole numbers. The division is done in integers
    ((2|n| + |d|) div 2|d|, then the sign), so there is no intermediate rounding step.
    NULL when the denominator is 0 or NULL.
    """
    n = F.abs(numerator.cast("decimal(38,0)"))
    d = F.abs(F.nullif(denominator.cast("decimal(38,0)"), F.lit(0)))
    top = n * 2 + d
    bottom = d * 2
    whole = ((top - F.pmod(top, bottom)) / bottom).cast("decimal(38,0)")
    sign = F.signum(numerator) * F.signum(denominator)
    return (whole * sign.cast("decimal(1,0)")).cast("decimal(38,0)")


def divide_half_up(numerator: Column | str, denominator: Column | str, numerator_scale: int, scale: int, type_: str) -> Column:
    """numerator / denominator rounded half up to ``scale`` places, exactly.

    ``numerator_scale`` is the number of decimal places the numerator can carry
    (0 for counts and quantities, 2 for money).
    """
    num_units = (_col(numerator) * F.lit(10**numerator_scale)).cast("decimal(38,0)") * F.lit(10**scale)
    den_units = _col(denominator).cast("decimal(38,0)") * F.lit(10**numerator_scale)
    q = rounded_quotient(num_units.cast("decimal(38,0)"), den_units.cast("decimal(38,0)"))
    return (q / F.lit(Decimal(10) ** scale)).cast(type_)


def percent_of(part: Column | str, whole: Column | str, type_: str = "decimal(10,2)") -> Column:
    """part × 100 / whole rounded half up to 2 places; NULL when whole is 0 or NULL."""
    return divide_half_up(_col(part) * F.lit(100), whole, 0, 2, type_)
