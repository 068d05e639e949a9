"""Numeric helpers with exact, engine-independent rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_half_up(part: Column, whole: Column, places: int = 2) -> Column:
    """100 * part / whole rounded half up to ``places`` decimals; NULL when whole is 0.

    Done in integer arithmetic, so no binary floating-point representation can
    tip a value sitting exactly on a half.
    """
    scale = 10 ** places
    num = F.lit(2 * 100 * scale) * part.cast("bigint") + whole.cast("bigint")
    den = F.lit(2) * whole.cast("bigint")
    rounded = (num - F.pmod(num, den)) / den
    return F.when(whole != 0, rounded / F.lit(float(scale)))


def ratio(part: Column, whole: Column) -> Column:
    """part / whole as double, NULL when whole is 0."""
    return F.try_divide(part.cast("double"), whole.cast("double"))
