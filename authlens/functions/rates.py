"""Rounding and ratio helpers used by every report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(x: Column, digits: int) -> Column:
    """Round to ``digits`` decimals, halves away from zero, as a double."""
    return F.round(x.cast("double"), digits)


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double; null when the denominator is zero or null."""
    return F.try_divide(num.cast("double"), F.nullif(den.cast("double"), F.lit(0.0)))


def pct(num: Column, den: Column, digits: int = 2) -> Column:
    """``100 * num / den`` rounded to ``digits``; null on a zero denominator."""
    return F.round(F.lit(100.0) * ratio(num, den), digits)


def money(total: Column, digits: int = 2) -> Column:
    """A decimal sum rounded to ``digits`` and handed out as a double."""
    return F.round(total, digits).cast("double")


def whole(total: Column) -> Column:
    """A decimal sum rounded to a whole number, as a double."""
    return F.round(total, 0).cast("double")
