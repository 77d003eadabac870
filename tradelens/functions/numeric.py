"""Numeric helpers.

Money stays decimal until the last step, so rounding is exact and half away from zero
(Spark's ``round`` on decimals is HALF_UP, which is away from zero for both signs).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dec(c: Column | str, scale: int = 4, precision: int = 18) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(f"decimal({precision},{scale})")


def half_away(c: Column | str, scale: int = 0) -> Column:
    """Round half away from zero (decimal inputs round exactly)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c, scale)


def safe_div(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 or null (decimal arithmetic kept)."""
    return F.try_divide(num, den)


def ddiv(num: Column, den: Column) -> Column:
    """num / den as double, null when den is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))
