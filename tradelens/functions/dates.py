"""Date helpers: packed text dates, months as integers, Sunday weeks and working days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_packed_date(text: Column | str) -> Column:
    """Read trimmed ``yyyyMMdd`` text as a date; anything else (blank, zeros, bad day) is null."""
    t = F.trim(_c(text))
    return F.when(t.rlike("^[0-9]{8}$"), F.try_to_date(t, "yyyyMMdd"))


def month_start(d: Column | str) -> Column:
    return F.trunc(_c(d), "month")


def month_index(d: Column | str) -> Column:
    """Months since year 0: differences count calendar months (December precedes January)."""
    d = _c(d)
    return F.year(d) * 12 + F.month(d) - 1


def week_start_sunday(d: Column | str) -> Column:
    d = _c(d)
    return F.date_sub(d, F.dayofweek(d) - 1)


def working_weight(d: Column | str) -> Column:
    """Working-day weight: Sunday to Thursday 1, Friday 0.5, Saturday 0."""
    dow = F.dayofweek(_c(d))
    return F.when(dow == 7, F.lit(0.0)).when(dow == 6, F.lit(0.5)).otherwise(F.lit(1.0))


def shift_months_keep_end(d: Column | str, months: int) -> Column:
    """Shift by whole months; a month end maps to the target month's end."""
    d = _c(d)
    shifted = F.add_months(d, months)
    return F.when(d == F.last_day(d), F.last_day(shifted)).otherwise(shifted)


def working_days_before(d: Column | str) -> Column:
    """Working-day weight of all days before ``d``, from a fixed Sunday on: a calendar's running total without its rows."""
    days = F.datediff(_c(d), F.lit("1899-12-31").cast("date"))
    # A week weighs 5.5; Friday counts half and Saturday nothing.
    return F.floor(days / 7) * F.lit(5.5) + F.least(F.pmod(days, F.lit(7)), F.lit(5.5))


def working_days_between(first: Column | str, last: Column | str) -> Column:
    """Working days from ``first`` to ``last``, both included; null when one is missing or ``last`` comes earlier."""
    first, last = _c(first), _c(last)
    return F.when(last >= first, working_days_before(F.date_add(last, 1)) - working_days_before(first))
