"""Column expressions shared by the plans: rounding, safe division, dates and money."""

from tradelens.functions.dates import (
    month_index,
    month_start,
    parse_packed_date,
    shift_months_keep_end,
    week_start_sunday,
    working_days_between,
    working_weight,
)
from tradelens.functions.numeric import ddiv, dec, half_away, safe_div

__all__ = [
    "ddiv",
    "dec",
    "half_away",
    "month_index",
    "month_start",
    "parse_packed_date",
    "safe_div",
    "shift_months_keep_end",
    "week_start_sunday",
    "working_days_between",
    "working_weight",
]
