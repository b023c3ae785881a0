"""Column expressions shared by all operators (no UDFs: all JVM-side)."""

from arrears.functions.dates import (
    as_date,
    is_month_end,
    month_end,
    month_ends,
    month_index,
    months_between,
    require_month_end,
    shift,
    shift_date,
    utc_day,
    utc_timestamp,
)
from arrears.functions.ratios import DEFAULT_RULES, Rules, flag, growth, nz, ratio, ratio_above, strict_greatest

__all__ = [
    "DEFAULT_RULES",
    "Rules",
    "as_date",
    "flag",
    "growth",
    "is_month_end",
    "month_end",
    "month_ends",
    "month_index",
    "months_between",
    "nz",
    "ratio",
    "ratio_above",
    "require_month_end",
    "shift",
    "shift_date",
    "strict_greatest",
    "utc_day",
    "utc_timestamp",
]
