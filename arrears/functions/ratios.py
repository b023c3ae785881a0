"""Null and zero rules of the feature formulas.

* ``nz`` replaces a zero denominator by one, so ``x / nz(y)`` is ``x`` when
  ``y`` is 0 (not NULL, not infinity); a NULL stays NULL.
* ``strict_greatest`` is NULL as soon as one argument is NULL, unlike Spark's
  ``greatest``, which skips NULLs. Day-past-due features rely on that rule.
* ``flag`` turns a predicate into 1/0, where a NULL predicate gives 0.
* ``Rules`` holds the zero replacement and the growth rate that the feature
  jobs use, so that a lender with other definitions can pass its own.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from arrears.functions.dates import col_of


def nz(c: Column | str) -> Column:
    c = col_of(c)
    return F.when(c == 0, F.lit(1)).otherwise(c)


def ratio(num: Column | str, den: Column | str, zero: Callable[[Column], Column] = nz) -> Column:
    """``num / zero(den)`` in double precision."""
    return col_of(num).cast("double") / zero(col_of(den).cast("double"))


def strict_greatest(a: Column | str, b: Column | str) -> Column:
    a, b = col_of(a), col_of(b)
    return F.when(a.isNotNull() & b.isNotNull(), F.greatest(a, b))


def flag(predicate: Column) -> Column:
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def growth(cur: Column | str, prev: Column | str) -> Column:
    """Relative change ``(cur - prev) / nz(prev)``; NULL if either is NULL."""
    cur, prev = col_of(cur).cast("double"), col_of(prev).cast("double")
    return (cur - prev) / nz(prev)


@dataclass(frozen=True)
class Rules:
    """Definitions that differ between lenders, as functions of columns.

    ``replace_zero(denominator)`` is what a ratio divides by, and
    ``growth_rate(current, previous)`` the monthly growth of the loan-to-value
    ratio. Both get doubles or decimals and may return NULL.
    """

    replace_zero: Callable[[Column], Column] = nz
    growth_rate: Callable[[Column, Column], Column] = growth


DEFAULT_RULES = Rules()


def ratio_above(num: Column | str, den: Column | str, threshold_num: int, threshold_den: int,
                zero: Callable[[Column], Column] = nz) -> Column:
    """Exact test of ``num / zero(den) > threshold_num / threshold_den`` on decimals.

    Cross-multiplies instead of dividing, so a balance of 0.28 over a limit of
    0.35 is exactly 0.8 and not above it. NULL inputs give NULL (flag() maps
    that to 0).
    """
    num = col_of(num).cast("decimal(30,2)")
    den = zero(col_of(den)).cast("decimal(34,6)")
    lhs = num * F.lit(threshold_den)
    rhs = den * F.lit(threshold_num)
    return F.when(den > 0, lhs > rhs).when(den < 0, lhs < rhs)
