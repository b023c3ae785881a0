"""Trailing-window features over the monthly history.

For an as-of month-end D and horizon T, the cohort is every customer with a
history row at D, and the window is its rows dated in the T month-ends
ending at D. Means divide by T (absent months count as zero). Each of the 33
features is one aggregate expression, restricted to the window by a
``when``; several horizons therefore share one scan and one ``groupBy`` of
the history, and the cohort test is an aggregate too (no join).

Input is the history produced by ``arrears.operators.history.merge_history``
(it carries the helper columns ``_idx``, ``_g`` and ``_prev_marker``).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrears.functions import as_date, require_month_end, shift
from arrears.sources.schemas import HORIZON_CODES, HORIZON_FEATURES, HORIZON_NAMES, MONTHLY_COLUMNS

FAMILIES = {
    "window_exposure": ["exposure_mean", "exposure_max"],
    "window_repayment": ["paid_to_limit_min", "paid_to_limit_max", "paid_to_limit_mean",
                         "paid_to_balance_mean", "overpaid_share", "paid_share"],
    "window_delinquency": ["dpd_worst_max", "dpd_worst_min", "months_dpd_gt0", "months_dpd_gt10",
                           "months_dpd_gt30", "months_dpd_gt60", "months_dpd_gt90", "months_dpd_1_10",
                           "months_dpd_11_30", "months_dpd_31_60", "months_dpd_61_90"],
    "window_credit_grade": ["grade_worst", "pre_grade_worst", "months_grade_bad", "months_pre_grade_bad"],
    "window_utilization": ["utilization_mean", "utilization_max", "utilization_min",
                           "util_gt80_share", "util_gt100_share"],
    "window_ltv": ["ltv_max", "ltv_min", "ltv_mean"],
}
# The 31 summary features, in published order.
SUMMARY_NAMES = [n for n in HORIZON_NAMES if n not in ("ltv_growth", "paydown_streak")]
TYPES = dict(HORIZON_FEATURES)


def month_number(d: _dt.date) -> int:
    return d.year * 12 + d.month


def feature_expressions(agg, t: int, m: Column, streak: Column) -> dict[str, Column]:
    """The 33 window features (plus the plain growth mean) for horizon ``t``.

    ``agg(fn, column)`` applies an aggregate function to a column restricted
    to the window (a conditional aggregate, or an aggregate over a range
    frame); ``m`` is the as-of month index and ``streak`` the paydown-streak
    expression of that form."""
    tt = F.lit(float(t))

    def mean(c: str) -> Column:
        return agg(F.sum, F.col(c)).cast("double") / tt

    def share(pred: Column) -> Column:
        return agg(F.sum, F.when(pred, 1).otherwise(0)).cast("double") / tt

    markers = agg(F.count, F.when(F.col("d149") >= 1, F.lit(1)))
    growth_sum = agg(F.sum, F.col("_g"))
    return {
        "exposure_mean": mean("d1_d4"),
        "exposure_max": agg(F.max, F.col("d1_d4")),
        "ltv_growth": growth_sum * (markers + 2) / tt,
        "paid_to_limit_min": agg(F.min, F.col("d156")),
        "paid_to_limit_max": agg(F.max, F.col("d156")),
        "paid_to_limit_mean": mean("d156"),
        "dpd_worst_max": agg(F.max, F.col("d148")),
        "dpd_worst_min": agg(F.min, F.col("d148")),
        "months_dpd_gt0": agg(F.sum, F.col("d43_d46")),
        "months_dpd_gt10": agg(F.sum, F.col("d63")),
        "months_dpd_gt30": agg(F.sum, F.col("d64")),
        "months_dpd_gt60": agg(F.sum, F.col("d65")),
        "months_dpd_gt90": agg(F.sum, F.col("d66")),
        "months_dpd_1_10": agg(F.sum, F.col("d67_d70")),
        "months_dpd_11_30": agg(F.sum, F.col("d71_d74")),
        "months_dpd_31_60": agg(F.sum, F.col("d75_d78")),
        "months_dpd_61_90": agg(F.sum, F.col("d79_d82")),
        "grade_worst": agg(F.max, F.col("d158")),
        "pre_grade_worst": agg(F.max, F.col("d87_d90")),
        "months_grade_bad": agg(F.sum, F.col("d91_d94")),
        "months_pre_grade_bad": agg(F.sum, F.col("d95_d98")),
        "paydown_streak": streak,
        "paid_to_balance_mean": mean("d159"),
        "overpaid_share": share(F.col("d159") > 1),
        "paid_share": share(F.col("d123_d126") > 0),
        "utilization_mean": mean("d127"),
        "utilization_max": agg(F.max, F.col("d127")),
        "utilization_min": agg(F.min, F.col("d127")),
        "util_gt80_share": mean("d140_d143"),
        "util_gt100_share": mean("d144_d147"),
        "ltv_max": agg(F.max, F.col("ltv_ratio")),
        "ltv_min": agg(F.min, F.col("ltv_ratio")),
        "ltv_mean": mean("ltv_ratio"),
        "ltv_growth_mean": growth_sum / tt,
    }


def window_aggregates(m: int, months: int) -> dict[str, Column]:
    """The window features for horizon ``months`` at month index ``m`` as aggregate
    expressions over history rows (rows outside the window are ignored)."""
    t = int(months)
    inwin = (F.col("_idx") > m - t) & (F.col("_idx") <= m)

    def agg(fn, c: Column) -> Column:
        return fn(F.when(inwin, c))

    marker = inwin & (F.col("d149") >= 1)
    # Longest run of month-ends without a marker among the T ending at D: the
    # largest distance between neighbouring markers (with sentinels at D - T
    # and D + 1) minus one.
    start = F.lit(m - t)
    gap_before = F.max(F.when(marker, F.col("_idx") - F.greatest(F.coalesce("_prev_marker", start), start) - 1))
    last_marker = F.max(F.when(marker, F.col("_idx")))
    streak = F.greatest(F.coalesce(gap_before, F.lit(-1)), F.lit(m) - F.coalesce(last_marker, start))
    return feature_expressions(agg, t, F.lit(m), streak)


def _bounded(history: DataFrame, m: int, longest: int) -> DataFrame:
    return history.where((F.col("_idx") > m - longest) & (F.col("_idx") <= m))


def _aggregate(history: DataFrame, as_of, months: int, names: list[str]) -> DataFrame:
    """One row per cohort customer with the named features for one horizon."""
    as_of = require_month_end(as_of)
    m = month_number(as_of)
    aggs = window_aggregates(m, months)
    out = (_bounded(history, m, months)
           .groupBy("customer_id")
           .agg(F.max(F.when(F.col("_idx") == m, 1)).alias("_cohort"),
                *[aggs[n].cast(TYPES.get(n, "double")).alias(n) for n in names])
           .where(F.col("_cohort") == 1))
    return out.select("customer_id", F.lit(as_of).alias("snapshot_date"),
                      F.lit(int(months)).alias("period_window"), *names)


def horizon_features(history: DataFrame, as_of, months: int) -> DataFrame:
    """The 33 trailing-window features under horizon-neutral names."""
    return _aggregate(history, as_of, months, HORIZON_NAMES)


def window_summary(history: DataFrame, as_of, months: int) -> DataFrame:
    """The 31 summary aggregates (all but LTV growth and the paydown streak)."""
    return _aggregate(history, as_of, months, SUMMARY_NAMES)


def window_family(history: DataFrame, as_of, months: int, family: str) -> DataFrame:
    return _aggregate(history, as_of, months, FAMILIES[family])


def window_exposure(history, as_of, months):
    """Mean and peak exposure over the window."""
    return window_family(history, as_of, months, "window_exposure")


def window_repayment(history, as_of, months):
    """Payment-to-limit range and mean, payment-to-balance mean, paid shares."""
    return window_family(history, as_of, months, "window_repayment")


def window_delinquency(history, as_of, months):
    """DPD extremes and months above each threshold or within each band."""
    return window_family(history, as_of, months, "window_delinquency")


def window_credit_grade(history, as_of, months):
    """Worst grades and months graded above 2."""
    return window_family(history, as_of, months, "window_credit_grade")


def window_utilization(history, as_of, months):
    """Utilisation mean and range, shares of months above 80% and 100%."""
    return window_family(history, as_of, months, "window_utilization")


def window_ltv(history, as_of, months):
    """Portfolio LTV range and mean."""
    return window_family(history, as_of, months, "window_ltv")


def ltv_growth(history, as_of, months):
    """LTV growth as published (sum of growth x (markers + 2) / T) and as the
    plain mean (sum / T)."""
    return _aggregate(history, as_of, months, ["ltv_growth", "ltv_growth_mean"])


def paydown_streak(history, as_of, months):
    """Longest run of window months whose exposure did not hold or grow."""
    return _aggregate(history, as_of, months, ["paydown_streak"])


def publish_horizon(features: DataFrame, months: int) -> DataFrame:
    """Rename horizon-neutral features to the table's published codes."""
    codes = HORIZON_CODES[int(months)]
    return features.select("customer_id", "snapshot_date", "period_window",
                           *[F.col(n).alias(c) for n, c in zip(HORIZON_NAMES, codes)])


def all_horizons(history: DataFrame, as_of, horizons=(3, 6, 9, 12)) -> DataFrame:
    """The 32 monthly features and every horizon's 33 for one as-of date in one
    aggregation: one row per cohort customer, columns named by published code."""
    as_of = require_month_end(as_of)
    out = wide_features(history, month_number(as_of), ("customer_id",), horizons)
    return out.select("customer_id", F.lit(as_of).alias("snapshot_date"), *[c for c in out.columns if c != "customer_id"])


def wide_features(history: DataFrame, m: int, keys: tuple[str, ...], horizons=(3, 6, 9, 12)) -> DataFrame:
    """``keys``, the 32 monthly features at month index ``m`` and every horizon's 33,
    for the keys with a history row at ``m``."""
    exprs = [F.max(F.when(F.col("_idx") == m, F.col(c))).alias(c) for c in MONTHLY_COLUMNS[2:]]
    for t in horizons:
        aggs = window_aggregates(m, t)
        codes = HORIZON_CODES[int(t)]
        exprs += [aggs[n].cast(TYPES[n]).alias(c) for n, c in zip(HORIZON_NAMES, codes)]
    return (_bounded(history, m, max(horizons))
            .groupBy(*keys)
            .agg(F.max(F.when(F.col("_idx") == m, 1)).alias("_cohort"), *exprs)
            .where(F.col("_cohort") == 1)
            .drop("_cohort"))


def horizon_table(wide: DataFrame, months: int) -> DataFrame:
    """One published horizon table projected from ``all_horizons`` output."""
    return wide.select("customer_id", "snapshot_date", F.lit(int(months)).alias("period_window"),
                       *HORIZON_CODES[int(months)])


def trailing_window(history: DataFrame, as_of, months: int) -> DataFrame:
    """The cohort's history rows in the window, tagged with D and T."""
    as_of = require_month_end(as_of)
    m = month_number(as_of)
    cohort = F.max(F.when(F.col("_idx") == m, 1)).over(Window.partitionBy("customer_id"))
    rows = (_bounded(history, m, months)
            .withColumn("_cohort", cohort).where(F.col("_cohort") == 1))
    return rows.select(*MONTHLY_COLUMNS, F.lit(as_of).alias("snapshot_date_root"),
                       F.lit(int(months)).alias("period_window"))


def lagged_window(history: DataFrame, as_of, lag: int, months: int) -> DataFrame:
    """The cohort's rows in the window ending ``lag`` months before D,
    re-dated forward by ``lag`` (ratios d149/d150 left out)."""
    as_of = require_month_end(as_of)
    m = month_number(as_of)
    hi, lo = m - int(lag), m - int(lag) - int(months)
    cohort = F.max(F.when(F.col("_idx") == m, 1)).over(Window.partitionBy("customer_id"))
    rows = (history.where(((F.col("_idx") > lo) & (F.col("_idx") <= hi)) | (F.col("_idx") == m))
            .withColumn("_cohort", cohort)
            .where((F.col("_cohort") == 1) & (F.col("_idx") > lo) & (F.col("_idx") <= hi)))
    feats = [c for c in MONTHLY_COLUMNS[2:] if c not in ("d149", "d150")]
    return rows.select("customer_id", F.lit(as_of).alias("snapshot_date_root"),
                       shift("snapshot_date", int(lag)).alias("snapshot_date"),
                       F.lit(int(lag)).alias("lag"), *feats)
