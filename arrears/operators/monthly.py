"""Monthly credit-behaviour features: loan records -> customer x month-end.

All 32 features decompose through the facility grain, so the whole monthly
table is two aggregations and no join:

1. ``facility_rollup``: group the active records by customer, month and
   facility (map-side partial aggregation applies; a customer with many
   facilities spreads over many groups);
2. ``customer_rollup``: group those partials by customer and month, then
   derive flags and ratios as plain column expressions.

The single-family operators (``loan_age``, ``monthly_dpd`` ...) project the
same definitions, so each feature is defined exactly once and Catalyst
prunes the aggregates a caller does not select.

Inputs are clean records (see ``arrears.sources.clean_records``). The
month-over-month ratios d149/d150 need the previous month's stored row and
are added by ``arrears.operators.history``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears.functions import DEFAULT_RULES, Rules, flag, months_between, ratio, ratio_above, strict_greatest

KEYS = ["customer_id", "snapshot_date"]
END_DATES = ("facility_maturity", "loan_maturity", "withdraw_date")


def is_active() -> Column:
    """Each end date is NULL or falls in the snapshot month or later."""
    month_start = F.trunc("snapshot_date", "month")
    cond = F.lit(True)
    for name in END_DATES:
        cond = cond & (F.col(name).isNull() | (F.col(name) >= month_start))
    return cond


def active_loans(records: DataFrame) -> DataFrame:
    """Drop records whose facility expired, loan matured or facility was
    withdrawn in an earlier month than the snapshot. A record maturing later
    in the snapshot month itself stays."""
    return records.where(is_active())


def facility_rollup(active: DataFrame, rules: Rules = DEFAULT_RULES, by: tuple[str, ...] = ()) -> DataFrame:
    """Per customer, month and facility partial aggregates (NULL facility_id
    forms one facility). ``by`` adds keys, for several versions of a month side by side."""
    row_dpd = strict_greatest("dpd", "dpd_peak")
    collateral = F.col("disbursed_original").cast("double") / rules.replace_zero(F.col("ltv"))
    return active.groupBy(*KEYS, "facility_id", *by).agg(
        F.max(months_between("snapshot_date", "disburse_date")).alias("f_age"),
        F.max(months_between("loan_maturity", "snapshot_date")).alias("f_remaining"),
        F.max(months_between("loan_maturity", "disburse_date")).alias("f_term"),
        F.sum("avg_balance").alias("f_exposure"),
        F.sum("balance").alias("f_balance"),
        F.max("balance").alias("f_balance_max"),
        F.sum("payment").alias("f_payment"),
        F.sum("disbursed").alias("f_disbursed"),
        F.sum(collateral).alias("f_collateral"),
        F.max("credit_limit").alias("f_limit_max"),
        F.max(row_dpd).alias("f_row_dpd_max"),
        F.min(row_dpd).alias("f_row_dpd_min"),
        F.max("dpd").alias("f_dpd_max"),
        F.max("dpd_peak").alias("f_peak_max"),
        F.max("grade").alias("f_grade"),
        F.max("pre_grade").alias("f_pre_grade"),
    ).withColumn("f_limit", effective_limit())


def effective_limit() -> Column:
    """Largest authorised limit; if NULL or 0, the disbursed total; if that is
    NULL, the balance total."""
    lim = F.col("f_limit_max")
    return F.coalesce(F.when(lim != 0, lim), F.col("f_disbursed"), F.col("f_balance")).cast("decimal(28,2)")


def facility_limits(active: DataFrame) -> DataFrame:
    """Per customer and facility: summed balance and payment, effective limit."""
    return facility_rollup(active).select(
        *KEYS, "facility_id",
        F.col("f_balance").alias("balance"),
        F.col("f_payment").alias("payment"),
        F.col("f_limit").alias("effective_limit"),
    )


def customer_rollup(facilities: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Customer-month totals of the facility partials (internal names)."""
    return facilities.groupBy(*KEYS, *by).agg(
        F.max("f_age").alias("c_age"),
        F.max("f_remaining").alias("c_remaining"),
        F.max("f_term").alias("c_term"),
        F.sum("f_exposure").cast("decimal(28,2)").alias("c_exposure"),
        F.sum("f_balance").alias("c_balance"),
        F.max("f_balance_max").alias("c_balance_max"),
        F.sum("f_payment").cast("decimal(28,2)").alias("c_payment"),
        F.sum("f_disbursed").alias("c_disbursed"),
        F.sum("f_collateral").alias("c_collateral"),
        F.sum("f_limit").alias("c_limit"),
        F.max("f_row_dpd_max").alias("c_dpd_max"),
        F.min("f_row_dpd_min").alias("c_dpd_min"),
        F.max("f_dpd_max").alias("c_dpd_raw_max"),
        F.max("f_peak_max").alias("c_peak_max"),
        F.max("f_grade").alias("c_grade"),
        F.max("f_pre_grade").alias("c_pre_grade"),
    )


def _dpd_flags(m: Column) -> dict[str, Column]:
    return {
        "d43_d46": flag(m > 0),
        "d63": flag(m > 10),
        "d64": flag(m > 30),
        "d65": flag(m > 60),
        "d66": flag(m > 90),
        "d67_d70": flag((m > 0) & (m <= 10)),
        "d71_d74": flag((m > 10) & (m <= 30)),
        "d75_d78": flag((m > 30) & (m <= 60)),
        "d79_d82": flag((m > 60) & (m <= 90)),
    }


def feature_columns(rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """The 32 monthly features as expressions over ``customer_rollup``'s
    output, under their published codes, in published order (d149 and d150
    are NULL here; the history step fills them)."""
    m = F.col("c_dpd_max")
    flags = _dpd_flags(m)
    exposure = F.col("c_exposure")
    paid = F.col("c_payment")
    balance = F.col("c_balance")
    limit = F.col("c_limit")
    zero = rules.replace_zero
    return {
        "d9": F.col("c_age"),
        "d11": F.col("c_remaining"),
        "d12": F.col("c_term"),
        "d1_d4": exposure,
        "d32_d35": m,
        "d36_d39": F.col("c_dpd_min"),
        "ltv_ratio": ratio("c_disbursed", "c_collateral", zero),
        "d43_d46": flags["d43_d46"],
        "d63": flags["d63"],
        "d64": flags["d64"],
        "d65": flags["d65"],
        "d66": flags["d66"],
        "d67_d70": flags["d67_d70"],
        "d71_d74": flags["d71_d74"],
        "d75_d78": flags["d75_d78"],
        "d79_d82": flags["d79_d82"],
        "d87_d90": F.col("c_pre_grade"),
        "d91_d94": flag(F.col("c_grade") > 2),
        "d95_d98": flag(F.col("c_pre_grade") > 2),
        "d119_d122": flag(paid > balance),
        "d123_d126": paid,
        "d127": ratio(balance, limit, zero),
        "d140_d143": flag(ratio_above(balance, limit, 4, 5, zero)),
        "d144_d147": flag(ratio_above(balance, limit, 1, 1, zero)),
        "d148": strict_greatest("c_dpd_raw_max", "c_peak_max"),
        "d149": F.lit(None).cast("double"),
        "d150": F.lit(None).cast("double"),
        "d154": exposure,
        "d155": F.col("c_balance_max"),
        "d156": ratio(paid, limit, zero),
        "d158": F.col("c_grade"),
        "d159": ratio(paid, balance, zero),
    }


def monthly_base(active: DataFrame, rules: Rules = DEFAULT_RULES, by: tuple[str, ...] = ()) -> DataFrame:
    """All 34 monthly columns for every customer-month of ``active`` (ratios
    to the previous month left NULL), then the keys ``by``."""
    cols = feature_columns(rules)
    return customer_rollup(facility_rollup(active, rules, by), by).select(
        *KEYS, *[c.alias(name) for name, c in cols.items()], *by)


def _family(active: DataFrame, names: list[str]) -> DataFrame:
    cols = feature_columns()
    return customer_rollup(facility_rollup(active)).select(*KEYS, *[cols[n].alias(n) for n in names])


def loan_age(active: DataFrame) -> DataFrame:
    """d9: months since the oldest disbursement among active loans."""
    return _family(active, ["d9"])


def remaining_term(active: DataFrame) -> DataFrame:
    """d11: longest time left to loan maturity (negative once matured)."""
    return _family(active, ["d11"])


def original_term(active: DataFrame) -> DataFrame:
    """d12: longest disbursement-to-maturity term."""
    return _family(active, ["d12"])


def monthly_exposure(active: DataFrame) -> DataFrame:
    """d1_d4 (= d154) total average balance, d155 largest record balance."""
    return _family(active, ["d1_d4", "d154", "d155"])


def monthly_dpd(active: DataFrame) -> DataFrame:
    """Worst/best record DPD (NULL when either DPD field is NULL) and d148."""
    return _family(active, ["d32_d35", "d36_d39", "d148"])


def dpd_threshold_flags(active: DataFrame) -> DataFrame:
    """Worst DPD above 0, 10, 30, 60, 90."""
    return _family(active, ["d43_d46", "d63", "d64", "d65", "d66"])


def dpd_band_flags(active: DataFrame) -> DataFrame:
    """Exclusive bands 1-10, 11-30, 31-60, 61-90 of the worst DPD."""
    return _family(active, ["d67_d70", "d71_d74", "d75_d78", "d79_d82"])


def monthly_credit_grade(active: DataFrame) -> DataFrame:
    """Worst grades before/after the bureau's adjustment and flags above 2."""
    return _family(active, ["d87_d90", "d91_d94", "d95_d98", "d158"])


def monthly_repayment(active: DataFrame) -> DataFrame:
    """Overpaid flag, amount paid, paid-to-balance ratio."""
    return _family(active, ["d119_d122", "d123_d126", "d159"])


def portfolio_ltv(active: DataFrame) -> DataFrame:
    """Disbursed total over implied collateral value."""
    return _family(active, ["ltv_ratio"])


def limit_utilization(active: DataFrame) -> DataFrame:
    """Balance and payment over summed effective limits, 80%/100% flags."""
    return _family(active, ["d127", "d140_d143", "d144_d147", "d156"])
