"""Alerts for customers that newly exceed a number of days past due, kept current from the record stream.

An alert belongs to a customer, a month and a threshold that the customer did
not exceed the month before. It follows from the stored monthly rows of both
months. So after each batch, the alerts of the months whose rows were rebuilt
are replaced as a whole: a repeated delivery or a restart adds none, a late
record can raise one for an old month, or withdraw that of the month after.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.functions import shift, shift_date, strict_greatest
from arrears.operators.history import one_row_per_key
from arrears.operators.monthly import active_loans
from arrears.sources import LOAN_SCHEMA, MONTHLY_SCHEMA, read_store, replace_months

#: Days past due, and the monthly flag that says whether they are exceeded.
THRESHOLDS = {0: "d43_d46", 10: "d63", 30: "d64", 60: "d65", 90: "d66"}
KEYS = ["customer_id", "snapshot_date"]


def new_crossings(monthly: DataFrame, before: DataFrame, records: DataFrame) -> DataFrame:
    """Alerts of the rows of ``monthly``.

    ``before`` has the history rows of the months before, ``records`` the clean
    loan records. ``known_at`` is when the first record beyond the threshold was
    loaded: records are reduced to one row per customer and month for it.
    """
    flags = list(THRESHOLDS.values())
    past = before.select("customer_id", shift("snapshot_date", 1).alias("snapshot_date"), *[F.col(c).alias(f"_{c}") for c in flags])
    row_dpd = strict_greatest("dpd", "dpd_peak")
    known = active_loans(records).groupBy(*KEYS).agg(
        *[F.min(F.when(row_dpd > t, F.col("loaded_at"))).alias(f"_at{t}") for t in THRESHOLDS])
    crossed = F.array(*[F.when((F.col(c) == 1) & (F.coalesce(F.col(f"_{c}"), F.lit(0)) != 1),
                               F.struct(F.lit(t).alias("threshold"), F.col(f"_at{t}").alias("known_at")))
                        for t, c in THRESHOLDS.items()])
    return (monthly.join(past, KEYS, "left").join(known, KEYS)
            .select(*KEYS, F.col("d32_d35").alias("dpd"), F.explode(F.array_compact(crossed)).alias("_c"))
            .select(*KEYS, "_c.threshold", "dpd", "_c.known_at"))


def refresh_alerts(months: list[dt.date], clean_path: str, archive: DataFrame, monthly_path: str, alert_path: str) -> None:
    """Replace the alerts of ``months``, whose monthly rows have just been rebuilt."""
    if not months:
        return
    spark = archive.sparkSession
    earlier = [shift_date(m, -1) for m in months]
    stored = read_store(spark, monthly_path, MONTHLY_SCHEMA)
    before = stored.where(F.col("snapshot_date").isin(earlier))
    archived = archive.where(F.col("snapshot_date").isin(earlier) & F.col("customer_id").isNotNull()).join(
        before.select(*KEYS), KEYS, "left_anti")
    records = read_store(spark, clean_path, LOAN_SCHEMA)
    wanted = F.col("snapshot_date").isin(months)
    replace_months(new_crossings(stored.where(wanted), before.unionByName(one_row_per_key(archived)), records.where(wanted)),
                   alert_path, months)
