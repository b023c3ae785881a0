"""Training rows: events, each with the features that were published before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrears.functions import month_index, strict_greatest
from arrears.operators.distribution import PUBLISHED_FEATURES


def features_before(events: DataFrame, published: DataFrame, date: str = "event_date") -> DataFrame:
    """``events`` (``customer_id``, ``date``, ...) with ``features_date`` and the features of the
    customer's last row of ``published`` dated before the event; NULL if there is none.

    Features are month-end rows. Each is copied to the months without a newer one,
    so events find theirs by an equal customer and month: no range join, and the
    events of one large customer spread over its months. Only months that have
    events of the customer get a copy, so few of the wide rows move.
    """
    last = events.agg(F.max(month_index(date))).first()[0] or 0
    newer = F.lead("_m").over(Window.partitionBy("customer_id").orderBy("_m"))
    # One row per customer with at most one number for each calendar month.
    wanted = events.groupBy("customer_id").agg(F.collect_set(month_index(date) - 1).alias("_months"))
    features = (published.select("customer_id", F.col("snapshot_date").alias("features_date"), *PUBLISHED_FEATURES)
                .withColumn("_m", month_index("features_date")).where(F.col("_m") < last)
                .withColumn("_upto", F.coalesce(newer, F.lit(last)) - 1)
                .join(wanted, "customer_id")
                .withColumn("_month", F.explode(F.filter("_months", lambda m: m.between(F.col("_m"), F.col("_upto")))))
                .drop("_m", "_upto", "_months"))
    # The last month-end before a date is that of the month before.
    return events.withColumn("_month", month_index(date) - 1).join(features, ["customer_id", "_month"], "left").drop("_month")


def new_loans(clean: DataFrame, months: int = 12, days: int = 90) -> DataFrame:
    """Per customer and facility its first disbursement as ``event_date``, and ``defaulted``: 1 if it was more than
    ``days`` days past due within ``months`` months, 0 if not, NULL if it was never reported in that time."""
    first = F.min("disburse_date").alias("event_date")
    dpd = strict_greatest("dpd", "dpd_peak")
    worst = clean.where("facility_id IS NOT NULL").groupBy("customer_id", "facility_id", "snapshot_date").agg(
        first, F.max((dpd > days).cast("int")).alias("late"))
    return worst.groupBy("customer_id", "facility_id").agg(
        F.min("event_date").alias("event_date"), F.collect_list(F.struct("snapshot_date", "late")).alias("seen")).where(
        "event_date IS NOT NULL").withColumn("defaulted", F.array_max(F.transform(
            F.filter("seen", lambda s: (s["snapshot_date"] > F.col("event_date"))
                     & (s["snapshot_date"] <= F.add_months("event_date", months))),
            lambda s: F.coalesce(s["late"], F.lit(0))))).drop("seen")
