"""Data-quality checks of the raw records and the feature archive.

All checks are grouped aggregations: map-side partial aggregation keeps the
largest customer or facility from concentrating in one task, and totals that
scale a ratio (all clean records, the latest month) are scalar subqueries
rather than values pulled to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrears.functions import flag, is_month_end, month_index, shift, utc_day
from arrears.operators.monthly import is_active

DAY_MICROS = 86_400_000_000


def loaded_later_than(date_col: str, days: int) -> F.Column:
    """``loaded_at`` is more than ``days`` days after ``date_col`` 00:00 UTC."""
    limit = (F.unix_date(F.col(date_col)).cast("long") + int(days)) * F.lit(DAY_MICROS)
    return F.unix_micros("loaded_at") > limit


def snapshot_quality_report(raw: DataFrame, late_days: int = 7) -> DataFrame:
    """Per reported month: volume, repeats, missing customers, off-month-end
    dates, late loads and customers."""
    per_record = (raw.withColumn("month_end", F.last_day("snapshot_date"))
                  .groupBy("month_end", "record_id")
                  .agg(F.count(F.lit(1)).alias("copies"),
                       F.max("customer_id").alias("customer_id"),
                       F.max(F.col("customer_id").isNull().cast("int")).alias("no_customer"),
                       F.max((~is_month_end("snapshot_date")).cast("int")).alias("off_month_end"),
                       F.max(loaded_later_than("month_end", late_days).cast("int")).alias("late")))
    return (per_record.groupBy("month_end")
            .agg(F.sum("copies").alias("raw_rows"),
                 F.count(F.lit(1)).alias("distinct_records"),
                 F.sum("no_customer").cast("long").alias("null_customer"),
                 F.sum("off_month_end").cast("long").alias("not_month_end"),
                 F.sum("late").cast("long").alias("late_records"),
                 F.countDistinct("customer_id").alias("customers"))
            .select("month_end", "raw_rows", "distinct_records",
                    (F.col("raw_rows") - F.col("distinct_records")).alias("repeated_copies"),
                    "null_customer", "not_month_end", "late_records", "customers"))


def duplicate_records(raw: DataFrame) -> DataFrame:
    """Record ids delivered more than once, with their number of copies."""
    return (raw.groupBy("record_id")
            .agg(F.max("customer_id").alias("customer_id"), F.max("snapshot_date").alias("snapshot_date"),
                 F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def late_rows(clean: DataFrame, late_days: int = 7) -> DataFrame:
    """Clean records loaded more than ``late_days`` days after their month-end."""
    return (clean.where(loaded_later_than("snapshot_date", late_days))
            .select("record_id", "customer_id", "snapshot_date", "loaded_at",
                    F.datediff(utc_day("loaded_at"), F.col("snapshot_date")).alias("days_late")))


def facility_lifecycle(clean: DataFrame) -> DataFrame:
    """Per facility: reported span, months reported and missing, last active
    month and record count."""
    out = (clean.where(F.col("facility_id").isNotNull())
           .groupBy("facility_id")
           .agg(F.min("customer_id").alias("customer_id"),
                F.min("snapshot_date").alias("first_month"),
                F.max("snapshot_date").alias("last_month"),
                F.countDistinct("snapshot_date").alias("months_reported"),
                F.max(F.when(is_active(), F.col("snapshot_date"))).alias("last_active_month"),
                F.count(F.lit(1)).alias("records")))
    span = month_index("last_month") - month_index("first_month") + 1
    return out.select("facility_id", "customer_id", "first_month", "last_month", "months_reported",
                      (span - F.col("months_reported")).cast("long").alias("months_missing"),
                      "last_active_month", "records")


def customer_month_gaps(history: DataFrame) -> DataFrame:
    """Runs of month-ends without a history row between a customer's rows."""
    w = Window.partitionBy("customer_id").orderBy("_m")
    rows = (history.select("customer_id", "snapshot_date").withColumn("_m", month_index("snapshot_date"))
            .withColumn("_prev_m", F.lag("_m").over(w))
            .withColumn("_prev_date", F.lag("snapshot_date").over(w)))
    gaps = rows.where(F.col("_m") - F.col("_prev_m") > 1)
    return gaps.select("customer_id", shift("_prev_date", 1).alias("gap_start"),
                       shift("snapshot_date", -1).alias("gap_end"),
                       (F.col("_m") - F.col("_prev_m") - 1).cast("int").alias("gap_months"))


def records_per_customer_topk(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the most clean records and their share."""
    total = clean.select(F.count(F.lit(1))).scalar()
    top = (clean.groupBy("customer_id").agg(F.count(F.lit(1)).alias("records"))
           .orderBy(F.col("records").desc(), F.col("customer_id").asc()).limit(int(k)))
    rank = F.row_number().over(Window.orderBy(F.col("records").desc(), F.col("customer_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "customer_id", "records",
                      (F.col("records") / total).cast("double").alias("share"))


def late_row_recompute(valid: DataFrame, late_days: int = 7, reach: int = 12) -> DataFrame:
    """(customer, as-of date) pairs whose features late records changed.

    A late record of month m feeds as-of dates m to m + ``reach`` (up to the
    latest month of ``valid``). ``valid`` may repeat records: only the few late
    ones are searched for repeats. They are counted per customer and month
    before fanning out, so the fan-out is over a pre-aggregated table."""
    latest = valid.select(F.max("snapshot_date")).scalar()
    per_month = (valid.where(loaded_later_than("snapshot_date", late_days)).dropDuplicates(["record_id"])
                 .groupBy("customer_id", "snapshot_date").agg(F.count(F.lit(1)).alias("n")))
    fanned = (per_month.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(int(reach)))))
              .withColumn("as_of_date", shift("snapshot_date", F.col("_k")))
              .where(F.col("as_of_date") <= latest))
    return fanned.groupBy("customer_id", "as_of_date").agg(F.sum("n").alias("late_records"))


def _archive_flag_mismatch() -> F.Column:
    m = F.col("d32_d35")
    expected = {
        "d43_d46": flag(m > 0), "d63": flag(m > 10), "d64": flag(m > 30), "d65": flag(m > 60),
        "d66": flag(m > 90), "d67_d70": flag((m > 0) & (m <= 10)), "d71_d74": flag((m > 10) & (m <= 30)),
        "d75_d78": flag((m > 30) & (m <= 60)), "d79_d82": flag((m > 60) & (m <= 90)),
        "d91_d94": flag(F.col("d158") > 2), "d95_d98": flag(F.col("d87_d90") > 2),
    }
    bad = F.lit(False)
    for name, value in expected.items():
        bad = bad | ~F.col(name).eqNullSafe(value)
    return bad


def archive_quarantine(archive: DataFrame) -> DataFrame:
    """Archive rows failing a row check, with the check's name (a repeated
    row is listed once per extra copy)."""
    nulls = archive.where(F.col("customer_id").isNull()).withColumn("check_name", F.lit("null_customer"))
    mismatched = archive.where(_archive_flag_mismatch()).withColumn("check_name", F.lit("flag_mismatch"))
    cols = archive.columns
    w = Window.partitionBy(*cols).orderBy(F.lit(1))
    repeats = (archive.withColumn("_n", F.row_number().over(w)).where(F.col("_n") > 1).drop("_n")
               .withColumn("check_name", F.lit("repeated_row")))
    return nulls.unionByName(mismatched).unionByName(repeats)


def archive_validation(archive: DataFrame) -> DataFrame:
    """Counts of archive rows failing each check, and months missing."""
    cols = archive.columns
    copies = archive.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    repeated = copies.select(F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("long")).scalar()
    summary = archive.agg(
        F.count(F.when(F.col("customer_id").isNull(), 1)).alias("null_customer"),
        F.count(F.when(_archive_flag_mismatch(), 1)).alias("flag_mismatch"),
        (F.max(month_index("snapshot_date")) - F.min(month_index("snapshot_date")) + 1
         - F.countDistinct("snapshot_date")).cast("long").alias("missing_month"))
    return summary.select(F.explode(F.array(
        F.struct(F.lit("null_customer").alias("check_name"), F.col("null_customer").alias("failing")),
        F.struct(F.lit("repeated_row").alias("check_name"), repeated.alias("failing")),
        F.struct(F.lit("flag_mismatch").alias("check_name"), F.col("flag_mismatch").alias("failing")),
        F.struct(F.lit("missing_month").alias("check_name"),
                 F.coalesce(F.col("missing_month"), F.lit(0)).cast("long").alias("failing")),
    )).alias("c")).select("c.check_name", F.col("c.failing").cast("long").alias("failing"))
