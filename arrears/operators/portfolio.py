"""Portfolio monitoring over the monthly history and the clean records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrears.functions import month_index

QUANTILES = [round(0.1 * i, 1) for i in range(1, 10)]


def dpd_band(m: F.Column) -> F.Column:
    """Band of a worst-DPD value, as in the band flags."""
    return (F.when(m.isNull(), "unknown").when(m == 0, "current").when(m <= 10, "1_10")
            .when(m <= 30, "11_30").when(m <= 60, "31_60").when(m <= 90, "61_90").otherwise("over_90"))


def portfolio_monthly_summary(history: DataFrame) -> DataFrame:
    """Per month-end: customers, total exposure, DPD>30 and bad-grade counts,
    mean utilisation."""
    return (history.groupBy("snapshot_date")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum("d1_d4").cast("decimal(38,2)").alias("total_exposure"),
                 F.count(F.when(F.col("d64") == 1, 1)).alias("dpd30_customers"),
                 F.count(F.when(F.col("d91_d94") == 1, 1)).alias("grade_bad_customers"),
                 F.avg("d127").alias("mean_utilization"))
            .select("snapshot_date", "customers", "total_exposure", "dpd30_customers",
                    (F.col("dpd30_customers") / F.col("customers")).cast("double").alias("dpd30_share"),
                    "grade_bad_customers", "mean_utilization"))


def dpd_band_transitions(history: DataFrame) -> DataFrame:
    """Customers moving from one DPD band to another between consecutive
    month-ends (roll rates)."""
    w = Window.partitionBy("customer_id").orderBy("_m")
    rows = (history.select("customer_id", "snapshot_date", dpd_band(F.col("d32_d35")).alias("band"))
            .withColumn("_m", month_index("snapshot_date"))
            .withColumn("_prev_m", F.lag("_m").over(w))
            .withColumn("from_band", F.lag("band").over(w)))
    moves = rows.where(F.col("_prev_m") == F.col("_m") - 1)
    return (moves.groupBy(F.col("snapshot_date").alias("month_end"), "from_band", F.col("band").alias("to_band"))
            .agg(F.count(F.lit(1)).alias("customers")))


def top_exposure_customers(monthly: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` largest exposures of one month with their portfolio share."""
    rows = monthly.where(F.col("d1_d4").isNotNull())
    total = rows.select(F.sum("d1_d4")).scalar()
    order = [F.col("d1_d4").desc(), F.col("customer_id").asc()]
    top = rows.select("customer_id", "d1_d4").orderBy(*order).limit(int(k))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "customer_id", "d1_d4",
                      (F.col("d1_d4").cast("double") / total.cast("double")).alias("share"))


def vintage_delinquency(clean: DataFrame, bad_dpd: int = 30) -> DataFrame:
    """Share of each disbursement-month vintage's facilities that went more
    than ``bad_dpd`` days past due by each month on book."""
    by_fac = Window.partitionBy("facility_id")
    recs = (clean.where(F.col("facility_id").isNotNull())
            .select("facility_id", "snapshot_date", "disburse_date", "dpd")
            .withColumn("vintage", F.last_day(F.min("disburse_date").over(by_fac)))
            .where(F.col("vintage").isNotNull())
            .withColumn("mob", month_index("snapshot_date") - month_index("vintage")))
    facilities = (recs.groupBy("facility_id", "vintage")
                  .agg(F.max(F.when(F.col("mob") >= 0, F.col("mob"))).alias("max_mob"),
                       F.min(F.when((F.col("mob") >= 0) & (F.col("dpd") > bad_dpd), F.col("mob"))).alias("bad_mob")))
    vintages = facilities.groupBy("vintage").agg(F.count(F.lit(1)).alias("facilities"),
                                                 F.max("max_mob").alias("max_mob"))
    grid = vintages.where(F.col("max_mob").isNotNull()).select(
        "vintage", "facilities", F.explode(F.sequence(F.lit(0), F.col("max_mob"))).alias("months_on_book"))
    first_bad = (facilities.where(F.col("bad_mob").isNotNull())
                 .groupBy("vintage", F.col("bad_mob").alias("months_on_book"))
                 .agg(F.count(F.lit(1)).alias("new_bad")))
    curve = Window.partitionBy("vintage").orderBy("months_on_book").rowsBetween(Window.unboundedPreceding, 0)
    out = (grid.join(first_bad, ["vintage", "months_on_book"], "left")
           .withColumn("bad", F.sum(F.coalesce("new_bad", F.lit(0))).over(curve)))
    return out.select("vintage", F.col("months_on_book").cast("int"), "facilities",
                      F.col("bad").cast("long"),
                      (F.col("bad") / F.col("facilities")).cast("double").alias("bad_share"))


def approx_feature_quantiles(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles of utilisation (d127) and exposure (d1_d4) per month."""
    per_month = history.groupBy("snapshot_date").agg(
        F.percentile_approx(F.col("d127"), QUANTILES, accuracy).alias("d127"),
        F.percentile_approx(F.col("d1_d4").cast("double"), QUANTILES, accuracy).alias("d1_d4"))
    parts = []
    for feature in ("d127", "d1_d4"):
        parts.append(per_month.where(F.col(feature).isNotNull()).select(
            "snapshot_date", F.lit(feature).alias("feature"), F.posexplode(feature).alias("_i", "value")))
    both = parts[0].unionByName(parts[1])
    return both.select("snapshot_date", "feature", F.round((F.col("_i") + 1) / 10.0, 1).alias("q"),
                       F.col("value").cast("double"))


def approx_distinct_customers_by_month(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per month (HyperLogLog++). Repeated
    records need no dedup: a sketch ignores repeats."""
    return valid.groupBy("snapshot_date").agg(
        F.approx_count_distinct("customer_id", rsd).cast("long").alias("customers"))


def approx_heavy_customers(valid: DataFrame, share: float = 0.05) -> DataFrame:
    """Customers holding at least ``share`` of all clean records (hot keys).

    Repeated deliveries are dropped by record id, then records are counted per
    customer with partial sums, so the hottest customer never sits in one task."""
    counts = valid.dropDuplicates(["record_id"]).groupBy("customer_id").agg(F.count("*").alias("records"))
    total = counts.select(F.sum("records")).scalar()
    return (counts.where(F.col("records") >= share * total)
            .select("customer_id", "records", (F.col("records") / total).cast("double").alias("share")))
