"""Bring the published tables up to date with records that arrived since the last refresh, customer by customer."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.functions import shift_date, utc_timestamp
from arrears.operators import horizon as hz
from arrears.operators.backfill import rolling_horizons
from arrears.operators.distribution import differs
from arrears.plans import defaults as dft
from arrears.plans.features import TABLES, history_between, record_months
from arrears.sources import MONTHLY_COLUMNS, read_store, replace_months, without_erased
from arrears.sources.snapshots import in_range, valid_record
from arrears.sources.store import scratch_tables

KEYS = ["customer_id", "snapshot_date"]
CHANGES_SCHEMA = "table_name string, customer_id bigint, snapshot_date date, change string"


def changed_rows(new: DataFrame, stored: DataFrame) -> DataFrame:
    """The rows of ``new`` that ``stored`` lacks or holds with other values, and ``change`` ('added' or 'changed')."""
    old = stored.select(*KEYS, F.struct(*stored.columns).alias("_old"))
    other = reduce(lambda a, b: a | b, [differs(F.col(c), F.col(f"_old.{c}")) for c in new.columns if c not in KEYS])
    change = F.when(F.col("_old").isNull(), "added").when(other, "changed")
    return new.join(old, KEYS, "left").withColumn("change", change).where("change IS NOT NULL").drop("_old")


def refresh_changed_customers(spark: SparkSession, data_dir: str, since: str | _dt.datetime, out: str | None = None) -> DataFrame:
    """Update the five tables that ``publish_dates`` keeps in ``out`` and list the rows that are new or differ.

    ``since`` is the time of the last refresh. Only customers with records loaded
    after it are computed, from the month of their first such record on. Months
    without a change are not written; in the others, stored rows of all other
    customers are kept as they are. Each table is compared
    with what it holds, so a stopped or repeated refresh ends with the same tables,
    and a repetition lists only what was still open.

    The list is stored in ``out`` until the next refresh.
    """
    out = (out or dft.output_root(spark, data_dir)).rstrip("/")
    raw = dft.loans(spark, data_dir)
    dates = record_months(raw)
    with scratch_tables(spark, f"{out}/_scratch") as keep:
        fresh = raw.where(valid_record() & (F.col("loaded_at") > utc_timestamp(since)))
        customers = keep(without_erased(fresh.groupBy("customer_id").agg(F.min("snapshot_date").alias("_first")), out))

        def since_change(rows: DataFrame, months: int = 0) -> DataFrame:
            """The rows of changed customers from ``months`` before their first changed month on."""
            return rows.join(customers, "customer_id").where(F.col("snapshot_date") >= F.add_months("_first", -months)).select(*rows.columns)

        # A record counts from its own month on, in windows of 12 months whose first one is compared with the month before.
        first = customers.agg(F.min("_first")).first()[0]
        start = first and shift_date(first, -12)
        history = history_between(*[since_change(in_range(rows, start, None), 12) for rows in (raw, dft.archive(spark, data_dir))])
        wide = keep(since_change(rolling_horizons(history, carry=("_src",)).where(F.col("snapshot_date").isin(dates))))
        computed = [r[0] for r in wide.select("snapshot_date").distinct().collect()]
        changes = []
        for label, name, months in TABLES:
            new = hz.horizon_table(wide, months) if months else wide.where(F.col("_src") == 0).select(*MONTHLY_COLUMNS)
            stored = read_store(spark, f"{out}/{name}", new.schema)
            found = keep(changed_rows(new, since_change(stored.where(F.col("snapshot_date").isin(computed)))))
            changes.append(found.select(F.lit(label).alias("table_name"), *KEYS, "change"))
            touched = [r[0] for r in found.select("snapshot_date").distinct().collect()]
            others = stored.where(F.col("snapshot_date").isin(touched)).join(found.select(*KEYS), KEYS, "left_anti")
            replace_months(others.unionByName(found.drop("change")), f"{out}/{name}", touched)
        reduce(DataFrame.unionByName, changes).write.mode("overwrite").parquet(f"{out}/refreshed_rows")
    return spark.read.schema(CHANGES_SCHEMA).parquet(f"{out}/refreshed_rows")
