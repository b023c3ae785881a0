"""Jobs that remove stored data for good: raw records of old months."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.functions import require_month_end
from arrears.operators import history as hist
from arrears.plans import defaults as dft
from arrears.plans.features import history_between, upsert_history
from arrears.plans.quality import ingest_loan_snapshots
from arrears.sources import (
    LOAN_SCHEMA,
    MONTHLY_COLUMNS,
    MONTHLY_SCHEMA,
    read_retired,
    read_store,
    replace_months,
    retired_months,
    without_erased,
    write_partitioned,
)
from arrears.sources.store import path_exists, scratch_tables

RETIRE_THROUGH = _dt.date(2020, 12, 31)


def _digests(rows: DataFrame) -> dict[_dt.date, tuple[int, int]]:
    """Per month the number of rows, and a sum that changes with any value of any row."""
    digest = F.sum(F.xxhash64(*MONTHLY_COLUMNS).cast("decimal(38,0)"))
    return {r[0]: (r[1], r[2]) for r in rows.groupBy("snapshot_date").agg(F.count("*"), digest).collect()}


def retire_old_months(spark: SparkSession, data_dir: str, through=RETIRE_THROUGH, out: str | None = None) -> DataFrame:
    """Remove the clean records of all months up to ``through`` from the record store; their monthly features stay.

    Per month: its features are merged into the stored history and read back. If
    they are complete, the month is listed as retired and then its records are
    removed; else they stay. Later runs leave retired months alone, so late
    records can't change or clear them. A run that was stopped can be repeated.

    Returns all retired months up to ``through`` with the number of ``records``
    removed and of ``customers`` in the history. Later months can be computed with
    ``store=out`` (see ``features.inputs``).
    """
    through = require_month_end(through)
    out = (out or f"{dft.output_root(spark, data_dir)}/retention").rstrip("/")
    clean_path, history_path = f"{out}/clean_records", f"{out}/monthly_history"
    ingest_loan_snapshots(spark, data_dir, out)
    records = read_store(spark, clean_path, LOAN_SCHEMA).where(F.col("snapshot_date") <= F.lit(through))
    sizes = dict(records.groupBy("snapshot_date").count().collect())
    before = retired_months(spark, clean_path)
    due = [m for m in sizes if m not in before]
    archive = dft.archive(spark, data_dir)
    if not path_exists(spark, f"{history_path}/_SUCCESS"):
        write_partitioned(hist.one_row_per_key(archive), history_path)
    if due:
        # The months retired before have only their stored rows, which the first month after them reads.
        stored = read_store(spark, history_path, MONTHLY_SCHEMA).where(F.col("snapshot_date").isin(before))
        known = stored.unionByName(archive.where(~F.col("snapshot_date").isin(before)))
        with scratch_tables(spark, f"{out}/_scratch") as keep:
            history = without_erased(history_between(records, known, cleaned=True), out)
            rows = keep(history.where(F.col("snapshot_date").isin(due)))
            upsert_history(rows.where("_src = 0").select(*MONTHLY_COLUMNS), history_path, keep)
            expected = _digests(rows.select(*MONTHLY_COLUMNS))
            held = _digests(read_store(spark, history_path, MONTHLY_SCHEMA).where(F.col("snapshot_date").isin(due)))
        safe = [m for m in due if held.get(m) == expected.get(m)]
        listed = spark.createDataFrame([(m, sizes[m], held.get(m, (0,))[0]) for m in safe],
                                       "snapshot_date date, records long, customers long")
        replace_months(listed, f"{clean_path}/_retired", safe)
    emptied = [m for m in retired_months(spark, clean_path) if m in sizes]
    replace_months(spark.createDataFrame([], LOAN_SCHEMA), clean_path, emptied)
    return read_retired(spark, clean_path).where(F.col("snapshot_date") <= F.lit(through))
