"""The monthly feature table kept current from the record stream.

After each ingested batch, the months it touched are recomputed from the
stored clean records (not from the batch), together with the following
months, whose month-over-month ratios read them. Because a month is always
rebuilt from everything stored for it, the table does not depend on batch
boundaries or arrival order, and a replayed batch rewrites the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.functions import shift_date
from arrears.sources import LOAN_SCHEMA, MONTHLY_COLUMNS, MONTHLY_SCHEMA, read_store, replace_months, retired_months
from arrears.sources.snapshots import valid_record


def affected_months(touched: list[dt.date]) -> tuple[list[dt.date], list[dt.date]]:
    """Months to rebuild (those touched and the month after each) and months to read for them (also the one before)."""
    rebuilt = {*touched, *(shift_date(m, 1) for m in touched)}
    return sorted(rebuilt), sorted(rebuilt | {shift_date(m, -1) for m in rebuilt})


def refresh_months(batch: DataFrame, clean_path: str, archive: DataFrame, monthly_path: str) -> list:
    """Rebuild the months a batch touched and the month after each."""
    from arrears.plans.features import history_between
    spark = batch.sparkSession
    touched = sorted(r[0] for r in batch.where(valid_record()).select("snapshot_date").distinct().collect())
    if not touched:
        return []
    targets, read = affected_months(touched)
    # Retired months have no records left: their stored rows stay, and the months after them read these.
    retired = retired_months(spark, clean_path)
    targets = [m for m in targets if m not in retired]
    if not targets:
        return []
    wanted = F.col("snapshot_date").isin(read)
    stored = read_store(spark, clean_path, LOAN_SCHEMA).where(wanted)
    if retired:
        old = read_store(spark, monthly_path, MONTHLY_SCHEMA).where(F.col("snapshot_date").isin(retired))
        archive = old.unionByName(archive.join(old.select("customer_id", "snapshot_date"), ["customer_id", "snapshot_date"], "left_anti"))
    h = history_between(stored, archive.where(wanted), targets[0], targets[-1], cleaned=True)
    rows = (h.where((F.col("_src") == 0) & F.col("snapshot_date").isin(targets))
            .select(*MONTHLY_COLUMNS)).persist(StorageLevel.DISK_ONLY)  # counted by month, then written
    try:
        replace_months(rows, monthly_path, targets)
    finally:
        rows.unpersist()
    return targets
