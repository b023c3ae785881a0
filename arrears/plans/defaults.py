"""Default parameters of the jobs and where they read and write.

The jobs take a data folder holding ``loan_snapshots.parquet``,
``feature_archive.parquet`` and ``run_log.parquet``. Jobs that store tables
write under ``output_root(spark)`` unless given a folder.
"""

from __future__ import annotations

import datetime as _dt
import hashlib

from pyspark.sql import DataFrame, SparkSession

from arrears.sources import read_feature_archive, read_loan_snapshots, read_run_log, table_path

# Default as-of month-end: a 30-day month whose 12-month window reaches back
# into the archived months (including a month the archive lacks).
AS_OF = _dt.date(2019, 6, 30)
# Default horizon of the single-horizon window queries, and lag of the
# lagged window.
WINDOW_MONTHS = 12
LAG_MONTHS = 1
# A record is late when it loads more than this many days after its month-end.
LATE_DAYS = 7
# Default knowledge time of the as-known-at query: ten days after AS_OF.
KNOWN_AT = _dt.datetime(2019, 7, 10, 0, 0, 0)
# Default load order of the replay query: February computed before January,
# then March, then February again.
REPLAY_ORDER = (_dt.date(2019, 2, 28), _dt.date(2019, 1, 31), _dt.date(2019, 3, 31), _dt.date(2019, 2, 28))


def output_root(spark: SparkSession, data_dir: str | None = None) -> str:
    """Folder of the stored tables: ``arrears`` under the session's warehouse,
    one sub-folder per input folder so that different inputs never share a
    stored table."""
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/arrears"
    if data_dir is None:
        return root
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    return f"{root}/{tag}"


def loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_loan_snapshots(spark, table_path(data_dir, "loan_snapshots"))


def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feature_archive(spark, table_path(data_dir, "feature_archive"))


def run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_run_log(spark, table_path(data_dir, "run_log"))
