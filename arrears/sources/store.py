"""Stored tables partitioned by snapshot month.

A stored table is a Parquet folder with one ``snapshot_date=YYYY-MM-DD``
sub-folder per month. Replacing a month overwrites exactly that sub-folder,
so other months are never rewritten, an empty result clears the month, and a
rerun leaves the table as it was. Appending records is made idempotent by
skipping record_ids already stored in the months being written, which also
makes a replayed (partly written) batch safe.

Records of old months can be retired once their features are stored. The store
remembers those months, and no writer brings their records back. In the same
way, the folder that holds the stored tables remembers erased customers.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrears.functions import as_date


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _jvm_path(spark, path)
    return bool(fs.exists(hpath))


def partition_path(path: str, as_of: str | _dt.date) -> str:
    return f"{path.rstrip('/')}/snapshot_date={as_date(as_of).isoformat()}"


def read_store(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stored table; an absent table reads as empty."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    df = (spark.read.schema(schema).option("basePath", path)
          .option("recursiveFileLookup", "false").parquet(path))
    return df.select(*schema.fieldNames())


def read_month(spark: SparkSession, path: str, as_of: str | _dt.date, schema: T.StructType) -> DataFrame:
    """Rows of one month of a stored table (the partition folder only)."""
    return read_store(spark, path, schema).where(F.col("snapshot_date") == F.lit(as_date(as_of)))


def erased_customers(spark: SparkSession, folder: str) -> DataFrame:
    """``customer_id`` of the customers erased from the stored tables in ``folder``."""
    return read_store(spark, f"{folder.rstrip('/')}/_erased", T.StructType([T.StructField("customer_id", T.LongType())]))


def without_erased(df: DataFrame, folder: str) -> DataFrame:
    """``df`` without the rows of customers erased from the stored tables in ``folder``."""
    if "customer_id" not in df.columns or not path_exists(df.sparkSession, f"{folder.rstrip('/')}/_erased"):
        return df
    return df.join(erased_customers(df.sparkSession, folder), "customer_id", "left_anti").select(*df.columns)


def _folder_of(path: str) -> str:
    return path.rstrip("/").rpartition("/")[0]


def write_partitioned(df: DataFrame, path: str) -> None:
    """Write a whole table, replacing anything stored at ``path``."""
    df = without_erased(df, _folder_of(path))
    df.write.option("compression", "zstd").mode("overwrite").partitionBy("snapshot_date").parquet(path)


def replace_snapshot(df: DataFrame, path: str, as_of: str | _dt.date) -> None:
    """Idempotently replace the rows dated ``as_of`` with ``df``'s rows.

    Only rows of ``df`` dated ``as_of`` are written. The month's folder is
    overwritten as a whole, so the month is cleared even when ``df`` is empty,
    and other months are not touched. A write that fails midway can leave the
    month empty until the job runs again.
    """
    as_of = as_date(as_of)
    rows = without_erased(df, _folder_of(path)).where(F.col("snapshot_date") == F.lit(as_of)).drop("snapshot_date")
    rows.write.option("compression", "zstd").mode("overwrite").parquet(partition_path(path, as_of))


def replace_months(df: DataFrame, path: str, months: list[_dt.date]) -> dict[_dt.date, int]:
    """Replace several months in one write; months without rows are cleared. Returns the rows of each other month.

    ``months`` is a short list of calendar months (bounded by the calendar,
    not by the data). Non-empty months are overwritten together by a dynamic
    partition overwrite; months left without rows get an empty folder. Spark
    puts the new files in place once all are written, so ``df`` may read the
    months it replaces.
    """
    months = sorted({as_date(m) for m in months})
    if not months:
        return {}
    rows = without_erased(df, _folder_of(path)).where(F.col("snapshot_date").isin(months))
    written = dict(rows.groupBy("snapshot_date").count().collect())
    (rows.write.option("compression", "zstd").mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot_date").parquet(path))
    for m in months:
        if m not in written:
            df.where(F.lit(False)).drop("snapshot_date").write.option("compression", "zstd").mode("overwrite").parquet(partition_path(path, m))
    return written


RETIRED_SCHEMA = T.StructType([T.StructField("snapshot_date", T.DateType()), T.StructField("records", T.LongType()),
                               T.StructField("customers", T.LongType())])


def read_retired(spark: SparkSession, path: str) -> DataFrame:
    """The months whose records were removed from the record store at ``path``, with their numbers of records and customers."""
    return read_store(spark, f"{path.rstrip('/')}/_retired", RETIRED_SCHEMA)


def retired_months(spark: SparkSession, path: str) -> list[_dt.date]:
    return sorted(r.snapshot_date for r in read_retired(spark, path).collect())


#: Rows that one task reduces, about. Reducing takes up to 2 KB of memory a row, many times what the row takes on its way.
TASK_ROWS = 250_000


def in_small_tasks(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` dealt by ``keys`` to as many tasks as their number asks for. Spark itself sizes tasks by compressed
    bytes, and rows that are then reduced would not fit in memory."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(cores, rows.count() // TASK_ROWS + 1), *keys)


def once_per_key(rows: DataFrame, key: str, by: tuple[str, ...] = ()) -> DataFrame:
    """One row for each ``key``. Few keys repeat, so rows are dealt by key, or by the columns ``by`` that it decides, before
    any task looks for repeats: a task that reads a large file then never holds all its keys."""
    by = by or (key,)
    return in_small_tasks(rows, *by).dropDuplicates(list(dict.fromkeys([*by, key])))


def append_new_records(batch: DataFrame, path: str, key: str = "record_id") -> int:
    """Append rows whose ``key`` is not stored yet; return the number of months touched.

    Repeats inside ``batch`` and records of retired months and erased customers are dropped. Only the months present in the
    batch are read back (static partition pruning), so the cost follows the
    batch, not the size of the store. Rows move once, by month and slices of
    their keys: copies meet there, a task never holds all keys of a large
    month, and files follow the data and not the number of tasks.
    """
    spark = batch.sparkSession
    retired = set(retired_months(spark, path))
    sizes = {m: n for m, n in batch.groupBy("snapshot_date").count().collect() if m not in retired}
    if not sizes:
        return 0
    fresh = without_erased(batch, _folder_of(path)).where(F.col("snapshot_date").isin(list(sizes)))
    slices = max(sizes.values()) // TASK_ROWS + 1
    fresh = fresh.withColumn("_slice", F.pmod(F.xxhash64(key), F.lit(slices)))
    fresh = once_per_key(fresh, key, ("snapshot_date", "_slice")).drop("_slice")
    if path_exists(spark, path):
        # With the batch's schema, since a stopped first write leaves a folder without files to infer one from.
        stored = (spark.read.schema(batch.schema).option("basePath", path).parquet(path)
                  .where(F.col("snapshot_date").isin(list(sizes))).select(key))
        fresh = fresh.join(stored, key, "left_anti").hint("rebalance", F.col("snapshot_date"))
    fresh.write.option("compression", "zstd").mode("append").partitionBy("snapshot_date").parquet(path)
    return len(sizes)


def remove_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this library created in the same run."""
    fs, hpath = _jvm_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def shared_storage(spark: SparkSession, fallback: str) -> str:
    """The cluster's checkpoint folder. Only a local session may do without one and use ``fallback``."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return folder or fallback


@contextmanager
def scratch_tables(spark: SparkSession, fallback: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Gives a function that stores a DataFrame in shared storage and returns it as read from there.

    Several writes can then share one computation, and a lost executor costs
    none of it. All these tables are removed at the end of the block.
    """
    folder = f"{shared_storage(spark, fallback)}/tables-{uuid.uuid4().hex}"

    def keep(df: DataFrame) -> DataFrame:
        path = f"{folder}/{uuid.uuid4().hex}"
        df.write.option("compression", "zstd").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield keep
    finally:
        remove_path(spark, folder)
