"""Helpers shared by the corpus operators: shared storage, id-ordered ranges, text columns."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Null ids sort before every other id.
LOWEST_ID = -(2**63)


def shared_folder(spark: SparkSession) -> str:
    """The folder that driver and executors share for intermediate tables.

    It is the session's checkpoint folder. A local session without one gets a
    folder in its warehouse; a cluster without one gets an error, because
    files on one machine are lost to the others.
    """
    context = spark.sparkContext
    folder = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints"
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in shared storage, so that later steps read it there."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in shared storage that no other run uses."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def text_of(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def id_order(column: str = "doc_id") -> Column:
    return F.coalesce(F.col(column).cast("long"), F.lit(LOWEST_ID))


def range_starts(df: DataFrame, column: str, ranges: int) -> np.ndarray:
    """First ids of at most ``ranges`` consecutive id ranges with about as many rows each."""
    shares = [i / ranges for i in range(1, ranges)] or [0.5]
    row = df.select(id_order(column).alias("k")).agg(
        F.min("k"), F.percentile_approx("k", shares, 100 * ranges)).first()
    if row[0] is None:
        return np.zeros(0, np.int64)
    return np.unique(np.array([row[0], *row[1]], np.int64))


def in_id_ranges(df: DataFrame, column: str, starts: np.ndarray, with_next: bool = False) -> DataFrame:
    """Rows dealt to one partition per id range and sorted by id there.

    Adds ``_range`` (number of the range), ``_next`` and ``_key``. With
    ``with_next`` each range also receives, last and marked ``_next``, the rows
    with the first id of the following range; the last range receives those of
    the first range.
    """
    n = max(1, len(starts))

    @F.pandas_udf("array<int>")
    def homes(keys: pd.Series) -> pd.Series:
        own = np.maximum(np.searchsorted(starts, keys.to_numpy(), side="right") - 1, 0)
        first = with_next & (starts[own] == keys.to_numpy())
        return pd.Series([[r, -1 - (r - 1) % n] if f else [r] for r, f in zip(own.tolist(), first.tolist())])

    dealt = (df.withColumn("_key", id_order(column))
             .withColumn("_home", F.explode(homes("_key")))
             .withColumn("_next", F.col("_home") < 0)
             .withColumn("_range", F.when(F.col("_next"), -1 - F.col("_home")).otherwise(F.col("_home")))
             .drop("_home"))
    return dealt.repartitionById(n, F.col("_range")).sortWithinPartitions("_range", "_next", "_key", "text")


def slices(frames: Iterator[pd.DataFrame], chars: int, column: str = "text") -> Iterator[pd.DataFrame]:
    """The same rows in frames of about ``chars`` characters and at most 32768 rows, so that memory follows text."""
    for frame in frames:
        if len(frame) == 0:
            continue
        ends = frame[column].str.len().fillna(0).cumsum().to_numpy() // chars + np.arange(len(frame)) // 32_768
        for start, stop in pairwise_edges(ends):
            yield frame.iloc[start:stop]


def pairwise_edges(groups: np.ndarray) -> list[tuple[int, int]]:
    """(start, stop) of each run of equal values."""
    if len(groups) == 0:
        return []
    cuts = np.flatnonzero(groups[1:] != groups[:-1]) + 1
    return list(zip([0, *cuts.tolist()], [*cuts.tolist(), len(groups)]))
