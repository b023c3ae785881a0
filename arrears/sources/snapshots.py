"""Readers of the raw loan records, the feature archive and the batch run log.

``clean_records`` is the single definition of a usable loan record: a
non-NULL customer, a month-end snapshot date, and one row per record_id
(repeated deliveries are exact copies). ``quarantine_records`` lists the
rest with the reason. Filter the raw rows by snapshot date *before* cleaning,
so that the date predicate reaches the Parquet scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrears.functions import is_month_end
from arrears.sources.schemas import LOAN_SCHEMA, MONTHLY_SCHEMA, RUN_LOG_SCHEMA


class SchemaMismatch(ValueError):
    """An input lacks a declared column or carries it with another type."""


def check_schema(df: DataFrame, schema: T.StructType, what: str) -> DataFrame:
    """Fail on missing or mistyped columns; return the declared columns in order."""
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(f"column {field.name} is {have[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))
    return df.select(*schema.fieldNames())


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_loan_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Raw loan records with the declared schema (rows untouched)."""
    return check_schema(spark.read.parquet(path), LOAN_SCHEMA, path)


def read_feature_archive(spark: SparkSession, path: str) -> DataFrame:
    """Stored monthly feature rows from before the raw records' span."""
    return check_schema(spark.read.parquet(path), MONTHLY_SCHEMA, path)


def read_run_log(spark: SparkSession, path: str) -> DataFrame:
    return check_schema(spark.read.parquet(path), RUN_LOG_SCHEMA, path)


def in_range(df: DataFrame, start: str | _dt.date | None, end: str | _dt.date | None,
             column: str = "snapshot_date") -> DataFrame:
    """Inclusive date-range filter written against literals (pushed to the scan)."""
    if start is not None:
        df = df.where(F.col(column) >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col(column) <= F.lit(end).cast("date"))
    return df


def valid_record() -> F.Column:
    return F.col("customer_id").isNotNull() & is_month_end("snapshot_date")


def clean_records(raw: DataFrame) -> DataFrame:
    """Records with a customer and a month-end date, once per record_id.

    Copies of a record are identical, so any copy may be kept; the dedup
    shuffles on record_id, which is evenly spread even when one customer
    holds a large share of the rows.
    """
    return raw.where(valid_record()).dropDuplicates(["record_id"])


def quarantine_records(raw: DataFrame) -> DataFrame:
    """Rejected records, once per record_id, with the reason for rejection."""
    reason = (F.when(F.col("customer_id").isNull(), F.lit("null_customer"))
              .otherwise(F.lit("not_month_end")))
    return (raw.where(~valid_record())
            .select("record_id", "snapshot_date", "customer_id", reason.alias("reason"))
            .dropDuplicates(["record_id"]))


def scan_snapshots(spark: SparkSession, path: str, start: str | _dt.date,
                   end: str | _dt.date | None = None) -> DataFrame:
    """Clean loan records dated between ``start`` and ``end`` (inclusive)."""
    end = start if end is None else end
    return clean_records(in_range(read_loan_snapshots(spark, path), start, end))
