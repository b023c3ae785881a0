"""Streaming jobs over a data folder: each runs its stream until the input
present now is consumed (``availableNow``), then returns the stored result.
The stream checkpoints live under the output folder, so a rerun resumes from
saved progress and consumes only files that arrived since."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arrears.plans import defaults as dft
from arrears.sources import ALERT_SCHEMA, LOAN_SCHEMA, MONTHLY_SCHEMA, QUARANTINE_SCHEMA, read_store
from arrears.streaming.alerts import refresh_alerts
from arrears.streaming.ingest import snapshot_stream, start_ingest
from arrears.streaming.monthly import refresh_months
from arrears.streaming.runlog import run_log_stream, start_status


def _only(data_dir: str, name: str) -> str:
    """A glob matching exactly one table file of a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def _root(spark, data_dir, out):
    return (out or dft.output_root(spark, data_dir)).rstrip("/") + "/stream"


def stream_snapshot_ingest(spark: SparkSession, data_dir: str, out: str | None = None,
                           source: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Ingest the record stream into the clean store and the quarantine."""
    root = _root(spark, data_dir, out)
    stream = snapshot_stream(spark, source or _only(data_dir, "loan_snapshots"), files_per_batch)
    start_ingest(stream, f"{root}/clean_records", f"{root}/quarantine", f"{root}/_checkpoints/ingest").awaitTermination()
    return read_store(spark, f"{root}/clean_records", LOAN_SCHEMA)


def stream_quarantine(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return read_store(spark, _root(spark, data_dir, out) + "/quarantine", QUARANTINE_SCHEMA)


def stream_monthly_features(spark: SparkSession, data_dir: str, out: str | None = None,
                            source: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Keep the monthly table current while records stream in."""
    root = _root(spark, data_dir, out) + "/monthly_job"
    archive = dft.archive(spark, data_dir)
    clean_path, monthly_path = f"{root}/clean_records", f"{root}/monthly"

    def after(batch, batch_id):
        refresh_months(batch, clean_path, archive, monthly_path)

    stream = snapshot_stream(spark, source or _only(data_dir, "loan_snapshots"), files_per_batch)
    start_ingest(stream, clean_path, f"{root}/quarantine", f"{root}/_checkpoints/ingest", after).awaitTermination()
    return read_store(spark, monthly_path, MONTHLY_SCHEMA)


def stream_delinquency_alerts(spark: SparkSession, data_dir: str, out: str | None = None,
                              source: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """One alert for each customer, month and threshold (0, 10, 30, 60 or 90 days past due) newly exceeded, as records stream in."""
    root = _root(spark, data_dir, out) + "/alert_job"
    archive = dft.archive(spark, data_dir)
    clean_path, monthly_path, alert_path = f"{root}/clean_records", f"{root}/monthly", f"{root}/alerts"

    def after(batch, batch_id):
        refresh_alerts(refresh_months(batch, clean_path, archive, monthly_path), clean_path, archive, monthly_path, alert_path)

    stream = snapshot_stream(spark, source or _only(data_dir, "loan_snapshots"), files_per_batch)
    start_ingest(stream, clean_path, f"{root}/quarantine", f"{root}/_checkpoints/ingest", after).awaitTermination()
    return read_store(spark, alert_path, ALERT_SCHEMA)


def stream_run_log_status(spark: SparkSession, data_dir: str, out: str | None = None,
                          source: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Per as-of date batch status from the run-log stream."""
    root = _root(spark, data_dir, out)
    stream = run_log_stream(spark, source or _only(data_dir, "run_log"), files_per_batch)
    start_status(stream, f"{root}/run_status", f"{root}/_checkpoints/run_status").awaitTermination()
    return spark.read.parquet(f"{root}/run_status").select("as_of_date", "runs", "last_run_id", "finished_at",
                                                           "status")
