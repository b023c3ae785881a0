"""Continuous ingest of loan records with Structured Streaming.

New record files are read as a stream; each micro-batch is validated, its
clean records are appended to the store partitioned by snapshot month and
its rejected rows to the quarantine. A record id already stored is never
stored again: the batch is anti-joined with the stored ids of the months it
touches (static partition pruning), so repeats arriving in later batches,
and a batch replayed after a failure, add nothing. Progress lives in the
stream's checkpoint, so a restart resumes where the last run stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from arrears.sources import LOAN_SCHEMA, append_new_records, quarantine_records
from arrears.sources.snapshots import check_schema, valid_record


def snapshot_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Loan-record files under ``source`` (a folder or glob) as a stream.

    Files already there must have the declared columns; a stream would read
    missing ones as NULL."""
    try:
        check_schema(spark.read.parquet(source), LOAN_SCHEMA, source)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":  # no file has arrived yet
            raise
    reader = spark.readStream.schema(LOAN_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(source)


def ingest_batch(batch: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Store one batch; returns it, persisted."""
    batch = batch.persist()
    append_new_records(batch.where(valid_record()), clean_path)
    append_new_records(quarantine_records(batch), quarantine_path)
    return batch


def start_ingest(stream: DataFrame, clean_path: str, quarantine_path: str, checkpoint: str,
                 after_batch: Callable[[DataFrame, int], None] | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Start the ingest query; ``after_batch(batch, batch_id)`` runs after a
    batch is stored (used to refresh derived tables)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        kept = ingest_batch(batch, clean_path, quarantine_path)
        try:
            if after_batch is not None:
                after_batch(kept, batch_id)
        finally:
            kept.unpersist()

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
