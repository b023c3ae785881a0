"""Batch-run status per as-of date, maintained from the run log as a stream.

A streaming aggregation keeps one small state row per (as-of date, run):
its error flag and the time its final step ended. After every micro-batch
the complete aggregate is reduced to one status row per date and the status
table is overwritten. A reader that comes during the write may find the
table missing or changed, and should read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from arrears.operators.runlog import per_run_status, run_status
from arrears.sources import RUN_LOG_SCHEMA


def run_log_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RUN_LOG_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(source)


def start_status(stream: DataFrame, status_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    def publish(per_run: DataFrame, batch_id: int) -> None:
        run_status(per_run).write.mode("overwrite").parquet(status_path)

    writer = (per_run_status(stream).writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
