"""Batch run-log jobs: unfinished dates to rerun and step durations."""

from __future__ import annotations

from pyspark.sql import SparkSession

from arrears.operators import runlog as rl
from arrears.plans import defaults as dft
from arrears.plans.features import publish_dates


def restart_unfinished_runs(spark: SparkSession, data_dir: str, out: str | None = None):
    """Publish the as-of dates whose batch never finished, and return them.
    Finished dates are left untouched."""
    unfinished = rl.restart_unfinished_runs(dft.run_log(spark, data_dir))
    publish_dates(spark, data_dir, [r.as_of_date for r in unfinished.collect()], out)
    return unfinished


def run_step_durations(spark: SparkSession, data_dir: str):
    """Step instances with start, end, duration and outcome."""
    return rl.run_step_durations(dft.run_log(spark, data_dir))
