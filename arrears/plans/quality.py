"""Ingest, data-quality and portfolio-monitoring jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arrears.functions import require_month_end
from arrears.operators import portfolio as pf
from arrears.operators import quality as qa
from arrears.plans import defaults as dft
from arrears.plans.features import history_between, monthly_rows, publish_dates
from arrears.sources import (
    LOAN_SCHEMA,
    QUARANTINE_SCHEMA,
    append_new_records,
    clean_records,
    quarantine_records,
    read_store,
)
from arrears.sources.snapshots import valid_record


def _root(spark: SparkSession, data_dir: str, out: str | None) -> str:
    return (out or dft.output_root(spark, data_dir)).rstrip("/")


def ingest_records(raw: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Store the clean records by snapshot month and the rejected ones in the
    quarantine; record ids already stored are skipped, so reruns and replays
    add nothing."""
    append_new_records(raw.where(valid_record()), clean_path)
    append_new_records(quarantine_records(raw), quarantine_path)


def ingest_loan_snapshots(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Validate the raw records against the declared schema, store the clean
    ones partitioned by snapshot month, quarantine the rest, and return the
    stored clean records."""
    root = _root(spark, data_dir, out)
    ingest_records(dft.loans(spark, data_dir), f"{root}/clean_records", f"{root}/quarantine")
    return read_store(spark, f"{root}/clean_records", LOAN_SCHEMA)


def quarantine_bad_records(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store and return the rejected records with their reason."""
    root = _root(spark, data_dir, out)
    append_new_records(quarantine_records(dft.loans(spark, data_dir)), f"{root}/quarantine")
    return read_store(spark, f"{root}/quarantine", QUARANTINE_SCHEMA)


def snapshot_quality_report(spark, data_dir, late_days: int = dft.LATE_DAYS):
    return qa.snapshot_quality_report(dft.loans(spark, data_dir), late_days)


def duplicate_records(spark, data_dir):
    return qa.duplicate_records(dft.loans(spark, data_dir))


def late_rows(spark, data_dir, late_days: int = dft.LATE_DAYS):
    return qa.late_rows(clean_records(dft.loans(spark, data_dir)), late_days)


def late_row_recompute(spark, data_dir, late_days: int = dft.LATE_DAYS, out: str | None = None):
    """Customer and as-of date pairs that late records change; their dates are
    published anew."""
    pairs = qa.late_row_recompute(dft.loans(spark, data_dir).where(valid_record()), late_days)
    dates = [r[0] for r in pairs.select(pairs.columns[1]).distinct().collect()]
    publish_dates(spark, data_dir, dates, out)
    return pairs


def facility_lifecycle(spark, data_dir):
    return qa.facility_lifecycle(clean_records(dft.loans(spark, data_dir)))


def records_per_customer_topk(spark, data_dir, k: int = 10):
    return qa.records_per_customer_topk(clean_records(dft.loans(spark, data_dir)), k)


def archive_validation(spark, data_dir, out: str | None = None):
    """Counts of failing archive rows per check; the failing rows themselves
    are written to the archive quarantine."""
    archive = dft.archive(spark, data_dir)
    root = _root(spark, data_dir, out)
    qa.archive_quarantine(archive).write.mode("overwrite").parquet(f"{root}/archive_quarantine")
    return qa.archive_validation(archive)


def _history(spark, data_dir) -> DataFrame:
    return history_between(dft.loans(spark, data_dir), dft.archive(spark, data_dir))


def customer_month_gaps(spark, data_dir):
    return qa.customer_month_gaps(_history(spark, data_dir))


def portfolio_monthly_summary(spark, data_dir):
    return pf.portfolio_monthly_summary(_history(spark, data_dir))


def dpd_band_transitions(spark, data_dir):
    return pf.dpd_band_transitions(_history(spark, data_dir))


def approx_feature_quantiles(spark, data_dir):
    return pf.approx_feature_quantiles(_history(spark, data_dir))


def top_exposure_customers(spark, data_dir, as_of=dft.AS_OF, k: int = 100):
    as_of = require_month_end(as_of)
    return pf.top_exposure_customers(monthly_rows(dft.loans(spark, data_dir), dft.archive(spark, data_dir), as_of), k)


def vintage_delinquency(spark, data_dir):
    return pf.vintage_delinquency(clean_records(dft.loans(spark, data_dir)))


def approx_distinct_customers_by_month(spark, data_dir):
    return pf.approx_distinct_customers_by_month(dft.loans(spark, data_dir).where(valid_record()))


def approx_heavy_customers(spark, data_dir, share: float = 0.05):
    return pf.approx_heavy_customers(dft.loans(spark, data_dir).where(valid_record()), share)

