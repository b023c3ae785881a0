"""Streaming jobs: batch boundaries, repeats, late arrivals and restarts
leave the same final tables as the batch definitions."""

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from arrears.plans import streams as st
from arrears.plans import streams_sql as sql
from arrears.sources import replace_months, store
from arrears.sources.snapshots import SchemaMismatch
from arrears.streaming import monthly
from arrears.streaming.monthly import affected_months
from helpers import D, loans
from oracle import assert_same_rows


def land_in_batches(src_table, landing, parts):
    """Split a table into ``parts`` files by load time, then add a file that
    repeats the first rows (a re-delivery)."""
    table = pq.read_table(src_table)
    order = table.sort_by("loaded_at" if "loaded_at" in table.column_names else "log_id")
    step = -(-order.num_rows // parts)
    files = []
    for i in range(parts):
        path = f"{landing}/part-{i:03d}.parquet"
        pq.write_table(order.slice(i * step, step), path)
        files.append(path)
    pq.write_table(order.slice(0, 50), f"{landing}/part-{parts:03d}-redelivery.parquet")
    return files


@pytest.fixture()
def landing(tmp_path):
    path = tmp_path / "landing"
    path.mkdir()
    return str(path)


def test_stream_ingest_matches_batch_across_restart(spark, data_root, scratch, landing, tmp_path):
    data_dir = f"{data_root}/odd"
    files = land_in_batches(f"{data_dir}/loan_snapshots.parquet", landing, 4)
    early = tmp_path / "early"
    early.mkdir()
    for f in files[:2]:
        (early / f.rsplit("/", 1)[1]).symlink_to(f)
    first = st.stream_snapshot_ingest(spark, data_dir, out=scratch, source=str(early), files_per_batch=1)
    assert first.count() > 0
    for f in files[2:] + [f"{landing}/part-004-redelivery.parquet"]:
        (early / f.rsplit("/", 1)[1]).symlink_to(f)
    final = st.stream_snapshot_ingest(spark, data_dir, out=scratch, source=str(early), files_per_batch=2)
    assert_same_rows(final, data_dir, sql.STREAM_SNAPSHOT_INGEST_SQL, ["record_id"])
    again = st.stream_snapshot_ingest(spark, data_dir, out=scratch, source=str(early))
    assert again.count() == final.count()


def test_stream_monthly_features_match_batch(spark, data_root, scratch, landing):
    data_dir = f"{data_root}/sf0.001"
    land_in_batches(f"{data_dir}/loan_snapshots.parquet", landing, 3)
    out = st.stream_monthly_features(spark, data_dir, out=scratch, source=landing, files_per_batch=1)
    assert_same_rows(out, data_dir, sql.STREAM_MONTHLY_FEATURES_SQL, ["customer_id", "snapshot_date"])


def test_stream_run_log_status(spark, data_root, scratch, landing):
    data_dir = f"{data_root}/sf0.001"
    land_in_batches(f"{data_dir}/run_log.parquet", landing, 3)
    out = st.stream_run_log_status(spark, data_dir, out=scratch, source=landing, files_per_batch=1)
    assert_same_rows(out, data_dir, sql.STREAM_RUN_LOG_STATUS_SQL, ["as_of_date"])


def test_registered_streams_read_the_table(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    assert_same_rows(st.stream_run_log_status(spark, data_dir, out=scratch), data_dir,
                     sql.STREAM_RUN_LOG_STATUS_SQL, ["as_of_date"])


def test_stream_rejects_files_without_a_declared_column(spark, data_root, scratch, landing):
    table = pq.read_table(f"{data_root}/sf0.001/loan_snapshots.parquet")
    pq.write_table(table.drop_columns(["payment"]), f"{landing}/part.parquet")
    with pytest.raises(SchemaMismatch, match="missing column payment"):
        st.stream_snapshot_ingest(spark, f"{data_root}/sf0.001", out=scratch, source=landing)


def test_late_records_rebuild_only_their_months():
    late, new = dt.date(2022, 12, 31), dt.date(2024, 6, 30)
    rebuilt, read = affected_months([late, new])
    assert rebuilt == [late, dt.date(2023, 1, 31), new, dt.date(2024, 7, 31)]
    assert read == [dt.date(2022, 11, 30), late, dt.date(2023, 1, 31), dt.date(2024, 5, 31), new, dt.date(2024, 7, 31)]


def test_rebuilt_months_are_computed_once(spark, data_root, scratch, monkeypatch):
    kept = []

    def replace(rows, path, months):
        kept.append(rows.storageLevel.useDisk)
        return replace_months(rows, path, months)

    monkeypatch.setattr(monthly, "replace_months", replace)
    assert st.stream_monthly_features(spark, f"{data_root}/sf0.001", out=scratch).count() > 0
    assert kept == [True]


def test_repeats_are_sought_after_the_shuffle_only(spark):
    """Nearly all record ids differ, so grouping them where they are read would only fill memory."""
    from arrears.sources.store import once_per_key

    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, None)], "record_id long, v string")
    once = once_per_key(rows, "record_id")
    assert sorted(r.record_id for r in once.collect()) == [1, 2, 3]
    plan = once_per_key(rows, "record_id")._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan.partition("Exchange")[0] and "Aggregate" not in plan.partition("Exchange")[2]


def test_a_large_month_is_stored_by_several_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(store, "TASK_ROWS", 100)
    rows = loans(spark, [{"record_id": i % 1000, "customer_id": 1, "snapshot_date": D(2020, 1, 31)} for i in range(1500)])
    store.append_new_records(rows, f"{scratch}/records")
    sizes = [r["count"] for r in spark.read.parquet(f"{scratch}/records").groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 1000 and len(sizes) > 3
