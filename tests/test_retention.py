"""Retiring old records: later months keep their features, and nothing brings a retired month back."""

import os

from pyspark.sql import functions as F
from arrears.plans import quality as qj
from arrears.plans import retention as rt
from arrears.sources import LOAN_SCHEMA, read_store
from helpers import D

THROUGH = D(2020, 6, 30)


def rounded(df):
    """Rows as text; sums of doubles may differ in their last digits when rows come in another order."""
    return sorted(str(r) for r in df.select(*[F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes]).collect())


def test_month_whose_check_fails_keeps_its_records(spark, data_root, scratch, monkeypatch):
    source, broken = f"{data_root}/sf0.001", D(2019, 3, 31)
    upsert = rt.upsert_history
    monkeypatch.setattr(rt, "upsert_history", lambda rows, path, keep: upsert(
        rows.where((F.col("snapshot_date") != broken) | (F.col("d12") > 12)), path, keep))
    got = {r.snapshot_date for r in rt.retire_old_months(spark, source, D(2019, 4, 30), scratch).collect()}
    assert got == {D(2019, 1, 31), D(2019, 2, 28), D(2019, 4, 30)}
    left = read_store(spark, f"{scratch}/clean_records", LOAN_SCHEMA)
    assert left.agg(F.min("snapshot_date")).first()[0] == broken


def test_ingest_restarts_after_a_stopped_first_write(spark, data_root, scratch):
    """The folder that a stopped write leaves behind holds no file to take a schema from."""
    source = f"{data_root}/sf0.001"
    for name in ("clean_records", "quarantine"):
        os.makedirs(f"{scratch}/{name}/_temporary/0")
    expected = qj.ingest_loan_snapshots(spark, source, f"{scratch}/whole").count()
    assert qj.ingest_loan_snapshots(spark, source, scratch).count() == expected
