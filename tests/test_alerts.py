"""Alerts follow from the final tables, whatever the batches and their order."""

import os

import pyarrow.parquet as pq

from arrears.plans import streams as st
from arrears.plans import streams_sql as sql
from arrears.streaming.alerts import new_crossings
from helpers import D, history_rows, loans
from oracle import assert_same_rows


def test_alerts_match_batch_across_restart_and_redelivery(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    landing, order = f"{scratch}/landing", pq.read_table(f"{data}/loan_snapshots.parquet").sort_by("loaded_at")
    os.makedirs(landing)
    cut = order.num_rows * 2 // 3
    # The latest third arrives first, so that later batches withdraw alerts; some rows arrive twice.
    pq.write_table(order.slice(cut), f"{landing}/a.parquet")
    first = st.stream_delinquency_alerts(spark, data, out=scratch, source=landing).count()
    pq.write_table(order.slice(0, cut + 200), f"{landing}/b.parquet")
    got = st.stream_delinquency_alerts(spark, data, out=scratch, source=landing)
    assert_same_rows(got, data, sql.STREAM_DELINQUENCY_ALERTS_SQL, ["customer_id", "snapshot_date", "threshold"])
    assert 0 < first < got.count()


def test_one_alert_for_each_threshold_newly_exceeded(spark):
    now, then = D(2023, 6, 30), D(2023, 5, 31)
    flags = dict(d43_d46=1, d63=1, d64=1)
    monthly = history_rows(spark, [dict(flags, customer_id=c, snapshot_date=now, d32_d35=45) for c in (1, 2, 3)])
    before = history_rows(spark, [dict(customer_id=1, snapshot_date=then, d43_d46=1),
                                  dict(flags, customer_id=2, snapshot_date=then)])
    records = loans(spark, [dict(customer_id=c, snapshot_date=now, dpd=d, dpd_peak=d) for c in (1, 2, 3) for d in (5, 45)])
    got = sorted((r.customer_id, r.threshold, r.dpd) for r in new_crossings(monthly, before, records).collect())
    assert got == [(1, 10, 45), (1, 30, 45), (3, 0, 45), (3, 10, 45), (3, 30, 45)]
