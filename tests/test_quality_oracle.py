"""Ingest, quality and portfolio jobs against oracle SQL and exact bounds."""

import pytest

from arrears.plans import quality as qj
from arrears.plans import quality_sql as sql
from oracle import assert_same_rows, duck

CASES = [
    ("snapshot_quality_report", qj.snapshot_quality_report, sql.SNAPSHOT_QUALITY_REPORT_SQL, ["month_end"]),
    ("duplicate_records", qj.duplicate_records, sql.DUPLICATE_RECORDS_SQL, ["record_id"]),
    ("late_rows", qj.late_rows, sql.LATE_ROWS_SQL, ["record_id"]),
    ("late_row_recompute", qj.late_row_recompute, sql.LATE_ROW_RECOMPUTE_SQL, ["customer_id", "as_of_date"]),
    ("facility_lifecycle", qj.facility_lifecycle, sql.FACILITY_LIFECYCLE_SQL, ["facility_id"]),
    ("records_per_customer_topk", qj.records_per_customer_topk, sql.RECORDS_PER_CUSTOMER_TOPK_SQL, ["rank"]),
    ("archive_validation", qj.archive_validation, sql.ARCHIVE_VALIDATION_SQL, ["check_name"]),
    ("customer_month_gaps", qj.customer_month_gaps, sql.CUSTOMER_MONTH_GAPS_SQL, ["customer_id", "gap_start"]),
    ("portfolio_monthly_summary", qj.portfolio_monthly_summary, sql.PORTFOLIO_MONTHLY_SUMMARY_SQL,
     ["snapshot_date"]),
    ("dpd_band_transitions", qj.dpd_band_transitions, sql.DPD_BAND_TRANSITIONS_SQL,
     ["month_end", "from_band", "to_band"]),
    ("top_exposure_customers", qj.top_exposure_customers, sql.TOP_EXPOSURE_CUSTOMERS_SQL, ["rank"]),
    ("vintage_delinquency", qj.vintage_delinquency, sql.VINTAGE_DELINQUENCY_SQL, ["vintage", "months_on_book"]),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,query,key", CASES, ids=[c[0] for c in CASES])
def test_quality_job_matches_sql(spark, data_root, folder, name, job, query, key):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir), data_dir, query, key)


def test_ingest_and_quarantine_account_for_every_record(spark, data_root, scratch):
    data_dir = f"{data_root}/odd"
    stored = qj.ingest_loan_snapshots(spark, data_dir, out=scratch)
    assert_same_rows(stored, data_dir, sql.INGEST_LOAN_SNAPSHOTS_SQL, ["record_id"])
    rejected = qj.quarantine_bad_records(spark, data_dir, out=scratch)
    assert_same_rows(rejected, data_dir, sql.QUARANTINE_BAD_RECORDS_SQL, ["record_id"])
    _, total = duck(data_dir, "SELECT count(DISTINCT record_id) FROM loan_snapshots")
    assert stored.count() + rejected.count() == total[0][0]
    again = qj.ingest_loan_snapshots(spark, data_dir, out=scratch)
    assert again.count() == stored.count()


def test_ingest_rejects_mistyped_input(spark, scratch):
    from arrears.sources import SchemaMismatch, read_loan_snapshots
    spark.createDataFrame([(1, "x")], "record_id bigint, snapshot_date string").write.parquet(f"{scratch}/bad")
    with pytest.raises(SchemaMismatch):
        read_loan_snapshots(spark, f"{scratch}/bad")


def test_approx_distinct_within_five_percent(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    got = {r.snapshot_date: r.customers for r in qj.approx_distinct_customers_by_month(spark, data_dir).collect()}
    _, exact = duck(data_dir, sql.APPROX_DISTINCT_CUSTOMERS_BY_MONTH_SQL)
    assert set(got) == {r[0] for r in exact}
    for d, n in exact:
        assert abs(got[d] - n) <= 0.05 * n


def test_heavy_customers_bounds(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    got = {r.customer_id: r.records for r in qj.approx_heavy_customers(spark, data_dir).collect()}
    _, exact = duck(data_dir, sql.APPROX_DISTINCT_CUSTOMERS_BY_MONTH_SQL.replace(
        "SELECT snapshot_date, count(DISTINCT customer_id) AS customers FROM clean GROUP BY snapshot_date",
        "SELECT customer_id, count(*) FROM clean GROUP BY customer_id"))
    total = sum(n for _, n in exact)
    counts = dict(exact)
    for cust, n in counts.items():
        if n >= 0.05 * total:
            assert cust in got
    for cust, n in got.items():
        assert counts[cust] >= 0.04 * total
        assert abs(n - counts[cust]) <= 0.01 * total
    assert 3000000001 in got


def test_quantiles_meet_rank_bound(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    rows = qj.approx_feature_quantiles(spark, data_dir).collect()
    _, hist = duck(data_dir, "WITH" + sql._history_ctes(None, None)[0:] +
                   "\nSELECT snapshot_date, CAST(d127 AS DOUBLE), CAST(d1_d4 AS DOUBLE) FROM h")
    values = {}
    for d, u, e in hist:
        values.setdefault((d, "d127"), []).append(u)
        values.setdefault((d, "d1_d4"), []).append(e)
    seen = set()
    for r in rows:
        vals = sorted(v for v in values[(r.snapshot_date, r.feature)] if v is not None)
        n = len(vals)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.value]
        assert any(abs(k - r.q * n) <= 0.01 * n + 1 for k in ranks), (r, n)
        seen.add((r.snapshot_date, r.feature))
    assert seen == {k for k, v in values.items() if any(x is not None for x in v)}
