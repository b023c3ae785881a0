"""Oracle SQL (DuckDB dialect) for the ingest, quality and portfolio jobs
at their default parameters (over ``loan_snapshots`` and ``feature_archive``)."""

from __future__ import annotations

from arrears.plans import defaults as dft
from arrears.plans.features_sql import CLEAN, _history_ctes, monthly_at

N = dft.LATE_DAYS
LATE = "epoch_us(loaded_at) > (epoch(CAST({d} AS TIMESTAMP)) + {n} * 86400) * 1000000"
BAND = ("CASE WHEN {m} IS NULL THEN 'unknown' WHEN {m} = 0 THEN 'current' WHEN {m} <= 10 THEN '1_10' "
        "WHEN {m} <= 30 THEN '11_30' WHEN {m} <= 60 THEN '31_60' WHEN {m} <= 90 THEN '61_90' ELSE 'over_90' END")
ALL_CLEAN = "WITH" + CLEAN.format(extra="")
HISTORY = "WITH" + _history_ctes(None, None)

INGEST_LOAN_SNAPSHOTS_SQL = ALL_CLEAN + "\nSELECT * FROM clean"

QUARANTINE_BAD_RECORDS_SQL = """
SELECT DISTINCT record_id, snapshot_date, customer_id,
    CASE WHEN customer_id IS NULL THEN 'null_customer' ELSE 'not_month_end' END AS reason
FROM loan_snapshots
WHERE customer_id IS NULL OR snapshot_date <> last_day(snapshot_date)
"""

SNAPSHOT_QUALITY_REPORT_SQL = f"""
SELECT last_day(snapshot_date) AS month_end,
    count(*) AS raw_rows,
    count(DISTINCT record_id) AS distinct_records,
    count(*) - count(DISTINCT record_id) AS repeated_copies,
    count(DISTINCT CASE WHEN customer_id IS NULL THEN record_id END) AS null_customer,
    count(DISTINCT CASE WHEN snapshot_date <> last_day(snapshot_date) THEN record_id END) AS not_month_end,
    count(DISTINCT CASE WHEN {LATE.format(d='last_day(snapshot_date)', n=N)} THEN record_id END) AS late_records,
    count(DISTINCT customer_id) AS customers
FROM loan_snapshots GROUP BY last_day(snapshot_date)
"""

DUPLICATE_RECORDS_SQL = """
SELECT record_id, any_value(customer_id) AS customer_id, any_value(snapshot_date) AS snapshot_date,
    count(*) AS copies
FROM loan_snapshots GROUP BY record_id HAVING count(*) > 1
"""

LATE_ROWS_SQL = ALL_CLEAN + f"""
SELECT record_id, customer_id, snapshot_date, loaded_at,
    CAST(floor(epoch_us(loaded_at) / 86400000000) - epoch(CAST(snapshot_date AS TIMESTAMP)) / 86400 AS INTEGER)
        AS days_late
FROM clean WHERE {LATE.format(d='snapshot_date', n=N)}
"""

LATE_ROW_RECOMPUTE_SQL = ALL_CLEAN + f""",
late AS (SELECT * FROM clean WHERE {LATE.format(d='snapshot_date', n=N)}),
offsets AS (SELECT range AS k FROM range(0, 13))
SELECT l.customer_id, last_day(CAST(l.snapshot_date + to_months(CAST(o.k AS INTEGER)) AS DATE)) AS as_of_date,
    count(DISTINCT l.record_id) AS late_records
FROM late l CROSS JOIN offsets o
WHERE last_day(CAST(l.snapshot_date + to_months(CAST(o.k AS INTEGER)) AS DATE))
      <= (SELECT max(snapshot_date) FROM clean)
GROUP BY 1, 2
"""

ACTIVE_PRED = ("(facility_maturity IS NULL OR last_day(facility_maturity) >= snapshot_date) AND "
               "(loan_maturity IS NULL OR last_day(loan_maturity) >= snapshot_date) AND "
               "(withdraw_date IS NULL OR last_day(withdraw_date) >= snapshot_date)")

FACILITY_LIFECYCLE_SQL = ALL_CLEAN + f""",
months AS (
    SELECT facility_id, min(snapshot_date) AS first_month, max(snapshot_date) AS last_month
    FROM clean WHERE facility_id IS NOT NULL GROUP BY facility_id
)
SELECT c.facility_id, min(c.customer_id) AS customer_id, m.first_month, m.last_month,
    count(DISTINCT c.snapshot_date) AS months_reported,
    CAST(date_diff('month', m.first_month, m.last_month) + 1 - count(DISTINCT c.snapshot_date) AS BIGINT)
        AS months_missing,
    max(CASE WHEN {ACTIVE_PRED} THEN c.snapshot_date END) AS last_active_month,
    count(DISTINCT c.record_id) AS records
FROM clean c JOIN months m USING (facility_id)
GROUP BY c.facility_id, m.first_month, m.last_month
"""

RECORDS_PER_CUSTOMER_TOPK_SQL = ALL_CLEAN + """
SELECT CAST(row_number() OVER (ORDER BY records DESC, customer_id) AS INTEGER) AS rank, customer_id, records,
    records / (SELECT count(*) FROM clean) AS share
FROM (SELECT customer_id, count(DISTINCT record_id) AS records FROM clean GROUP BY customer_id)
ORDER BY records DESC, customer_id LIMIT 10
"""

_MISMATCH = " OR ".join(
    f"{col} IS DISTINCT FROM (CASE WHEN {cond} THEN 1 ELSE 0 END)"
    for col, cond in [
        ("d43_d46", "d32_d35 > 0"), ("d63", "d32_d35 > 10"), ("d64", "d32_d35 > 30"), ("d65", "d32_d35 > 60"),
        ("d66", "d32_d35 > 90"), ("d67_d70", "d32_d35 > 0 AND d32_d35 <= 10"),
        ("d71_d74", "d32_d35 > 10 AND d32_d35 <= 30"), ("d75_d78", "d32_d35 > 30 AND d32_d35 <= 60"),
        ("d79_d82", "d32_d35 > 60 AND d32_d35 <= 90"), ("d91_d94", "d158 > 2"), ("d95_d98", "d87_d90 > 2"),
    ])

ARCHIVE_VALIDATION_SQL = f"""
SELECT 'null_customer' AS check_name, count(*) FILTER (WHERE customer_id IS NULL) AS failing FROM feature_archive
UNION ALL
SELECT 'repeated_row', (SELECT count(*) FROM feature_archive) - (SELECT count(*) FROM (SELECT DISTINCT * FROM feature_archive))
UNION ALL
SELECT 'flag_mismatch', count(*) FILTER (WHERE {_MISMATCH}) FROM feature_archive
UNION ALL
SELECT 'missing_month', CAST(date_diff('month', min(snapshot_date), max(snapshot_date)) + 1
                              - count(DISTINCT snapshot_date) AS BIGINT) FROM feature_archive
"""

CUSTOMER_MONTH_GAPS_SQL = HISTORY + """,
ordered AS (
    SELECT customer_id, snapshot_date,
        lag(snapshot_date) OVER (PARTITION BY customer_id ORDER BY snapshot_date) AS prev_date
    FROM h
)
SELECT customer_id, last_day(CAST(prev_date + INTERVAL 1 MONTH AS DATE)) AS gap_start,
    last_day(CAST(snapshot_date - INTERVAL 1 MONTH AS DATE)) AS gap_end,
    CAST(date_diff('month', prev_date, snapshot_date) - 1 AS INTEGER) AS gap_months
FROM ordered WHERE date_diff('month', prev_date, snapshot_date) > 1
"""

PORTFOLIO_MONTHLY_SUMMARY_SQL = HISTORY + """
SELECT snapshot_date, count(*) AS customers, CAST(sum(d1_d4) AS DECIMAL(38,2)) AS total_exposure,
    count(*) FILTER (WHERE d64 = 1) AS dpd30_customers,
    count(*) FILTER (WHERE d64 = 1) / count(*) AS dpd30_share,
    count(*) FILTER (WHERE d91_d94 = 1) AS grade_bad_customers,
    avg(d127) AS mean_utilization
FROM h GROUP BY snapshot_date
"""

DPD_BAND_TRANSITIONS_SQL = HISTORY + f"""
SELECT cur.snapshot_date AS month_end, {BAND.format(m='prev.d32_d35')} AS from_band,
    {BAND.format(m='cur.d32_d35')} AS to_band, count(*) AS customers
FROM h cur JOIN h prev ON prev.customer_id = cur.customer_id
    AND prev.snapshot_date = last_day(CAST(cur.snapshot_date - INTERVAL 1 MONTH AS DATE))
GROUP BY 1, 2, 3
"""

TOP_EXPOSURE_CUSTOMERS_SQL = f"""
WITH m AS ({monthly_at(dft.AS_OF)}),
r AS (SELECT * FROM m WHERE d1_d4 IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY d1_d4 DESC, customer_id) AS INTEGER) AS rank, customer_id, d1_d4,
    CAST(d1_d4 AS DOUBLE) / (SELECT CAST(sum(d1_d4) AS DOUBLE) FROM r) AS share
FROM r ORDER BY d1_d4 DESC, customer_id LIMIT 100
"""

VINTAGE_DELINQUENCY_SQL = ALL_CLEAN + """,
fac AS (
    SELECT facility_id, last_day(min(disburse_date)) AS vintage
    FROM clean WHERE facility_id IS NOT NULL GROUP BY facility_id HAVING min(disburse_date) IS NOT NULL
),
rec AS (
    SELECT f.facility_id, f.vintage, date_diff('month', f.vintage, c.snapshot_date) AS mob, c.dpd
    FROM clean c JOIN fac f USING (facility_id)
),
horizon AS (
    SELECT f.vintage, count(DISTINCT f.facility_id) AS facilities,
        (SELECT max(mob) FROM rec r WHERE r.vintage = f.vintage AND r.mob >= 0) AS max_mob
    FROM fac f GROUP BY f.vintage
),
grid AS (
    SELECT h.vintage, h.facilities, CAST(t.range AS INTEGER) AS months_on_book
    FROM horizon h, range(0, 100000) t WHERE h.max_mob IS NOT NULL AND t.range <= h.max_mob
)
SELECT g.vintage, g.months_on_book, g.facilities,
    (SELECT count(DISTINCT r.facility_id) FROM rec r
     WHERE r.vintage = g.vintage AND r.mob >= 0 AND r.mob <= g.months_on_book AND r.dpd > 30) AS bad,
    (SELECT count(DISTINCT r.facility_id) FROM rec r
     WHERE r.vintage = g.vintage AND r.mob >= 0 AND r.mob <= g.months_on_book AND r.dpd > 30)
        / g.facilities AS bad_share
FROM grid g
"""

APPROX_DISTINCT_CUSTOMERS_BY_MONTH_SQL = ALL_CLEAN + """
SELECT snapshot_date, count(DISTINCT customer_id) AS customers FROM clean GROUP BY snapshot_date
"""

