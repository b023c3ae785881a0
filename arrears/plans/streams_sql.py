"""Oracle SQL (DuckDB dialect) for the final state of the streaming jobs:
a stream consumed to the end equals these batch results."""

from arrears.plans.features_sql import MONTHLY_COLS, _history_ctes
from arrears.plans.quality_sql import INGEST_LOAN_SNAPSHOTS_SQL
from arrears.plans.runlog_sql import STREAM_RUN_LOG_STATUS_SQL

STREAM_SNAPSHOT_INGEST_SQL = INGEST_LOAN_SNAPSHOTS_SQL
STREAM_MONTHLY_FEATURES_SQL = "WITH" + _history_ctes(None, None) + f"\nSELECT {MONTHLY_COLS} FROM h WHERE src = 0"
STREAM_RUN_LOG_STATUS_SQL = STREAM_RUN_LOG_STATUS_SQL

# A crossing: the flag is set now and was not set in the month before.
STREAM_DELINQUENCY_ALERTS_SQL = "WITH" + _history_ctes(None, None) + """,
thresholds(threshold) AS (VALUES (0), (10), (30), (60), (90)),
worst AS (
    SELECT customer_id, snapshot_date, threshold, src, d32_d35,
        CASE threshold WHEN 0 THEN d43_d46 WHEN 10 THEN d63 WHEN 30 THEN d64 WHEN 60 THEN d65 ELSE d66 END AS beyond
    FROM h CROSS JOIN thresholds
)
SELECT cur.customer_id, cur.snapshot_date, cur.threshold, cur.d32_d35 AS dpd, min(r.loaded_at) AS known_at
FROM worst cur
LEFT JOIN worst prev ON prev.customer_id = cur.customer_id AND prev.threshold = cur.threshold
    AND prev.snapshot_date = last_day(CAST(cur.snapshot_date - INTERVAL 1 MONTH AS DATE))
JOIN records r ON r.customer_id = cur.customer_id AND r.snapshot_date = cur.snapshot_date AND r.row_dpd > cur.threshold
WHERE cur.src = 0 AND cur.beyond = 1 AND coalesce(prev.beyond, 0) <> 1
GROUP BY ALL
"""
