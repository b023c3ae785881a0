"""Oracle SQL (DuckDB dialect) for the run-log jobs over ``run_log``."""

RESTART_UNFINISHED_RUNS_SQL = """
WITH runs AS (
    SELECT run_id, max(as_of_date) AS as_of_date,
        max(CASE WHEN step = 'publish_12m' AND phase = 'END' THEN 1 ELSE 0 END) AS finished,
        max(CASE WHEN phase = 'ERROR' THEN 1 ELSE 0 END) AS has_error,
        arg_max(step, log_id) AS last_step, arg_max(phase, log_id) AS last_phase
    FROM run_log GROUP BY run_id
),
span AS (
    SELECT min(as_of_date) AS lo, date_diff('month', min(as_of_date), max(as_of_date)) AS n
    FROM run_log WHERE as_of_date IS NOT NULL
),
dates AS (
    SELECT last_day(CAST(lo + to_months(CAST(k.range AS INTEGER)) AS DATE)) AS as_of_date
    FROM span, range(0, 100000) k WHERE k.range <= n
),
last_run AS (
    SELECT r.* FROM runs r
    WHERE r.as_of_date IS NOT NULL
      AND r.run_id = (SELECT max(run_id) FROM runs x WHERE x.as_of_date = r.as_of_date)
)
SELECT d.as_of_date, l.run_id AS last_run_id, l.last_step, l.last_phase,
    CASE WHEN l.run_id IS NULL THEN 'missing' WHEN l.has_error = 1 THEN 'failed' ELSE 'stopped' END AS status
FROM dates d LEFT JOIN last_run l USING (as_of_date)
WHERE NOT EXISTS (SELECT 1 FROM runs f WHERE f.as_of_date = d.as_of_date AND f.finished = 1)
"""

RUN_STEP_DURATIONS_SQL = """
WITH r AS (
    SELECT *, max(as_of_date) OVER (PARTITION BY run_id) AS run_date,
        min(CASE WHEN step = 'publish_3m' AND phase = 'END' THEN log_id END) OVER (PARTITION BY run_id) AS end3
    FROM run_log
),
s AS (
    SELECT * REPLACE (CASE WHEN step = 'publish_3m' AND phase = 'BEGIN' AND log_id > end3
                           THEN 'publish_6m' ELSE step END AS step)
    FROM r
),
b AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, step, phase ORDER BY log_id) AS bn FROM s
),
k AS (
    SELECT *, CASE WHEN phase = 'BEGIN' AND step LIKE 'lagged_window%' AND bn % 2 = 0 THEN 'ok'
                   WHEN phase = 'BEGIN' THEN 'begin' WHEN phase = 'END' THEN 'ok'
                   WHEN phase = 'ERROR' THEN 'error' END AS kind
    FROM b
),
begins AS (
    SELECT run_id, step, run_date, logged_at,
        row_number() OVER (PARTITION BY run_id, step ORDER BY log_id) AS occ
    FROM k WHERE kind = 'begin'
),
ends AS (
    SELECT run_id, step, logged_at, kind,
        row_number() OVER (PARTITION BY run_id, step ORDER BY log_id) AS occ
    FROM k WHERE kind IN ('ok', 'error')
)
SELECT b.run_id, b.step, CAST(b.occ AS INTEGER) AS occurrence, b.run_date AS as_of_date,
    b.logged_at AS started_at, e.logged_at AS ended_at,
    epoch(e.logged_at) - epoch(b.logged_at) AS seconds,
    CASE WHEN e.kind IS NULL THEN 'open' WHEN e.kind = 'error' THEN 'error' ELSE 'ok' END AS outcome
FROM begins b LEFT JOIN ends e USING (run_id, step, occ)
"""

STREAM_RUN_LOG_STATUS_SQL = """
WITH per_run AS (
    SELECT as_of_date, run_id, max(CASE WHEN phase = 'ERROR' THEN 1 ELSE 0 END) AS has_error,
        min(CASE WHEN step = 'publish_12m' AND phase = 'END' THEN logged_at END) AS finished_at
    FROM run_log WHERE as_of_date IS NOT NULL GROUP BY as_of_date, run_id
)
SELECT as_of_date, count(*) AS runs, max(run_id) AS last_run_id, min(finished_at) AS finished_at,
    CASE WHEN min(finished_at) IS NOT NULL THEN 'finished'
         WHEN arg_max(has_error, run_id) = 1 THEN 'failed' ELSE 'running' END AS status
FROM per_run GROUP BY as_of_date
"""
