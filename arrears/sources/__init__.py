"""Readers of the input tables and the partitioned feature store."""

from arrears.sources.schemas import (
    ALERT_SCHEMA,
    HORIZON_CODES,
    HORIZON_FEATURES,
    HORIZON_NAMES,
    HORIZONS,
    LOAN_SCHEMA,
    MONTHLY_COLUMNS,
    MONTHLY_FEATURES,
    MONTHLY_SCHEMA,
    QUARANTINE_SCHEMA,
    RUN_LOG_SCHEMA,
)
from arrears.sources.snapshots import (
    SchemaMismatch,
    check_schema,
    clean_records,
    in_range,
    quarantine_records,
    read_feature_archive,
    read_loan_snapshots,
    read_run_log,
    scan_snapshots,
    table_path,
)
from arrears.sources.store import (
    append_new_records,
    erased_customers,
    read_month,
    read_retired,
    read_store,
    replace_months,
    replace_snapshot,
    retired_months,
    without_erased,
    write_partitioned,
)
