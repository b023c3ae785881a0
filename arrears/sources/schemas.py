"""Declared schemas of the input tables and the published feature tables."""

from __future__ import annotations

import re

from pyspark.sql import types as T


_SIMPLE = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "string": T.StringType(),
}


def spark_type(name: str) -> T.DataType:
    """A Spark type from its SQL name (the few types these tables use)."""
    name = name.strip()
    if name.startswith("decimal("):
        precision, scale = name[len("decimal("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE[name]


def _schema(spec: str) -> T.StructType:
    """A schema from ``"name type, name type, ..."`` (no session needed)."""
    pairs = re.findall(r"(\w+)\s+(decimal\(\d+,\d+\)|\w+)", spec)
    return T.StructType([T.StructField(col, spark_type(typ)) for col, typ in pairs])


# Raw loan records, one row per delivered record (a tranche of a facility
# reported for one snapshot month). record_id repeats only on exact copies.
LOAN_SCHEMA = _schema(
    "record_id bigint, snapshot_date date, customer_id bigint, facility_id bigint, "
    "disburse_date date, loan_maturity date, facility_maturity date, withdraw_date date, "
    "balance decimal(18,2), avg_balance decimal(18,2), payment decimal(18,2), "
    "credit_limit decimal(18,2), disbursed decimal(18,2), disbursed_original decimal(18,2), "
    "dpd int, dpd_peak int, ltv double, pre_grade int, grade int, loaded_at timestamp"
)

# The published monthly table: customer x month-end, 32 feature codes.
MONTHLY_SCHEMA = _schema(
    "customer_id bigint, snapshot_date date, d9 double, d11 double, d12 double, "
    "d1_d4 decimal(28,2), d32_d35 int, d36_d39 int, ltv_ratio double, d43_d46 int, "
    "d63 int, d64 int, d65 int, d66 int, d67_d70 int, d71_d74 int, d75_d78 int, "
    "d79_d82 int, d87_d90 int, d91_d94 int, d95_d98 int, d119_d122 int, "
    "d123_d126 decimal(28,2), d127 double, d140_d143 int, d144_d147 int, d148 int, "
    "d149 double, d150 double, d154 decimal(28,2), d155 decimal(18,2), d156 double, "
    "d158 int, d159 double"
)
MONTHLY_COLUMNS = MONTHLY_SCHEMA.fieldNames()
MONTHLY_FEATURES = MONTHLY_COLUMNS[2:]

RUN_LOG_SCHEMA = _schema(
    "log_id bigint, run_id bigint, started_by string, step string, as_of_date date, "
    "phase string, logged_at timestamp, detail string"
)

ALERT_SCHEMA = _schema("customer_id bigint, snapshot_date date, threshold int, dpd int, known_at timestamp")

QUARANTINE_SCHEMA = _schema("record_id bigint, snapshot_date date, customer_id bigint, reason string")

# Trailing-window features under horizon-neutral names, in published order,
# with their Spark types.
HORIZON_FEATURES = [
    ("exposure_mean", "double"),
    ("exposure_max", "decimal(28,2)"),
    ("ltv_growth", "double"),
    ("paid_to_limit_min", "double"),
    ("paid_to_limit_max", "double"),
    ("paid_to_limit_mean", "double"),
    ("dpd_worst_max", "int"),
    ("dpd_worst_min", "int"),
    ("months_dpd_gt0", "bigint"),
    ("months_dpd_gt10", "bigint"),
    ("months_dpd_gt30", "bigint"),
    ("months_dpd_gt60", "bigint"),
    ("months_dpd_gt90", "bigint"),
    ("months_dpd_1_10", "bigint"),
    ("months_dpd_11_30", "bigint"),
    ("months_dpd_31_60", "bigint"),
    ("months_dpd_61_90", "bigint"),
    ("grade_worst", "int"),
    ("pre_grade_worst", "int"),
    ("months_grade_bad", "bigint"),
    ("months_pre_grade_bad", "bigint"),
    ("paydown_streak", "int"),
    ("paid_to_balance_mean", "double"),
    ("overpaid_share", "double"),
    ("paid_share", "double"),
    ("utilization_mean", "double"),
    ("utilization_max", "double"),
    ("utilization_min", "double"),
    ("util_gt80_share", "double"),
    ("util_gt100_share", "double"),
    ("ltv_max", "double"),
    ("ltv_min", "double"),
    ("ltv_mean", "double"),
]
HORIZON_NAMES = [name for name, _ in HORIZON_FEATURES]

# Published column codes of each horizon table, in the order of
# HORIZON_FEATURES. The numbering is irregular (some families count down,
# the 12-month LTV codes are d13 to d15), so it is kept as a lookup table.
HORIZON_CODES = {
    3: ["d1", "d5", "d19", "d23", "d27", "d31", "d35", "d39", "d43", "d47", "d51", "d55",
        "d59", "d67", "d71", "d75", "d79", "d83", "d87", "d91", "d95", "d103", "d107",
        "d119", "d123", "d128", "d132", "d136", "d140", "d144", "d160", "d161", "d162"],
    6: ["d2", "d6", "d18", "d22", "d26", "d30", "d34", "d38", "d44", "d48", "d52", "d56",
        "d60", "d68", "d72", "d76", "d80", "d84", "d88", "d92", "d96", "d104", "d108",
        "d120", "d124", "d129", "d133", "d137", "d141", "d145", "d163", "d164", "d165"],
    9: ["d3", "d7", "d17", "d21", "d25", "d29", "d33", "d37", "d45", "d49", "d53", "d57",
        "d61", "d69", "d73", "d77", "d81", "d85", "d89", "d93", "d97", "d105", "d109",
        "d121", "d125", "d130", "d134", "d138", "d142", "d146", "d166", "d167", "d168"],
    12: ["d4", "d8", "d16", "d20", "d24", "d28", "d32", "d36", "d46", "d50", "d54", "d58",
         "d62", "d70", "d74", "d78", "d82", "d86", "d90", "d94", "d98", "d106", "d110",
         "d122", "d126", "d131", "d135", "d139", "d143", "d147", "d13", "d14", "d15"],
}
HORIZONS = tuple(sorted(HORIZON_CODES))
