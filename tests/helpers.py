"""Builders of small loan-record and history tables for tests.

All customers, facilities and amounts built here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from arrears.sources import LOAN_SCHEMA, MONTHLY_COLUMNS, MONTHLY_SCHEMA

D = dt.date


def loans(spark, rows):
    """rows: dicts with any LOAN_SCHEMA columns; the rest NULL."""
    full = []
    for i, r in enumerate(rows):
        rec = {f: None for f in LOAN_SCHEMA.fieldNames()}
        rec["record_id"] = i + 1
        rec["loaded_at"] = dt.datetime(2000, 1, 1)
        for k, v in r.items():
            if k in ("balance", "avg_balance", "payment", "credit_limit", "disbursed", "disbursed_original") and v is not None:
                v = Decimal(str(v))
            rec[k] = v
        full.append(tuple(rec[f] for f in LOAN_SCHEMA.fieldNames()))
    return spark.createDataFrame(full, LOAN_SCHEMA)


def history_rows(spark, rows):
    """rows: dicts with customer_id, snapshot_date and any monthly codes; flags default 0."""
    full = []
    for r in rows:
        rec = {f: None for f in MONTHLY_COLUMNS}
        for f in ("d43_d46", "d63", "d64", "d65", "d66", "d67_d70", "d71_d74", "d75_d78",
                  "d79_d82", "d91_d94", "d95_d98", "d119_d122", "d140_d143", "d144_d147"):
            rec[f] = 0
        for k, v in r.items():
            if k in ("d1_d4", "d154", "d123_d126", "d155") and v is not None:
                v = Decimal(str(v))
            rec[k] = v
        full.append(tuple(rec[f] for f in MONTHLY_COLUMNS))
    return spark.createDataFrame(full, MONTHLY_SCHEMA)
