"""Screening, drift and restatements of the published features against plain versions on small tables."""

import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from arrears.operators import distribution as ds


@pytest.fixture(scope="module")
def data(data_root):
    return f"{data_root}/sf0.001"


def test_feature_names_are_the_published_ones():
    assert len(set(ds.PUBLISHED_FEATURES)) == 164


def test_redundancy_without_rows(spark):
    empty = spark.createDataFrame([], "customer_id long, snapshot_date date, " + ", ".join(f"{c} double" for c in ds.PUBLISHED_FEATURES))
    rows = ds.feature_redundancy(empty, lambda df: df).collect()
    assert len(rows) == 164 * 163 // 2 and {(r.both_present, r.correlation) for r in rows} == {(0, None)}


def test_redundancy_ranks_ranges_of_values_without_a_row_for_each_value(spark, monkeypatch):
    """Made-up rows whose values fall into several ranges, with ties and missing values."""
    monkeypatch.setattr(ds, "RANGE", 400)
    values = [F.when(F.hash("id", F.lit(c)) % 7 != 0, F.hash("id", F.lit(c)) % (3 + k * k)).cast("double").alias(c)
              for k, c in enumerate(ds.PUBLISHED_FEATURES)]
    rows = spark.range(0, 2000, 1, 4).select(*values).cache()
    stored = []

    def keep(df):
        df = df.cache()
        stored.append(df.count())
        return df

    got = {(r.feature_a, r.feature_b): r for r in ds.feature_redundancy(rows, keep).collect()}
    assert max(stored) <= 4 * 6 * 164
    table = rows.toPandas()
    expected = table.fillna(-np.inf).rank().corr()
    known = table.notna().astype(int)
    both = known.T @ known
    for (a, b), r in got.items():
        assert r.both_present == both.loc[a, b] and r.correlation == pytest.approx(expected.loc[a, b], abs=1e-9)
