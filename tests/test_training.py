"""Events get the last features published before them."""

from pyspark.sql import functions as F

from arrears.operators.distribution import PUBLISHED_FEATURES
from arrears.operators.training import features_before, new_loans
from helpers import D, loans


def test_features_before_equals_looking_back(spark):
    months = [D(2022, 1, 31), D(2022, 2, 28), D(2022, 5, 31), D(2023, 1, 31)]
    held = {(1, m): i for i, m in enumerate(months)} | {(2, months[2]): 9}
    published = spark.createDataFrame([(c, m, float(v)) for (c, m), v in held.items()], "customer_id long, snapshot_date date, d9 double")
    published = published.select("*", *[F.lit(None).cast("double").alias(c) for c in PUBLISHED_FEATURES if c != "d9"])
    dates = [D(2022, 1, 1), D(2022, 1, 31), D(2022, 2, 1), D(2022, 2, 28), D(2022, 3, 1), D(2022, 5, 31), D(2022, 6, 1), D(2023, 6, 15)]
    events = [(c, d, k) for c in (1, 2, 3) for k, d in enumerate(dates)] + [(1, dates[2], 99), (None, dates[2], 0), (1, None, 0)]
    got = features_before(spark.createDataFrame(events, "customer_id long, event_date date, n int"), published).collect()
    assert len(got) == len(events)
    for r in got:
        earlier = [m for c, m in held if c == r.customer_id and r.event_date and m < r.event_date]
        assert (r.features_date, r.d9) == ((max(earlier), held[r.customer_id, max(earlier)]) if earlier else (None, None))


def test_only_months_with_events_get_features(spark):
    published = spark.createDataFrame([(1, D(2000, 1, 31), 1.0)], "customer_id long, snapshot_date date, d9 double")
    published = published.select("*", *[F.lit(None).cast("double").alias(c) for c in PUBLISHED_FEATURES if c != "d9"])
    got = features_before(spark.createDataFrame([(1, D(2022, 1, 1))], "customer_id long, event_date date"), published)
    assert [(r.features_date, r.d9) for r in got.collect()] == [(D(2000, 1, 31), 1.0)]
    assert "sequence(" not in got._jdf.queryExecution().optimizedPlan().toString()  # no copy for each month in between


def test_new_loans(spark):
    start = D(2022, 1, 10)

    def record(facility, month, dpd, peak=0):
        return dict(customer_id=1, facility_id=facility, disburse_date=start, snapshot_date=month, dpd=dpd, dpd_peak=peak)

    rows = [record(1, D(2022, 6, 30), 95), record(1, D(2022, 7, 31), 0), record(2, D(2022, 6, 30), 90),
            record(3, D(2023, 6, 30), 200), record(4, D(2022, 6, 30), 95, None), record(None, D(2022, 6, 30), 95)]
    got = {r.facility_id: (r.event_date, r.defaulted) for r in new_loans(loans(spark, rows)).collect()}
    assert got == {1: (start, 1), 2: (start, 0), 3: (start, None), 4: (start, 0)}
