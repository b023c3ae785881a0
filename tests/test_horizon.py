"""Trailing-window features on a hand-worked history."""

import pytest

from arrears.operators import horizon as hz
from arrears.operators.history import merge_history
from helpers import D, history_rows

AS_OF = D(2023, 6, 30)

# Made-up history rows for the test. Customer 2 has March absent; customer 3 has only March and June; customer 4
# has no row at the as-of date. d149 values are as stored.
ROWS = [
    (2, D(2022, 12, 31), 100, 0.50, None),
    (2, D(2023, 1, 31), 90, 0.40, 0.9),
    (2, D(2023, 2, 28), 90, 0.50, 1.0),
    (2, D(2023, 4, 30), 80, 0.40, None),
    (2, D(2023, 5, 31), 120, 0.60, 1.5),
    (2, D(2023, 6, 30), 60, 0.45, 0.5),
    (3, D(2023, 3, 31), 999, 0.50, None),
    (3, D(2023, 6, 30), 30, 0.50, None),
    (4, D(2023, 5, 31), 70, 0.50, None),
]

EXPECTED = {
    (2, 3): (86.666667, 120, 0.25, 0.083333, 1),
    (2, 6): (73.333333, 120, 0.2, 0.05, 2),
    (2, 9): (60, 120, 0.133333, 0.033333, 4),
    (2, 12): (45, 120, 0.1, 0.025, 7),
    (3, 3): (10, 30, None, None, 3),
    (3, 6): (171.5, 999, None, None, 6),
    (3, 9): (114.333333, 999, None, None, 9),
    (3, 12): (85.75, 999, None, None, 12),
}


@pytest.fixture(scope="module")
def history(spark):
    stored = history_rows(spark, [dict(customer_id=c, snapshot_date=d, d1_d4=e, ltv_ratio=l, d149=g)
                                  for c, d, e, l, g in ROWS])
    empty = stored.limit(0)
    return merge_history(empty, stored).cache()


def approx(v):
    return None if v is None else pytest.approx(v, abs=1e-6)


@pytest.mark.parametrize("months", [3, 6, 9, 12])
def test_hand_worked_history(history, months):
    out = {r.customer_id: r for r in hz.horizon_features(history, AS_OF, months).collect()}
    growth = {r.customer_id: r for r in hz.ltv_growth(history, AS_OF, months).collect()}
    assert set(out) == {2, 3}
    for cust in (2, 3):
        mean, peak, g, gmean, streak = EXPECTED[(cust, months)]
        r = out[cust]
        assert r.exposure_mean == approx(mean)
        assert float(r.exposure_max) == peak
        assert r.ltv_growth == approx(g)
        assert growth[cust].ltv_growth_mean == approx(gmean)
        assert r.paydown_streak == streak
        assert r.period_window == months


def test_all_horizons_matches_single_horizons(history):
    wide = {r.customer_id: r for r in hz.all_horizons(history, AS_OF).collect()}
    for months in (3, 6, 9, 12):
        single = hz.publish_horizon(hz.horizon_features(history, AS_OF, months), months)
        for r in single.collect():
            w = wide[r.customer_id]
            for c in single.columns[3:]:
                assert getattr(w, c) == getattr(r, c), (months, c)


def test_trailing_window_bound_is_month_end(history):
    rows = hz.trailing_window(history, AS_OF, 3).collect()
    assert {(r.customer_id, r.snapshot_date) for r in rows} == {
        (2, D(2023, 4, 30)), (2, D(2023, 5, 31)), (2, D(2023, 6, 30)), (3, D(2023, 6, 30))}
    assert all(r.snapshot_date_root == AS_OF and r.period_window == 3 for r in rows)


def test_lagged_window_redates(history):
    rows = hz.lagged_window(history, AS_OF, 3, 1).collect()
    assert [(r.customer_id, r.snapshot_date, r.lag) for r in rows] == [(3, AS_OF, 3)]
    assert float(rows[0].d1_d4) == 999
    assert "d149" not in hz.lagged_window(history, AS_OF, 3, 1).columns


def test_all_markers_give_zero_streak(spark):
    stored = history_rows(spark, [dict(customer_id=9, snapshot_date=d, d1_d4=1, ltv_ratio=0.5, d149=1.0)
                                  for d in (D(2023, 4, 30), D(2023, 5, 31), D(2023, 6, 30))])
    h = merge_history(stored.limit(0), stored)
    r = hz.horizon_features(h, AS_OF, 3).collect()[0]
    assert r.paydown_streak == 0
    assert r.ltv_growth == pytest.approx(0.0)


def test_rows_after_as_of_do_not_matter(spark, history):
    later = history_rows(spark, [dict(customer_id=2, snapshot_date=D(2023, 7, 31), d1_d4=5000, ltv_ratio=3.0,
                                      d149=9.0)])
    both = merge_history(later.limit(0), later.unionByName(
        history.select(*later.columns)))
    a = sorted(hz.horizon_features(history, AS_OF, 6).collect())
    b = sorted(hz.horizon_features(both, AS_OF, 6).collect())
    assert a == b
