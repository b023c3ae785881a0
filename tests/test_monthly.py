"""Monthly features on a hand-worked month and edge cases."""

import pytest

from arrears.operators import monthly as mo
from arrears.operators.history import merge_history
from helpers import D, history_rows, loans

AS_OF = D(2023, 6, 30)


def hand_worked(spark):
    """One made-up customer month with four records (invented for the test)."""
    common = dict(snapshot_date=AS_OF, customer_id=1)
    return loans(spark, [
        dict(common, facility_id=1, disburse_date=D(2023, 1, 15), loan_maturity=D(2024, 1, 15), balance=500,
             avg_balance=550, payment=100, dpd=5, dpd_peak=12, credit_limit=1000, disbursed=600,
             disbursed_original=600, ltv=0.5, pre_grade=1, grade=2),
        dict(common, facility_id=1, disburse_date=D(2023, 3, 31), loan_maturity=D(2023, 12, 31), balance=300,
             avg_balance=320, payment=50, dpd=45, dpd_peak=None, credit_limit=1000, disbursed=400,
             disbursed_original=400, ltv=0.8, pre_grade=2, grade=3),
        dict(common, facility_id=2, disburse_date=D(2022, 6, 30), loan_maturity=D(2023, 6, 10), balance=200,
             avg_balance=230, payment=30, dpd=0, dpd_peak=0, credit_limit=0, disbursed=250,
             disbursed_original=250, ltv=0.0, pre_grade=1, grade=1),
        dict(common, facility_id=3, disburse_date=D(2022, 1, 31), loan_maturity=D(2024, 1, 31),
             withdraw_date=D(2023, 5, 31), balance=9000, avg_balance=9000, payment=0, dpd=120, dpd_peak=120,
             credit_limit=9000, disbursed=9000, disbursed_original=9000, ltv=0.9, pre_grade=5, grade=5),
    ])


def test_active_drops_withdrawn_keeps_maturing_this_month(spark):
    active = mo.active_loans(hand_worked(spark))
    assert sorted(r.facility_id for r in active.collect()) == [1, 1, 2]


def test_hand_worked_month(spark):
    active = mo.active_loans(hand_worked(spark))
    h = merge_history(mo.monthly_base(active), history_rows(spark, []).limit(0))
    row = h.collect()[0].asDict()
    assert row["d9"] == pytest.approx(12.0)
    assert row["d11"] == pytest.approx(7 - 15 / 31)
    assert row["d12"] == pytest.approx(12.0)
    assert float(row["d1_d4"]) == 1100 and float(row["d154"]) == 1100 and float(row["d155"]) == 500
    assert (row["d32_d35"], row["d36_d39"], row["d148"]) == (12, 0, 45)
    assert (row["d43_d46"], row["d63"], row["d64"], row["d65"], row["d66"]) == (1, 1, 0, 0, 0)
    assert (row["d67_d70"], row["d71_d74"], row["d75_d78"], row["d79_d82"]) == (0, 1, 0, 0)
    assert (row["d158"], row["d87_d90"], row["d91_d94"], row["d95_d98"]) == (3, 2, 1, 0)
    assert float(row["d123_d126"]) == 180 and row["d159"] == pytest.approx(0.18) and row["d119_d122"] == 0
    assert row["d127"] == pytest.approx(0.8) and row["d156"] == pytest.approx(0.144)
    assert (row["d140_d143"], row["d144_d147"]) == (0, 0)
    assert row["ltv_ratio"] == pytest.approx(1250 / 1950)
    assert row["d149"] is None and row["d150"] is None


def test_all_end_dates_null_is_active(spark):
    df = loans(spark, [dict(snapshot_date=AS_OF, customer_id=7, facility_id=1, balance=1)])
    assert mo.active_loans(df).count() == 1


@pytest.mark.parametrize("limit,disbursed,balance,expected_limit,util,gt100", [
    (None, None, 70, 70, 1.0, 0),
    (0, 0, 70, 0, 70.0, 1),
])
def test_limit_fallbacks(spark, limit, disbursed, balance, expected_limit, util, gt100):
    df = loans(spark, [dict(snapshot_date=AS_OF, customer_id=7, facility_id=1, balance=balance,
                            credit_limit=limit, disbursed=disbursed)])
    lim = mo.facility_limits(df).collect()[0]
    assert float(lim.effective_limit) == expected_limit
    u = mo.limit_utilization(df).collect()[0]
    assert u.d127 == pytest.approx(util) and u.d144_d147 == gt100


def test_exact_utilisation_threshold(spark):
    df = loans(spark, [dict(snapshot_date=AS_OF, customer_id=7, facility_id=1, balance=0.28, credit_limit=0.35)])
    assert mo.limit_utilization(df).collect()[0].d140_d143 == 0


def test_overpaid_with_zero_balance(spark):
    df = loans(spark, [dict(snapshot_date=AS_OF, customer_id=7, facility_id=1, balance=0, payment=0.5)])
    r = mo.monthly_repayment(df).collect()[0]
    assert r.d119_d122 == 1 and r.d159 == pytest.approx(0.5)


def test_dpd_peak_null_everywhere(spark):
    df = loans(spark, [dict(snapshot_date=AS_OF, customer_id=7, facility_id=1, dpd=40),
                       dict(snapshot_date=AS_OF, customer_id=7, facility_id=2, dpd=5)])
    r = mo.monthly_base(df).collect()[0]
    assert r.d32_d35 is None and r.d36_d39 is None and r.d148 is None
    assert r.d43_d46 == 0 and r.d66 == 0


@pytest.mark.parametrize("dpd,bands,gt", [
    (10, (1, 0, 0, 0), (1, 0, 0, 0, 0)),
    (30, (0, 1, 0, 0), (1, 1, 0, 0, 0)),
    (60, (0, 0, 1, 0), (1, 1, 1, 0, 0)),
    (90, (0, 0, 0, 1), (1, 1, 1, 1, 0)),
])
def test_band_edges_fall_in_lower_band(spark, dpd, bands, gt):
    df = loans(spark, [dict(snapshot_date=AS_OF, customer_id=7, facility_id=1, dpd=dpd, dpd_peak=dpd)])
    r = mo.monthly_base(df).collect()[0]
    assert (r.d67_d70, r.d71_d74, r.d75_d78, r.d79_d82) == bands
    assert (r.d43_d46, r.d63, r.d64, r.d65, r.d66) == gt


def test_ratios_read_previous_calendar_month_only(spark):
    df = loans(spark, [
        dict(snapshot_date=D(2024, 1, 31), customer_id=7, facility_id=1, avg_balance=100, payment=10),
        dict(snapshot_date=D(2024, 2, 29), customer_id=7, facility_id=1, avg_balance=50, payment=0),
        dict(snapshot_date=D(2024, 4, 30), customer_id=7, facility_id=1, avg_balance=80, payment=5),
    ])
    h = merge_history(mo.monthly_base(df), history_rows(spark, []).limit(0))
    got = {r.snapshot_date: (r.d149, r.d150) for r in h.collect()}
    assert got[D(2024, 1, 31)] == (None, None)
    assert got[D(2024, 2, 29)][0] == pytest.approx(0.5) and got[D(2024, 2, 29)][1] == pytest.approx(0.0)
    assert got[D(2024, 4, 30)] == (None, None)


def test_computed_row_replaces_archived_and_reads_archive_for_ratio(spark):
    archived = history_rows(spark, [
        dict(customer_id=7, snapshot_date=D(2023, 12, 31), d1_d4=200, d123_d126=4),
        dict(customer_id=7, snapshot_date=D(2024, 1, 31), d1_d4=999, d123_d126=9),
        dict(customer_id=7, snapshot_date=D(2024, 1, 31), d1_d4=999, d123_d126=9),
    ])
    df = loans(spark, [dict(snapshot_date=D(2024, 1, 31), customer_id=7, facility_id=1, avg_balance=100, payment=8)])
    h = merge_history(mo.monthly_base(df), archived).collect()
    assert len(h) == 2
    jan = [r for r in h if r.snapshot_date == D(2024, 1, 31)][0]
    assert float(jan.d1_d4) == 100 and jan.d149 == pytest.approx(0.5) and jan.d150 == pytest.approx(2.0)
