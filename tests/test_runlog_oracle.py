"""Run-log jobs against oracle SQL."""

import pytest

from arrears.plans import runlog as rj
from arrears.plans import runlog_sql as sql
from oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_restart_unfinished_runs(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(rj.restart_unfinished_runs(spark, data_dir), data_dir, sql.RESTART_UNFINISHED_RUNS_SQL,
                     ["as_of_date"])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_run_step_durations(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    out = rj.run_step_durations(spark, data_dir)
    assert_same_rows(out, data_dir, sql.RUN_STEP_DURATIONS_SQL, ["run_id", "step", "occurrence"])
    lagged = out.where("step LIKE 'lagged_window%'").groupBy("outcome").count().collect()
    assert {r.outcome for r in lagged} <= {"ok", "error", "open"}


def test_mislabelled_publish_is_repaired(spark, data_root):
    out = rj.run_step_durations(spark, f"{data_root}/sf0.001")
    assert out.where("step = 'publish_3m' AND occurrence > 1").count() == 0
    assert out.where("step = 'publish_6m' AND outcome = 'ok'").count() > 0
