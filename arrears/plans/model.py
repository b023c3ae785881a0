"""Default-risk scoring job: fit on one as-of date, score a later one."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.functions import require_month_end, shift_date
from arrears.operators import horizon as hz
from arrears.operators import model as md
from arrears.operators import training as tr
from arrears.operators.backfill import rolling_horizons
from arrears.plans import defaults as dft
from arrears.plans.features import history_between, horizon_history
from arrears.sources import clean_records

TRAIN_AS_OF = _dt.date(2022, 6, 30)
SCORE_AS_OF = _dt.date(2023, 6, 30)
LABEL_MONTHS = 6


def _rows(raw, archive, as_of) -> DataFrame:
    return md.feature_rows(hz.all_horizons(horizon_history(raw, archive, as_of, 12), as_of))


def _labelled(raw, archive, as_of) -> DataFrame:
    later = history_between(raw, archive, shift_date(as_of, 1), shift_date(as_of, LABEL_MONTHS))
    return _rows(raw, archive, as_of).join(md.future_default(later, as_of, LABEL_MONTHS), "customer_id", "left")


def default_risk_model(spark: SparkSession, data_dir: str, train_as_of=TRAIN_AS_OF,
                       score_as_of=SCORE_AS_OF) -> DataFrame:
    """Scores of the ``score_as_of`` cohort from a model fitted on the
    ``train_as_of`` cohort (customers with an observed label only). The
    returned ``defaulted`` is the observed outcome where known."""
    train_as_of, score_as_of = require_month_end(train_as_of), require_month_end(score_as_of)
    raw, archive = dft.loans(spark, data_dir), dft.archive(spark, data_dir)
    train = _labelled(raw, archive, train_as_of).where(F.col("defaulted").isNotNull())
    train = train.persist()  # the imputer, the scaler and the regression each read it
    model = md.fit_default_model(train)
    train.unpersist()
    return md.score(model, _labelled(raw, archive, score_as_of))


def loan_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every new loan facility with the 164 features known when it was paid out, and whether it defaulted within a year."""
    raw = dft.loans(spark, data_dir)
    published = rolling_horizons(history_between(raw, dft.archive(spark, data_dir)))
    return tr.features_before(tr.new_loans(clean_records(raw)), published)
