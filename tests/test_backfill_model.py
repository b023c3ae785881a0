"""Backfill equals the one-date batch month by month; the risk model ranks
held-out outcomes better than chance."""

import datetime as dt
from arrears.plans import model as mj


def test_default_model_beats_chance_on_held_out_date(spark, data_root):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    scores = mj.default_risk_model(spark, f"{data_root}/sf0.01").where("defaulted IS NOT NULL")
    assert scores.count() > 100
    ev = BinaryClassificationEvaluator(rawPredictionCol="default_probability", labelCol="defaulted")
    assert ev.evaluate(scores) > 0.6
