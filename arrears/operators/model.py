"""A default-risk model on the published features (Spark ML).

Training rows are the cohort of a training as-of date with its monthly and
12-month features; the label is whether the customer goes more than 30 days
past due in any of the following months of the horizon (from the history).
The model is a standardised logistic regression; missing feature values are
imputed with the training median. Scoring applies the fitted pipeline to
another as-of date's cohort.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.functions import shift_date
from arrears.operators.horizon import month_number

MONTHLY_INPUTS = ["d9", "d11", "d12", "d1_d4", "d32_d35", "ltv_ratio", "d43_d46", "d64", "d66", "d87_d90",
                  "d158", "d123_d126", "d127", "d148", "d149", "d150", "d156", "d159"]
HORIZON_INPUTS = ["d4", "d8", "d16", "d28", "d32", "d46", "d54", "d62", "d86", "d94", "d106", "d110",
                  "d122", "d126", "d131", "d135", "d143", "d147", "d13", "d15"]
FEATURES = MONTHLY_INPUTS + HORIZON_INPUTS


def future_default(history: DataFrame, as_of: _dt.date, months: int = 6, dpd_flag: str = "d64") -> DataFrame:
    """Label per customer: 1 when any history row in the ``months`` after
    ``as_of`` has the DPD flag set, 0 when rows exist but none has it."""
    m = month_number(as_of)
    idx = F.year("snapshot_date") * 12 + F.month("snapshot_date")
    return (history.where((idx > m) & (idx <= m + months))
            .groupBy("customer_id").agg(F.max(F.col(dpd_flag)).cast("double").alias("defaulted")))


def feature_rows(wide: DataFrame) -> DataFrame:
    """The model's monthly and 12-month features of one as-of date, as doubles."""
    cols = [F.col(c).cast("double").alias(c) for c in FEATURES]
    return wide.select("customer_id", "snapshot_date", *cols)


def fit_default_model(train: DataFrame) -> PipelineModel:
    imputed = [f"{c}_i" for c in FEATURES]
    stages = [
        Imputer(inputCols=FEATURES, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="defaulted", maxIter=50, regParam=0.01),
    ]
    return Pipeline(stages=stages).fit(train)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows)
    keep = ["customer_id", "snapshot_date", "default_probability"] + (
        ["defaulted"] if "defaulted" in rows.columns else [])
    return scored.withColumn("default_probability", vector_to_array("probability")[1]).select(*keep)


