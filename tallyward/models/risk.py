"""Off-indication risk model for ranking transfusions that have no lab value."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, weekday, when

from tallyward.models.storage import load_model, save_model, materialize_training_data

_PREDICTORS = ["hospital", "ward", "product_class", "shift", "is_weekend"]
_NUM_HASHED_FEATURES = 2**15
# Start hours of the day and evening shifts; the night shift starts at midnight.
_DAY_SHIFT, _EVENING_SHIFT = 7, 16
# L2 penalty, measured in records. Shrinks hospitals and wards with few records towards the mean.
_PRIOR_STRENGTH = 5.0


def train_risk_model(findings: DataFrame, model_dir: str) -> None:
    """Fit and save a logistic regression of ``off_indication`` on location, time and product.

    Only findings with a lab value are used. They are pre-aggregated by predictor values, so the
    cost of an iteration does not grow with the number of records.
    """
    counts = (
        _with_predictors(findings.filter(isnotnull("lab_value")))
        .groupBy(*_PREDICTORS, col("off_indication").cast("double").alias("label"))
        .count()
    )
    # One pseudo-record per label, with null predictors, keeps the fit well defined for any input.
    prior = findings.sparkSession.range(2).select(
        col("id").cast("double").alias("label"), lit(1).alias("count")
    )
    training_df = materialize_training_data(
        counts.unionByName(prior, allowMissingColumns=True)
    )
    record_count = training_df.agg(F.sum("count")).first()[0]
    hasher = FeatureHasher(
        inputCols=_PREDICTORS, outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=_PRIOR_STRENGTH / record_count,
        standardization=False,
        tol=1e-4,
    )
    model = PipelineModel([hasher, regression.fit(hasher.transform(training_df))])
    save_model(findings.sparkSession, model, model_dir)


def score_risk(findings: DataFrame, model_dir: str) -> DataFrame:
    """Add ``risk``, the predicted off-indication probability. Patient history is not used."""
    scored = load_model(findings.sparkSession, model_dir).transform(
        _with_predictors(findings)
    )
    return scored.select(
        *findings.columns, vector_to_array("probability")[1].alias("risk")
    )


def _with_predictors(findings: DataFrame) -> DataFrame:
    hour = F.hour("issued_at")
    shift = when(hour < _DAY_SHIFT, "night").when(hour < _EVENING_SHIFT, "day")
    return findings.withColumns(
        {
            "shift": shift.when(hour.isNotNull(), "evening"),
            "is_weekend": weekday(col("issued_at").cast("date")) >= 5,
        }
    )
