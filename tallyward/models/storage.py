"""Persistence for training data and fitted models."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tallyward.sources.versions import get_published_path, replacing
from tallyward.workspace import materialize


def materialize_training_data(training_df: DataFrame) -> DataFrame:
    """Materialize data for iterative fitting, sorted so that input order cannot affect the fit."""
    return materialize(training_df.orderBy(*training_df.columns))


def save_model(spark: SparkSession, model: PipelineModel, model_dir: str) -> None:
    """Save ``model`` to ``model_dir`` and publish it as the version :func:`load_model` reads."""
    with replacing(spark, model_dir) as path:
        model.save(path)


def load_model(spark: SparkSession, model_dir: str) -> PipelineModel:
    """Load the most recently saved model from ``model_dir``."""
    return PipelineModel.load(get_published_path(spark, model_dir))
