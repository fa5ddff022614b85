"""Predict invoice line categories from price features, without using the goods code."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, coalesce, col, explode, lit, log2, rint

from tallyward.invoices.rules import DEFAULT_RULES, InvoiceRules
from tallyward.models.storage import load_model, save_model, materialize_training_data

_MISSING_FEATURE_VALUE = -1.0


def train_category_model(
    lines: DataFrame, model_folder: str, rules: InvoiceRules = DEFAULT_RULES
) -> None:
    """Train and save a decision tree on the prepared ``lines`` that have a non-fallback category.

    Prices are bucketed and lines are pre-aggregated into weighted rows, so the cost of each
    training pass does not grow with the number of lines.
    """
    labels = [
        name for name in rules.category_columns if name != rules.fallback_category
    ]
    features = _feature_columns()
    counts = (
        lines.filter(col("category").isin(labels))
        .withColumns(features)
        .groupBy(*features, "category")
        .count()
    )
    # Add one row per category with missing features so the model can be fit on any input.
    prior = lines.sparkSession.range(1).select(
        *(lit(_MISSING_FEATURE_VALUE).alias(name) for name in features),
        explode(lit(labels)).alias("category"),
        lit(1).alias("count"),
    )
    stages = [
        StringIndexerModel.from_labels(labels, inputCol="category", outputCol="label"),
        VectorAssembler(inputCols=list(features), outputCol="features"),
        DecisionTreeClassifier(
            weightCol="count", maxDepth=7, maxBins=64, minInstancesPerNode=10, seed=0
        ),
        IndexToString(
            inputCol="prediction", outputCol="suggested_category", labels=labels
        ),
    ]
    model = Pipeline(stages=stages).fit(
        materialize_training_data(counts.unionByName(prior))
    )
    save_model(lines.sparkSession, model, model_folder)


def suggest_categories(lines: DataFrame, model_folder: str) -> DataFrame:
    """Add ``suggested_category`` and ``confidence``, the predicted probability of that category."""
    scored = load_model(lines.sparkSession, model_folder).transform(
        lines.withColumns(_feature_columns())
    )
    confidence = array_max(vector_to_array("probability"))
    return scored.select(
        *lines.columns, "suggested_category", confidence.alias("confidence")
    )


def _feature_columns() -> dict[str, Column]:
    def bucketize(price_col: str, buckets_per_doubling: int) -> Column:
        """Bucket the absolute price on a log scale, so a refund shares its sale's bucket."""
        return rint(log2(F.abs(price_col) + 1) * buckets_per_doubling)

    features = {
        "tag": col("price_tag"),
        "list_price_band": bucketize("price_no_discount", 6),
        "revenue_band": bucketize("revenue", 2),
        "in_bundle": col("is_component"),
    }
    return {
        name: coalesce(value.cast("double"), lit(_MISSING_FEATURE_VALUE))
        for name, value in features.items()
    }
