"""Customer segmentation by revenue share per category."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, greatest, lit

from tallyward.invoices.rules import DEFAULT_RULES, InvoiceRules
from tallyward.models.storage import materialize_training_data
from tallyward.workspace import materialize

MIN_REVENUE = 0.0001


def segment_customers(
    dashboard: DataFrame,
    num_segments: int = 5,
    seed: int = 0,
    rules: InvoiceRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each paying customer's revenue shares and 0-based k-means ``segment``.

    Negative amounts are clipped to 0. The model is fitted on the distinct share vectors, weighted
    by customer count. If there is only one distinct vector, all customers get segment 0.
    """
    amounts = {
        name: greatest(name, lit(0.0)) for name in rules.category_columns.values()
    }
    revenue = reduce(operator.add, amounts.values())
    shares = {f"{name}_share": amount / revenue for name, amount in amounts.items()}
    paying_customers = dashboard.filter(revenue > MIN_REVENUE).withColumns(shares)
    customers = materialize(paying_customers.select("customerno", *shares))

    training_df = materialize_training_data(
        customers.groupBy(*shares).agg(count("*").alias("customers"))
    )
    if training_df.count() < 2:
        return customers.withColumn("segment", lit(0))
    assembler = VectorAssembler(inputCols=list(shares), outputCol="features")
    kmeans = KMeans(
        k=num_segments, seed=seed, weightCol="customers", predictionCol="segment"
    )
    model = kmeans.fit(assembler.transform(training_df))
    return model.transform(assembler.transform(customers)).drop("features")
