"""Market basket analysis: find goods often sold together as candidates for new bundles."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_join, col, collect_set, size, sort_array

from tallyward.workspace import materialize


def find_frequent_itemsets(
    lines: DataFrame, min_support: float = 0.005, max_size: int = 4
) -> DataFrame:
    """Find itemsets of 2 to ``max_size`` goods codes on at least ``min_support`` of all invoices.

    Bundle lines are excluded. Each invoice is mined as a single-itemset sequence: PrefixSpan
    extends only frequent itemsets and, unlike FP-growth, stops at ``max_size``, so it does not
    enumerate every subset of a large, frequent order.
    """
    baskets = materialize(
        lines.filter(~col("is_bundle"))
        .dropna(subset=["invoiceno", "main_category_code"])
        .groupBy("invoiceno")
        .agg(array(collect_set("main_category_code")).alias("sequence"))
        .select("sequence")
    )
    invoice_count = max(baskets.count(), 1)
    min_invoices = max(math.ceil(Fraction(str(min_support)) * invoice_count), 1)
    # Subtract 0.5 so that floating-point error cannot raise PrefixSpan's minimum count by one.
    prefix_span = PrefixSpan(
        minSupport=(min_invoices - 0.5) / invoice_count, maxPatternLength=max_size
    )
    codes = col("sequence")[0]
    return (
        prefix_span.findFrequentSequentialPatterns(baskets)
        .filter(size(codes) >= 2)
        .select(
            array_join(sort_array(codes), "+").alias("codes"),
            size(codes).alias("set_size"),
            col("freq").alias("invoices"),
            (col("freq") / invoice_count).alias("support"),
        )
    )
