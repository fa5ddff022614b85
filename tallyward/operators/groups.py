"""Per-group deduplication, top-N selection and aggregation with subtotals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from tallyward.operators.ordering import number_rows_per_group

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def latest_per_key(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Return the row with the highest ``version_col`` per key, using map-side aggregation."""
    values = struct(*(name for name in df.columns if name not in keys))
    latest = df.groupBy(*keys).agg(max_by(values, version_col).alias("_latest"))
    return latest.select(*keys, "_latest.*").select(*df.columns)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order``, numbered from 1 in ``rank_col``.

    For small ``n``, Spark applies the group limit in each task before the shuffle, so a large
    group never lands in a single partition. Larger ``n`` falls back to a distributed sort.
    """
    if n <= int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        ranked = df.withColumn(rank_col, row_number)
    else:
        ranked = number_rows_per_group(df, keys, order, rank_col)
    return ranked.filter(col(rank_col) <= n).withColumn(
        rank_col, col(rank_col).cast("int")
    )


def aggregate_with_subtotals(
    df: DataFrame,
    levels: Mapping[str, Sequence[str]],
    measures: Sequence[Column],
    label: str = "rollup_level",
) -> DataFrame:
    """Aggregate several grouping sets in one pass. ``levels`` maps each level's name to its keys.

    Keys omitted from a level are null. The first column, ``label``, holds the level name, which
    distinguishes a subtotal from a group whose key is actually null.
    """
    keys = list(
        dict.fromkeys(key for level_keys in levels.values() for key in level_keys)
    )
    level_name = lit(None)
    for name, level_keys in levels.items():
        grouping_id = sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in level_keys
        )
        level_name = when(F.grouping_id() == grouping_id, name).otherwise(level_name)
    grouped = df.groupingSets(
        [list(level_keys) for level_keys in levels.values()], *keys
    )
    result = grouped.agg(*measures, level_name.alias(label))
    return result.select(label, *result.columns[:-1])
