"""Balanced key ranges and heavy hitters, estimated from mergeable sketches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, percentile_approx, when

from tallyward.operators.joins import join_group_aggregates
from tallyward.operators.ordering import number_rows

# The relative rank error of a range boundary is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000
# Spark's quantile sketch stores doubles, which represent integers exactly only up to this value.
_LARGEST_EXACT_DOUBLE = 2**53
# Number of Arrow batches a task counts exactly before merging them into its sketch.
_BATCHES_PER_CHUNK = 50


def compute_range_boundaries(df: DataFrame, key: str, num_ranges: int) -> list[int]:
    """Return ascending boundaries that split a unique integer key into ``num_ranges`` ranges.

    Each boundary is the last key of its range. Ranges have similar row counts regardless of gaps
    in the keys. A table with fewer rows than ``num_ranges`` yields fewer boundaries.
    """
    if num_ranges < 2:
        return []
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    # Build one sketch per core rather than per file split to keep the final merge cheap.
    keys_df = df.select(key).coalesce(
        max(df.sparkSession.sparkContext.defaultParallelism, 200)
    )
    key_count, min_key, max_key, boundaries = keys_df.agg(
        count(key),
        F.min(key),
        F.max(key),
        percentile_approx(key, quantiles, _RANK_ACCURACY),
    ).first()
    if key_count == 0:
        return []
    if max(-min_key, max_key) > _LARGEST_EXACT_DOUBLE:
        ranks = [-(-key_count * i // num_ranges) for i in range(1, num_ranges)]
        numbered = number_rows(df.select(key).dropna(), [key])
        boundaries = [
            row[key] for row in numbered.where(col("row_no").isin(ranks)).collect()
        ]
    return sorted(set(boundaries))


def range_index(key: Column, boundaries: Sequence[int], offset: int = 0) -> Column:
    """Build a binary search expression that counts the ascending ``boundaries`` below ``key``."""
    if not boundaries:
        return lit(offset)
    mid = len(boundaries) // 2
    left = range_index(key, boundaries[:mid], offset)
    right = range_index(key, boundaries[mid + 1 :], offset + mid + 1)
    return when(key <= boundaries[mid], left).otherwise(right)


def compute_key_ranges(df: DataFrame, key: str, num_ranges: int) -> DataFrame:
    """Return ``range_no``, ``low``, ``high`` and the exact ``rows`` count for each key range.

    The ranges come from :func:`compute_range_boundaries`.
    """
    ranges = df.groupBy(
        range_index(col(key), compute_range_boundaries(df, key, num_ranges)).alias(
            "index"
        )
    ).agg(F.min(key).alias("low"), F.max(key).alias("high"), count("*").alias("rows"))
    # Boundaries are existing keys, so only the last range can be empty and numbering is contiguous.
    return ranges.select((col("index") + 1).alias("range_no"), "low", "high", "rows")


def heavy_hitters(
    df: DataFrame, group_col: str, item_col: str, min_share: float
) -> DataFrame:
    """Find items that make up at least ``min_share`` of their group's rows, ignoring nulls.

    In the result, ``group_rows`` is exact and ``item_rows`` undercounts by less than
    ``min_share * group_rows / 10``. There are no false negatives, but items within that error of
    the threshold may be false positives. Each task keeps a bounded Misra-Gries sketch per group,
    so the long tail of rare items is never shuffled.
    """
    max_counters = int(10 / min_share)

    def sketch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = sizes = None
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            chunk_counts = pd.concat(chunk).value_counts(
                [group_col, item_col], sort=False
            )
            chunk_sizes = chunk_counts.groupby(level=0).sum()
            sizes = (
                chunk_sizes if sizes is None else sizes.add(chunk_sizes, fill_value=0)
            )
            counts = (
                chunk_counts
                if counts is None
                else counts.add(chunk_counts, fill_value=0)
            )
            counts = _decrement_counts(counts, max_counters)
        if counts is not None:
            yield counts.astype("int64").reset_index(name="rows")
            yield sizes.astype("int64").reset_index(name="rows").assign(
                **{item_col: None}
            )

    # A sketch row with a null item holds the exact size of its group.
    pairs = df.select(group_col, item_col).dropna()
    sketches = pairs.mapInPandas(
        sketch_partition, pairs.withColumn("rows", lit(0).cast("long")).schema
    )
    merged = sketches.groupBy(group_col, item_col).agg(F.sum("rows").alias("item_rows"))
    group_stats = merged.groupBy(group_col).agg(
        F.max("item_rows").alias("group_rows"), count("*").alias("items")
    )
    max_error = floor(col("group_rows") / (max_counters + 1))
    is_candidate = (col("item_rows") + max_error) / col("group_rows") >= min_share
    return (
        join_group_aggregates(
            merged, group_stats, [group_col], size="items", spread_by=[item_col]
        )
        .where(when(col(item_col).isNotNull(), is_candidate))
        .select(group_col, item_col, "group_rows", "item_rows")
    )


def _decrement_counts(counts: pd.Series, max_counters: int) -> pd.Series:
    """Subtract each group's count at rank ``max_counters + 1`` and keep the positive results."""
    ranks = counts.groupby(level=0).rank(method="first", ascending=False)
    decrement = counts.where(ranks > max_counters, 0).groupby(level=0).transform("max")
    return (counts - decrement)[counts > decrement]
