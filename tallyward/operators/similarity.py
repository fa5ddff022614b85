"""Fuzzy name matching within an edit distance of two, without a cross join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    substr,
    when,
    xxhash64,
)

MAX_EDITS = 2

# Longest name indexed by its deletion variants, whose count grows quadratically with length.
_SHORT_NAME_LENGTH = 48
_NUM_SEGMENTS = MAX_EDITS + 1


def fuzzy_match_names(names: DataFrame, targets: DataFrame) -> DataFrame:
    """Return all ``name``/``target`` pairs within two edits, with their Levenshtein ``distance``.

    An edit inserts, deletes or replaces one code point. Both sides are joined on signatures
    (blocking keys), and distance is computed only for the resulting candidate pairs. Every match
    is guaranteed to share a signature:

    * a short target and a matching name become equal after deleting up to two characters from each;
    * at least one of a long target's three segments is unchanged, shifted by at most two positions.
    """
    name, target = col("name"), col("target")
    names = names.select(name).distinct()
    targets = targets.select(target).distinct()
    short_names = names.filter(length(name) <= _SHORT_NAME_LENGTH + MAX_EDITS)
    long_names = names.filter(length(name) > _SHORT_NAME_LENGTH - MAX_EDITS)
    short_targets = targets.filter(length(target) <= _SHORT_NAME_LENGTH)
    long_targets = targets.filter(length(target) > _SHORT_NAME_LENGTH)

    probes = _deletion_signatures(short_names, name).union(
        _segment_signatures(long_names, name, slack=MAX_EDITS)
    )
    index = _deletion_signatures(short_targets, target).union(
        _segment_signatures(long_targets, target, slack=0)
    )
    return (
        probes.join(index, "signature")
        .select(name, target)
        .distinct()
        .withColumn("distance", levenshtein(name, target, MAX_EDITS))
        .filter(col("distance") >= 0)
    )


def _explode_sequence(start: int | Column, stop: int | Column) -> Column:
    return explode(sequence(lit(start), lit(stop)))


def _deletion_signatures(df: DataFrame, text: Column) -> DataFrame:
    """Hash every variant with up to two characters deleted. Position 0 means no deletion."""
    variant, position = col("rest"), col("cut")
    shortened = when(position == 0, variant).otherwise(
        overlay(variant, lit(""), position, 1)
    )
    variants = df.withColumns({"rest": text, "last_cut": length(text)})
    for _ in range(MAX_EDITS):
        variants = variants.withColumn(
            "cut", _explode_sequence(0, col("last_cut"))
        ).select(
            text,
            shortened.alias("rest"),
            greatest(position - 1, lit(0)).alias("last_cut"),
        )
    return variants.select(text, xxhash64(variant).alias("signature"))


def _segment_signatures(df: DataFrame, text: Column, slack: int) -> DataFrame:
    """Hash every substring that could be a segment of a target within ``slack`` edits."""
    target_length = col("length")
    segment_index = col("piece")
    segment_length = floor(target_length / _NUM_SEGMENTS).cast("int")
    segment = substr(
        text, segment_index * segment_length + col("shift") + 1, segment_length
    )
    return (
        df.withColumn(
            "length", _explode_sequence(length(text) - slack, length(text) + slack)
        )
        .withColumn("piece", _explode_sequence(0, _NUM_SEGMENTS - 1))
        .withColumn("shift", _explode_sequence(-slack, slack))
        .select(
            text, xxhash64(target_length, segment_index, segment).alias("signature")
        )
    )
