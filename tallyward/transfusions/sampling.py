"""Reproducible stratified sampling of flagged transfusions for manual review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    count,
    explode,
    get,
    least,
    lit,
    ln,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    to_json,
    xxhash64,
)

from tallyward.operators.groups import top_per_group
from tallyward.transfusions.comparisons import HOSPITAL_CLASS_KEYS
from tallyward.transfusions.findings import FLAGS, is_flagged

_SAMPLE_COLUMNS = ["patient_id", "unit_no", "issued_at", *FLAGS]


def sample_findings_for_review(
    findings: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Uniformly sample ``sample_size`` flagged findings per hospital and class, or all if fewer.

    ``weight`` is the number of candidates a sampled row represents. Each candidate gets an
    exponential draw from a hash of its content and the seed, and the smallest draws are selected,
    so the sample is independent of row order and partitioning.
    """
    if sample_size < 1:
        raise ValueError(f"cannot draw a sample of {sample_size}")
    candidates = (
        findings.filter(is_flagged())
        .groupBy(*HOSPITAL_CLASS_KEYS, *_SAMPLE_COLUMNS)
        .agg(count("*").alias("copies"))
    )
    stratum_sizes = candidates.groupBy(*HOSPITAL_CLASS_KEYS).agg(
        F.sum("copies").alias("candidates")
    )
    row_json = to_json(struct(*HOSPITAL_CLASS_KEYS, *_SAMPLE_COLUMNS))
    draws = candidates.withColumn("lot", xxhash64(lit(seed), row_json)).withColumn(
        "wait",
        explode(_smallest_exponential_draws(col("lot"), col("copies"), sample_size)),
    )
    weight = col("candidates") / least("candidates", lit(sample_size))
    return (
        top_per_group(
            draws,
            HOSPITAL_CLASS_KEYS,
            ["wait", *_SAMPLE_COLUMNS],
            sample_size,
            "sample_no",
        )
        .join(stratum_sizes, HOSPITAL_CLASS_KEYS)
        .select(
            *HOSPITAL_CLASS_KEYS,
            "sample_no",
            "candidates",
            weight.alias("weight"),
            *_SAMPLE_COLUMNS,
        )
    )


def _smallest_exponential_draws(
    row_hash: Column, copies: Column, sample_size: int
) -> Column:
    """Return the ``sample_size`` smallest of ``copies`` independent exponential draws.

    Duplicate rows are separate candidates, but at most ``sample_size`` of them can be sampled.
    Their order statistics are generated directly: with ``n`` draws remaining, the gap to the next
    is exponentially distributed with rate ``n``.
    """

    def append_next_draw(acc: Column, index: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(row_hash, index), 11) + 1) / 2.0**53
        previous = coalesce(get(acc, size(acc) - 1), lit(0.0))
        return array_append(acc, previous - ln(uniform) / (copies - index))

    draw_indices = sequence(lit(0), least(copies, lit(sample_size)).cast("int") - 1)
    return aggregate(draw_indices, array().cast("array<double>"), append_next_draw)
