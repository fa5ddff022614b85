"""Reports that compare hospitals, wards and months. All take the output of ``build_findings``.

Each report first aggregates the findings by hospital and class, ward or month. Window functions
run over these aggregates, whose size does not grow with the number of records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    percentile_approx,
    sqrt,
    when,
)

from tallyward.functions.numbers import divide_or_zero
from tallyward.functions.times import SECONDS_PER_HOUR, month_index, truncate_to_month
from tallyward.operators.groups import aggregate_with_subtotals
from tallyward.operators.joins import join_lookup
from tallyward.transfusions.findings import FLAGS, PATIENT_KEYS

HOSPITAL_CLASS_KEYS = ["hospital", "product_class"]
AGE_BAND_HOURS = (6, 12, 24, 48, 168)

# Accuracy for percentile_approx: the relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1_000


def _off_indication_counts(findings: DataFrame, *keys: str | Column) -> DataFrame:
    return findings.groupBy(*keys).agg(
        count_if("off_indication").alias("off_indication"), count("*").alias("total")
    )


def regional_rollup(findings: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Roll up audit and exact patient counts by region, hospital and ward, with subtotals."""
    keys = ["region_name", "hospital", "ward"]
    patient_counts_df = findings.groupBy(*PATIENT_KEYS, "ward").agg(
        *(count_if(flag).alias(flag) for flag in FLAGS), count("*").alias("total")
    )
    regions_df = hospitals.select("hospital", "region_name")
    enriched_df = join_lookup(
        patient_counts_df, regions_df, ["hospital"], "left", spread_by=["patient_id"]
    )
    return aggregate_with_subtotals(
        enriched_df.withColumn("patient_hospital", col("hospital")),
        {"ward": keys, "hospital": keys[:2], "region": keys[:1], "all": []},
        [
            *(F.sum(measure).alias(measure) for measure in [*FLAGS, "total"]),
            count_distinct("patient_hospital", "patient_id").alias("patients"),
        ],
    )


def monthly_rates(findings: DataFrame) -> DataFrame:
    """Compute off-indication rates by issue month, with prior-month and rolling 3-month rates."""
    month = col("issue_month")
    month_window = Window.partitionBy(*HOSPITAL_CLASS_KEYS).orderBy(month_index(month))

    def compute_window_rate(start_offset: int, end_offset: int) -> Column:
        frame = month_window.rangeBetween(start_offset, end_offset)
        return F.sum("off_indication").over(frame) / F.sum("total").over(frame)

    issue_month = truncate_to_month(col("issued_at")).alias("issue_month")
    return (
        _off_indication_counts(findings, *HOSPITAL_CLASS_KEYS, issue_month)
        .filter(month.isNotNull())
        .withColumns(
            {
                "rate": col("off_indication") / col("total"),
                "previous_rate": compute_window_rate(-1, -1),
                "three_month_rate": compute_window_rate(-2, 0),
            }
        )
    )


def detect_outliers(findings: DataFrame, z_threshold: float = 3) -> DataFrame:
    """Flag outlier hospitals by their z-score against each class's overall off-indication rate."""
    class_window = Window.partitionBy("product_class")
    observed = col("off_indication")
    overall_rate = col("overall_rate")
    z_score = col("z_score")
    expected = col("total") * overall_rate
    z_score_expr = (observed - expected) / sqrt(expected * (1 - overall_rate))
    outlier_label = (
        when(z_score > z_threshold, "high")
        .when(z_score < -z_threshold, "low")
        .otherwise("usual")
    )
    return (
        _off_indication_counts(findings, *HOSPITAL_CLASS_KEYS)
        .withColumn(
            "overall_rate",
            F.sum(observed).over(class_window) / F.sum("total").over(class_window),
        )
        .withColumn("expected", expected)
        .withColumn(
            "z_score",
            when(observed / col("total") == overall_rate, 0.0).otherwise(z_score_expr),
        )
        .withColumn("verdict", outlier_label)
    )


def ward_adjusted_rates(findings: DataFrame, iterations: int = 10) -> DataFrame:
    """Estimate each hospital's off-indication ``factor``, adjusted for its ward and product mix.

    Stratum rates (per ward and class) and hospital factors are fitted alternately, using only
    findings with a lab value. A factor above 1 means a higher rate than the case mix predicts.
    """
    if iterations < 1:
        raise ValueError("fitting takes at least one iteration")
    stratum_window = Window.partitionBy("ward", "product_class")
    hospital_window = Window.partitionBy("hospital")
    observed = F.sum("off_indication")
    total = col("total")
    measured_df = findings.filter(isnotnull("lab_value"))
    counts_df = _off_indication_counts(
        measured_df, *HOSPITAL_CLASS_KEYS, "ward"
    ).withColumn("factor", lit(1))
    stratum_rate = divide_or_zero(
        observed.over(stratum_window), F.sum(total * col("factor")).over(stratum_window)
    )
    expected = F.sum(total * col("rate")).over(hospital_window)
    for _ in range(iterations):
        counts_df = counts_df.withColumn("rate", stratum_rate).withColumns(
            {
                "expected": expected,
                "factor": divide_or_zero(observed.over(hospital_window), expected),
            }
        )
    return counts_df.groupBy("hospital").agg(
        F.sum(total).alias("total"),
        observed.alias("off_indication"),
        F.max("expected").alias("expected"),
        F.max("factor").alias("factor"),
    )


def age_bands(
    findings: DataFrame, band_hours: Sequence[int] = AGE_BAND_HOURS
) -> DataFrame:
    """Bucket findings by lab evidence age at issue time, with ``band_hours`` as upper bounds."""
    age = col("age_seconds")
    band = when(col("no_evidence"), "no_evidence")
    band = band.when(age.isNull(), "undated").when(age < 0, "after_issue")
    for upper_bound in sorted(band_hours):
        band = band.when(age <= upper_bound * SECONDS_PER_HOUR, f"to_{upper_bound}h")
    total_records = F.sum("records").over(Window.partitionBy(*HOSPITAL_CLASS_KEYS))
    return (
        findings.groupBy(*HOSPITAL_CLASS_KEYS, band.otherwise("older").alias("band"))
        .agg(count("*").alias("records"))
        .withColumn("band_share", col("records") / total_records)
    )


def lab_quantiles(findings: DataFrame) -> DataFrame:
    """Estimate lab value percentiles per hospital and class, using bounded-size sketches."""
    percentiles = (10, 50, 90)
    quantiles = percentile_approx(
        "lab_value", [p / 100 for p in percentiles], _RANK_ACCURACY
    )
    return (
        findings.groupBy(*HOSPITAL_CLASS_KEYS)
        .agg(
            count("lab_value").alias("readings"),
            *(
                quantiles[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ),
        )
        .filter(col("readings") > 0)
    )
