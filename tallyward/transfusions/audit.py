"""Hospital audit metrics: flagged transfusions per product class and transfusions per patient."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from tallyward.functions.numbers import divide_or_zero
from tallyward.operators.joins import join_lookup, full_outer_join_all
from tallyward.transfusions.findings import (
    FLAGS,
    PATIENT_KEYS,
    class_flags,
    with_evidence_age,
)
from tallyward.transfusions.rules import DEFAULT_RULES, AuditRules
from tallyward.workspace import materialize

MEASURES = [*FLAGS, "total"]


def class_counts(rules: AuditRules = DEFAULT_RULES) -> list[Column]:
    """Build the ``<class>_<measure>`` count expressions for the output of ``with_evidence_age``."""
    count_exprs = []
    for product_class in rules.classes:
        in_class = product_class.covers(col("product"))
        for measure, condition in {
            **class_flags(product_class, rules),
            "total": lit(True),
        }.items():
            count_exprs.append(
                count(when(in_class & condition, 1)).alias(
                    f"{product_class.name}_{measure}"
                )
            )
    return count_exprs


def class_count_names(rules: AuditRules = DEFAULT_RULES) -> list[str]:
    """Return the column names produced by :func:`class_counts`."""
    return [
        f"{product_class.name}_{measure}"
        for product_class in rules.classes
        for measure in MEASURES
    ]


def summary_columns(rules: AuditRules = DEFAULT_RULES) -> list[Column | str]:
    """Return the summary columns: class counts, their ``all_<measure>`` totals and ``patients``."""

    def sum_across_classes(measure: str) -> Column:
        count_columns = (
            col(f"{product_class.name}_{measure}") for product_class in rules.classes
        )
        return reduce(operator.add, count_columns).alias(f"all_{measure}")

    return [*class_count_names(rules), *map(sum_across_classes, MEASURES), "patients"]


def audit_by_keys(
    records: DataFrame, keys: Sequence[str], rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """Compute audit counts grouped by ``keys`` in a single pass over the records.

    The exact distinct count makes Spark aggregate by patient first, which distributes a large
    hospital's rows across all tasks and avoids skew.
    """
    return (
        with_evidence_age(records)
        .groupBy(*keys)
        .agg(*class_counts(rules), count_distinct("patient_id").alias("patients"))
        .select(*keys, *summary_columns(rules))
    )


def fill_missing_hospitals(counts_df: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Add a row of zeros for each of the expected ``hospitals`` missing from ``counts_df``."""
    return full_outer_join_all(
        [hospitals.select("hospital"), counts_df], ["hospital"]
    ).fillna(0)


def hospital_audit(
    records: DataFrame, hospitals: DataFrame, rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """Compute audit counts for every hospital that is expected or has records."""
    return fill_missing_hospitals(
        audit_by_keys(records, ["hospital"], rules), hospitals
    )


def class_rates(
    records: DataFrame, hospitals: DataFrame, rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the off-indication rate per hospital and class, or 0 if there are no transfusions."""
    counts_df = with_evidence_age(records).groupBy("hospital").agg(*class_counts(rules))
    class_structs = [
        struct(
            lit(product_class.name).alias("product_class"),
            col(f"{product_class.name}_off_indication").alias("off_indication"),
            col(f"{product_class.name}_total").alias("total"),
        )
        for product_class in rules.classes
    ]
    return (
        fill_missing_hospitals(counts_df, hospitals)
        .select("hospital", inline(array(*class_structs)))
        .withColumn("rate", divide_or_zero(col("off_indication"), col("total")))
    )


def record_counts(records: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Summarize each hospital's submissions.

    Reports total rows, rows with a patient ID, distinct patients and the latest ``received_at``.
    """
    received_df = records.groupBy("hospital").agg(
        count("*").alias("all_rows"),
        count("patient_id").alias("records"),
        count_distinct("patient_id").alias("patients"),
        F.max("received_at").alias("last_received_at"),
    )
    expected_df = hospitals.select("hospital", lit(True).alias("listed"))
    return (
        full_outer_join_all([expected_df, received_df], ["hospital"])
        .fillna(0)
        .fillna(False)
    )


def patient_counts(records: DataFrame) -> DataFrame:
    """Count records with a non-null product per patient, excluding null patient IDs."""
    identified_df = records.filter(isnotnull("patient_id"))
    return identified_df.groupBy(*PATIENT_KEYS).agg(
        count("product").alias("transfusions")
    )


def rank_patients(counts_df: DataFrame) -> DataFrame:
    """Add ``count_rank`` to the output of :func:`patient_counts`.

    The rank is 1 plus the number of patients in the same hospital with more transfusions. It is
    computed from a histogram of the counts to avoid sorting a hospital's patients in one partition.
    """
    join_keys = ["hospital", "transfusions"]
    counts_df = materialize(counts_df)
    rank_window = Window.partitionBy("hospital").orderBy(desc("transfusions"))
    rank_lookup_df = (
        counts_df.groupBy(*join_keys)
        .agg(count("*").alias("patients"))
        .withColumn(
            "count_rank", F.sum("patients").over(rank_window) - col("patients") + 1
        )
    )
    ranked_df = join_lookup(
        counts_df, rank_lookup_df, join_keys, "inner", spread_by=["patient_id"]
    )
    return ranked_df.select(*counts_df.columns, "count_rank")
