"""Audit driven by a rule table, for comparing stricter and looser guidelines.

Each rule has ``rule_id``, ``rule_set``, ``product_terms``, ``lab`` and the limits ``off_below``,
``off_above`` and ``max_age_hours``. A null limit is not enforced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    length,
    lit,
    sequence,
    substr,
    substring,
)

from tallyward.functions.labs import extract_first_value, build_value_pattern
from tallyward.operators.joins import join_lookup
from tallyward.transfusions.findings import build_audit_flags, with_evidence_age
from tallyward.workspace import materialize

_LIMIT_COLUMNS = ["off_below", "off_above", "max_age_hours"]
# Length of the term prefix used as the join key. Candidates are then checked against the full term.
_JOIN_PREFIX_LENGTH = 4


def audit_by_rule(records: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Compute audit counts per rule and hospital. Each rule is evaluated independently."""
    product_rules_df = materialize(_match_rules_to_products(records, rules_df))
    evidence_df = with_evidence_age(records)
    joined_df = join_lookup(
        evidence_df,
        product_rules_df,
        ["product"],
        "inner",
        spread_by=["patient_id", "history"],
    )
    lab_values_df = joined_df.withColumn(
        "lab_value", extract_first_value(col("history"), col("pattern"))
    )
    flags = build_audit_flags(col("lab"), col("lab_value"), *map(col, _LIMIT_COLUMNS))
    return lab_values_df.groupBy("rule_id", "rule_set", "hospital").agg(
        *(count_if(condition).alias(flag) for flag, condition in flags.items()),
        count("*").alias("total"),
    )


def _match_rules_to_products(records: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return one row per distinct product name and matching rule.

    Substrings of each name are joined to term prefixes, which turns the search into an equi-join.
    """
    product = col("product")
    substrings_df = (
        records.select(product)
        .distinct()
        .withColumn("start", explode(sequence(lit(1), length(product) + 1)))
        .withColumn("width", explode(sequence(lit(0), lit(_JOIN_PREFIX_LENGTH))))
        .select(product, substr(product, "start", "width").alias("fragment"))
        .distinct()
    )
    terms_df = rules_df.withColumn("term", explode("product_terms")).withColumn(
        "fragment", substring("term", 1, _JOIN_PREFIX_LENGTH)
    )
    return (
        join_lookup(
            substrings_df, terms_df, ["fragment"], "inner", spread_by=["product"]
        )
        .filter(product.contains(col("term")))
        .select(product, "rule_id", "rule_set", "lab", *_LIMIT_COLUMNS)
        .distinct()
        .withColumn("pattern", build_value_pattern(col("lab")))
    )
