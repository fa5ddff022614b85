"""Data quality checks for issues in the raw transfusion records that would distort the audit."""

from __future__ import annotations

import operator
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    lit,
    regexp_count,
    regexp_extract,
    sort_array,
    struct,
    when,
)

from tallyward.functions.labs import (
    SEPARATOR,
    VALUE_PATTERN,
    first_time_stamp,
    build_value_pattern,
)
from tallyward.functions.text import any_of, fold_case, is_blank, matching_labels
from tallyward.functions.times import (
    SECONDS_PER_DAY,
    truncate_to_month,
    parse_day_first_timestamp,
    read_time,
    seconds_between,
)
from tallyward.operators.similarity import fuzzy_match_names
from tallyward.transfusions.findings import PATIENT_KEYS, with_issue_time
from tallyward.transfusions.rules import DEFAULT_RULES, AuditRules
from tallyward.workspace import materialize


def check_records(records: DataFrame) -> DataFrame:
    """Deduplicate and validate records, adding ``copies`` and ``problems`` (empty if valid)."""
    raw_timestamp = col("stamp")
    issued_at = col("issued")
    evidence_at = col("evidence")
    checks = {
        "no_patient": is_blank(col("patient_id")),
        "no_product": is_blank(col("product")),
        "bad_issue_time": issued_at.isNull(),
        "bad_evidence_time": (raw_timestamp != "") & evidence_at.isNull(),
        "evidence_after_issue": evidence_at > issued_at,
        "repeated": col("copies") > 1,
    }
    return (
        records.groupBy(*records.columns)
        .agg(count("*").alias("copies"))
        .withColumn("stamp", first_time_stamp(col("history")))
        .withColumns(
            {
                "issued": read_time(col("issued_at")),
                "evidence": parse_day_first_timestamp(raw_timestamp),
            }
        )
        .select(*records.columns, "copies", matching_labels(checks).alias("problems"))
    )


def delivery_delays(
    records: DataFrame, threshold_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Summarize issue-to-receipt latency per hospital, to show when a month can be closed.

    Records with an unparseable issue time are excluded. ``after_month_end`` counts late-arriving
    records that restate the audit of an earlier month.
    """
    issued_at = col("issued_at")
    received_at = col("received_at")
    delay = seconds_between(issued_at, received_at)
    return (
        with_issue_time(records)
        .groupBy("hospital")
        .agg(
            count(delay).alias("records"),
            count_if(delay < 0).alias("before_issue"),
            *(
                count_if(delay > days * SECONDS_PER_DAY).alias(f"over_{days}d")
                for days in threshold_days
            ),
            count_if(
                truncate_to_month(received_at) > truncate_to_month(issued_at)
            ).alias("after_month_end"),
            (F.max(delay) / SECONDS_PER_DAY).alias("longest_days"),
        )
        .filter(col("records") > 0)
    )


def find_shared_bag_numbers(records: DataFrame) -> DataFrame:
    """Return the bag numbers recorded for more than one patient.

    Such a bag was returned and reissued, or its number was mistyped. Either way the audit counts
    it more than once, and it cannot be traced to one recipient. ``hospitals`` is a sorted,
    semicolon-separated list of the hospitals that recorded it.
    """
    has_ids = ~is_blank(col("unit_no")) & isnotnull("patient_id")
    return (
        with_issue_time(records.filter(has_ids))
        .groupBy("unit_no")
        .agg(
            count("*").alias("records"),
            count_distinct(*PATIENT_KEYS).alias("patients"),
            array_join(sort_array(collect_set("hospital")), "; ").alias("hospitals"),
            F.min("issued_at").alias("first_issued_at"),
            F.max("issued_at").alias("last_issued_at"),
        )
        .filter(col("patients") > 1)
    )


def class_coverage(records: DataFrame, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Return the classes that each product name matches.

    The audit misses a product with no match and double-counts one with multiple matches.
    """
    class_matches = {
        product_class.name: product_class.covers(col("product"))
        for product_class in rules.classes
    }
    return records.groupBy("product").agg(
        *(is_match.alias(name) for name, is_match in class_matches.items()),
        reduce(
            operator.add, (is_match.cast("int") for is_match in class_matches.values())
        ).alias("classes"),
        count("*").alias("records"),
        count_distinct("hospital").alias("hospitals"),
    )


def suggest_products(
    records: DataFrame, rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """Fuzzy-match each unclassified product name to the nearest classified one within 2 edits.

    Matching is case-insensitive. Ties are broken by highest record count, then by sort order.
    """
    products = materialize(
        records.filter(isnotnull("product"))
        .groupBy("product")
        .agg(count("*").alias("records"), fold_case(col("product")).alias("name"))
    )
    is_classified = any_of(
        product_class.covers(col("product")) for product_class in rules.classes
    )
    unclassified = products.filter(~is_classified)
    classified = (
        products.filter(is_classified)
        .groupBy(col("name").alias("target"))
        .agg(
            F.min(struct((-col("records")).alias("rarity"), "product")).alias(
                "spelling"
            )
        )
    )
    best_matches = (
        fuzzy_match_names(unclassified, classified)
        .join(classified, "target")
        .groupBy("name")
        .agg(F.min(struct("distance", "spelling")).alias("best"))
    )
    return unclassified.join(best_matches, "name", "left").select(
        "product",
        "records",
        col("best.spelling.product").alias("suggested_product"),
        "best.distance",
    )


def extraction_gaps(records: DataFrame, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Count, per hospital and lab, how often free-text extraction misses or may misparse a value.

    ``comma_cut`` counts values truncated at a decimal comma, ``inside_word`` lab names matched as
    the suffix of a longer word, and ``several_values`` histories with multiple values, of which
    only the first is used.
    """
    history = col("history")
    matched_text = col("place")

    def build_match_struct(lab: str) -> Column:
        # Match the first result, including any preceding letter and trailing decimal comma.
        context_pattern = (
            f"[A-Za-z]?{re.escape(lab)}{SEPARATOR}{VALUE_PATTERN}(?:,[0-9])?"
        )
        may_have_value = history.contains(lab + SEPARATOR)
        value_count = regexp_count(history, build_value_pattern(lab))
        return struct(
            lit(lab).alias("lab"),
            history.contains(lab).alias("mentioned"),
            when(may_have_value, regexp_extract(history, context_pattern, 0)).alias(
                "place"
            ),
            when(may_have_value, value_count).alias("values"),
        )

    metric_conditions = {
        "mentioned": col("mentioned"),
        "with_value": col("values") > 0,
        "comma_cut": matched_text.rlike(f"{SEPARATOR}[0-9]+,"),
        "inside_word": ~matched_text.startswith(concat("lab", lit(SEPARATOR)))
        & (matched_text != ""),
        "several_values": col("values") > 1,
    }
    return (
        records.select("hospital", inline(array(*map(build_match_struct, rules.labs))))
        .groupBy("hospital", "lab")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in metric_conditions.items()
            )
        )
    )
