"""Assessing single transfusions. Everything here works row by row, on tables and streams alike."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, isnotnull, lit, when
from pyspark.sql.types import StringType

from tallyward.functions.labs import first_time_stamp, lab_value
from tallyward.functions.text import any_of, contains_any
from tallyward.functions.times import (
    SECONDS_PER_HOUR,
    parse_day_first_timestamp,
    read_time,
    seconds_between,
)
from tallyward.operators.columns import require_columns
from tallyward.transfusions.rules import DEFAULT_RULES, AuditRules, ProductClass

RECORD_SCHEMA = (
    "hospital string, patient_id string, product string, issued_at string, history string, "
    "ward string, unit_no string, received_at timestamp_ntz"
)
# A file number means something only within its hospital.
PATIENT_KEYS = ["hospital", "patient_id"]
FLAGS = ["off_indication", "no_evidence", "stale"]

Limit = Column | float | None


def with_issue_time(records: DataFrame) -> DataFrame:
    """The records with ``issued_at`` as a time, null where its text is unreadable."""
    require_columns(
        records,
        [*PATIENT_KEYS, "product", "issued_at", "history"],
        "transfusion records",
    )
    if isinstance(records.schema["issued_at"].dataType, StringType):
        return records.withColumn("issued_at", read_time(col("issued_at")))
    return records


def with_evidence_age(records: DataFrame) -> DataFrame:
    """Add ``evidence_at``, the history's first time whichever lab it dates, and ``age_seconds``."""
    return (
        with_issue_time(records)
        .withColumn("evidence_at", first_time_stamp(col("history")))
        .withColumn("evidence_at", parse_day_first_timestamp(col("evidence_at")))
        .withColumn(
            "age_seconds", seconds_between(col("evidence_at"), col("issued_at"))
        )
    )


def lab_detail(records: DataFrame, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Every record with the first value of each lab in its history."""
    values = {lab.lower(): lab_value(col("history"), lab) for lab in rules.labs}
    return with_issue_time(records).withColumns(values)


def is_off_indication(value: Column, below: Limit, above: Limit) -> Column:
    """Whether a value is strictly beyond a limit. A missing value or limit decides nothing."""
    return any_of([value < lit(below), value > lit(above)])


def build_audit_flags(
    lab: str | Column, value: Column, below: Limit, above: Limit, max_age_hours: Limit
) -> dict[str, Column]:
    """The three flags of a record from :func:`with_evidence_age`, given the ``value`` of ``lab``.

    Any mention of the lab is evidence, even without a value. Evidence of unknown age is not stale.
    """
    mentioned = contains_any(col("history"), [lab])
    too_old = any_of(
        [col("age_seconds") > lit(max_age_hours).cast("double") * SECONDS_PER_HOUR]
    )
    return {
        "off_indication": is_off_indication(value, below, above),
        "no_evidence": ~mentioned,
        "stale": mentioned & too_old,
    }


def class_flags(
    product_class: ProductClass, rules: AuditRules, value: Column | None = None
) -> dict[str, Column]:
    """The flags of :func:`assess` for a record of this class; pass ``value`` if already read."""
    if value is None:
        value = lab_value(col("history"), product_class.lab)
    limits = product_class.off_below, product_class.off_above
    return build_audit_flags(product_class.lab, value, *limits, rules.max_age_hours)


def select_by_class(values: Mapping[ProductClass, Column | str]) -> Column:
    """The value of the class that the row's ``product_class`` names."""
    name = col("product_class")
    return coalesce(*(when(name == each.name, value) for each, value in values.items()))


def build_findings(records: DataFrame, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """One row per record and ``product_class`` that covers it, with ``lab_value`` and the flags.

    A record of no class gives no row, and one of several classes gives several.
    """
    names = [when(each.covers(col("product")), each.name) for each in rules.classes]
    values = {each: lab_value(col("history"), each.lab) for each in rules.classes}
    assessed = {
        each: class_flags(each, rules, col("lab_value")) for each in rules.classes
    }
    flags = {
        flag: select_by_class({each: own[flag] for each, own in assessed.items()})
        for flag in FLAGS
    }
    return (
        with_evidence_age(records)
        .withColumn("product_class", explode(array(*names)))
        .filter(isnotnull("product_class"))
        .withColumns({"lab_value": select_by_class(values), **flags})
    )


def is_flagged() -> Column:
    """Whether a row of :func:`findings` has any flag."""
    return any_of(col(flag) for flag in FLAGS)
