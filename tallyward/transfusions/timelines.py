"""Per-patient time series analysis.

A hospital's placeholder ID for unidentified patients can be a heavily skewed key. Each job
therefore pre-aggregates a patient's rows by time, and no window runs over the raw records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    inline,
    isnotnull,
    lag,
    min_by,
    struct,
    substring_index,
    when,
)

from tallyward.functions.labs import SEPARATOR, extract_lab_results, split_by_timestamp
from tallyward.functions.text import any_of
from tallyward.functions.times import (
    SECONDS_PER_HOUR,
    epoch_seconds,
    parse_day_first_timestamp,
    seconds_between,
)
from tallyward.operators.sequences import (
    join_asof_backward,
    join_asof_bidirectional,
    with_rolling_sum,
)
from tallyward.transfusions.findings import (
    PATIENT_KEYS,
    select_by_class,
    class_flags,
    build_findings,
    is_off_indication,
    with_evidence_age,
    with_issue_time,
)
from tallyward.transfusions.rules import (
    DEFAULT_RULES,
    RED_CELLS,
    AuditRules,
    ProductClass,
)

_PATIENT_CLASS_KEYS = [*PATIENT_KEYS, "product_class"]
_TIME_COLUMNS = {"event_time": "issued_at", "reading_time": "measured_at"}


def _extract_lab_results(records: DataFrame, labs: Sequence[str]) -> DataFrame:
    """Return one row per result for ``labs`` in the history text, skipping null patient IDs."""
    segment = concat_ws("", "text", "closing_stamp")
    result = col("result")
    return (
        records.filter(isnotnull("patient_id"))
        .select(*PATIENT_KEYS, inline(split_by_timestamp(col("history"))))
        .withColumn("measured_at", parse_day_first_timestamp(col("stamp")))
        .withColumn("result", explode(extract_lab_results(segment, labs)))
        .select(
            *PATIENT_KEYS,
            substring_index(result, SEPARATOR, 1).alias("lab"),
            "measured_at",
            substring_index(result, SEPARATOR, -1).cast("double").alias("lab_value"),
        )
    )


def extract_lab_readings(
    records: DataFrame, rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """Extract each patient's distinct lab readings, dated by the preceding history timestamp."""
    results = _extract_lab_results(records, rules.labs)
    return results.groupBy(*results.columns).agg(count("*").alias("mentions"))


def _get_readings_by_class(records: DataFrame, rules: AuditRules) -> DataFrame:
    """Return timestamped results for each class's lab, keeping the minimum per patient and time."""
    lab_classes = [
        when(col("lab") == product_class.lab, product_class.name)
        for product_class in rules.classes
    ]
    return (
        _extract_lab_results(
            records, sorted({product_class.lab for product_class in rules.classes})
        )
        .withColumn("product_class", explode(array(*lab_classes)))
        .dropna(subset=["product_class", "measured_at"])
        .groupBy(*_PATIENT_CLASS_KEYS, "measured_at")
        .agg(F.min("lab_value").alias("lab_value"))
    )


def _count_issued_units_by_class(records: DataFrame, rules: AuditRules) -> DataFrame:
    """Count ``units`` per patient, class and issue time, skipping null patient IDs and times."""
    return (
        build_findings(records, rules)
        .dropna(subset=["patient_id", "issued_at"])
        .groupBy(*_PATIENT_CLASS_KEYS, "issued_at")
        .agg(count("*").alias("units"))
    )


def assess_by_latest_lab(
    records: DataFrame, rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """Assess each issue against the latest prior lab result in any of the patient's records."""
    issues = _count_issued_units_by_class(records, rules)
    readings = _get_readings_by_class(records, rules)
    lab_value = col("lab_value")
    age_seconds = seconds_between(col("measured_at"), col("issued_at"))
    off_indication = {
        pc: is_off_indication(lab_value, pc.off_below, pc.off_above)
        for pc in rules.classes
    }
    verdict = (
        when(age_seconds.isNull(), "no_evidence")
        .when(age_seconds > rules.max_age_hours * SECONDS_PER_HOUR, "stale")
        .when(select_by_class(off_indication), "off_indication")
        .otherwise("indicated")
    )
    joined = join_asof_backward(issues, readings, _PATIENT_CLASS_KEYS, **_TIME_COLUMNS)
    return joined.withColumn("verdict", verdict)


def summarize_follow_up(
    records: DataFrame, rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """Count ``issues`` with a lab result shortly before and after them, per hospital and class.

    The audit only requires evidence before an issue; a later result shows its effect. Both must
    fall within the audit's age limit. ``mean_change`` is averaged over the issues that have both.
    """
    issues = _count_issued_units_by_class(records, rules)
    readings = _get_readings_by_class(records, rules)
    issued_at = col("issued_at")
    max_age_seconds = rules.max_age_hours * SECONDS_PER_HOUR
    tested_before = (
        seconds_between(col("before.measured_at"), issued_at) <= max_age_seconds
    )
    tested_after = (
        seconds_between(issued_at, col("after.measured_at")) <= max_age_seconds
    )
    tested_twice = tested_before & tested_after
    lab_change = when(tested_twice, col("after.lab_value") - col("before.lab_value"))
    return (
        join_asof_bidirectional(issues, readings, _PATIENT_CLASS_KEYS, **_TIME_COLUMNS)
        .groupBy("hospital", "product_class")
        .agg(
            count("*").alias("issues"),
            count_if(tested_before).alias("tested_before"),
            count_if(tested_after).alias("tested_after"),
            count_if(tested_twice).alias("tested_twice"),
            avg(lab_change).alias("mean_change"),
        )
    )


def group_into_episodes(
    records: DataFrame, rules: AuditRules = DEFAULT_RULES, gap_hours: int = 24
) -> DataFrame:
    """Sessionize each patient's units into episodes, split at gaps longer than ``gap_hours``.

    Units in the same time bucket of that length always share an episode. They are pre-aggregated,
    so the per-patient window processes one row per bucket regardless of the number of units.
    """
    gap_seconds = gap_hours * SECONDS_PER_HOUR
    is_flagged = any_of(
        product_class.covers(col("product"))
        & any_of(class_flags(product_class, rules).values())
        for product_class in rules.classes
    )
    time_buckets = (
        with_evidence_age(records)
        .dropna(subset=["patient_id", "issued_at"])
        .groupBy(
            *PATIENT_KEYS,
            floor(epoch_seconds(col("issued_at")) / gap_seconds).alias("slot"),
        )
        .agg(
            F.min("issued_at").alias("first_issue"),
            F.max("issued_at").alias("last_issue"),
            count("*").alias("units"),
            count_if(is_flagged).alias("flagged_units"),
        )
    )
    patient_window = Window.partitionBy(*PATIENT_KEYS).orderBy("slot")
    seconds_since_previous = seconds_between(
        lag("last_issue").over(patient_window), col("first_issue")
    )
    return (
        time_buckets.withColumn("after_rest", seconds_since_previous > gap_seconds)
        .withColumn("episode_no", count_if("after_rest").over(patient_window) + 1)
        .groupBy(*PATIENT_KEYS, "episode_no")
        .agg(
            F.min("first_issue").alias("started_at"),
            F.max("last_issue").alias("ended_at"),
            F.sum("units").alias("units"),
            F.sum("flagged_units").alias("flagged_units"),
        )
    )


def compute_peak_usage(
    records: DataFrame,
    product_class: ProductClass = RED_CELLS,
    window_hours: int = 24,
    massive_threshold: int = 10,
) -> DataFrame:
    """Return each patient's peak rolling usage, when it first occurred, and a ``massive`` flag."""
    issues = (
        with_issue_time(records.filter(product_class.covers(col("product"))))
        .dropna(subset=["patient_id", "issued_at"])
        .groupBy(*PATIENT_KEYS, "issued_at")
        .agg(count("*").alias("units"))
    )
    rolling_usage = with_rolling_sum(
        issues,
        PATIENT_KEYS,
        time="issued_at",
        value="units",
        seconds=window_hours * SECONDS_PER_HOUR,
        name="recent",
    )
    return rolling_usage.groupBy(*PATIENT_KEYS).agg(
        F.sum("units").alias("units"),
        F.max("recent").alias("peak_units"),
        min_by("issued_at", struct(-col("recent"), "issued_at")).alias("peak_at"),
        (F.max("recent") >= massive_threshold).alias("massive"),
    )
