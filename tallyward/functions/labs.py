"""Parse lab results from free text such as ``14.06.2021 18:45 HGB = 7.4, PLT = 124``.

Matching is deliberately literal so that audits stay comparable across years: a result is the lab
name, exactly `` = `` and a number with ``.`` as its decimal separator. As a consequence,
``HGB = 10,5`` parses as 10, and ``SGPT = 40`` matches as a value for PT.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    call_function,
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
)

# Patterns for the name/value separator, the numeric value and timestamp-like text.
# A timestamp match can only start at the first of consecutive digits, keeping the search linear.
SEPARATOR = " = "
VALUE_PATTERN = r"\d++(?:\.\d++)?+"
TIMESTAMP_PATTERN = r"\d(?<!\d\d)\d*+\.\d++\.\d++ \d++:\d++"


def build_value_pattern(lab_name: str | Column) -> Column:
    """Build a regex that captures a lab result's value. ``lab_name`` may vary by row."""
    suffix = f"{SEPARATOR}({VALUE_PATTERN})"
    if isinstance(lab_name, str):
        return lit(re.escape(lab_name) + suffix)
    return concat(regexp_replace(lab_name, r"\p{Punct}", r"\\$0"), lit(suffix))


def extract_first_value(history: Column, pattern: Column) -> Column:
    """Extract the first value matched by a :func:`build_value_pattern` regex, or null if none."""
    value_text = call_function("regexp_extract", history, pattern, lit(1))
    return nullif(value_text, lit("")).cast("double")


def lab_value(history: Column, lab_name: str | Column) -> Column:
    """Extract the first value for ``lab_name`` from the text, or null if there is none."""
    return extract_first_value(history, build_value_pattern(lab_name))


def first_time_stamp(history: Column) -> Column:
    """Extract the first timestamp-like substring, valid or not, or an empty string if none."""
    return regexp_extract(history, TIMESTAMP_PATTERN, 0)


def split_by_timestamp(history: Column) -> Column:
    """Split the text after each timestamp into an array of ``(text, closing_stamp, stamp)``.

    ``stamp`` is the timestamp that precedes and dates the segment. ``closing_stamp`` still counts
    as segment text, because its leading digits can be the value of a lab named just before it.
    """
    timestamps = regexp_extract_all(history, lit(TIMESTAMP_PATTERN), 0)
    return arrays_zip(
        split(history, TIMESTAMP_PATTERN).alias("text"),
        timestamps.alias("closing_stamp"),
        array_prepend(timestamps, "").alias("stamp"),
    )


def extract_lab_results(text: Column, lab_names: Sequence[str]) -> Column:
    """Extract all results for the given labs as an array of ``name = value`` strings."""
    name_pattern = "|".join(re.escape(lab_name) for lab_name in lab_names)
    return regexp_extract_all(
        text, lit(f"(?:{name_pattern}){SEPARATOR}{VALUE_PATTERN}"), 0
    )
