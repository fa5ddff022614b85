"""Column expressions shared by several operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    split,
    transform,
    translate,
    xxhash64,
)

# Word separators for use in a regex character class: space, and tab through carriage return.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def temp_column_name(prefix: str) -> str:
    """Return a unique column name that will not collide with any input column."""
    return f"_{prefix}_{uuid.uuid4().hex}"


def to_valid_utf8(column: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 with U+FFFD so Python can decode it."""
    return make_valid_utf8(col(column).cast("string"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` first and exactly once per row.

    A named column does not guarantee this: Spark may inline its expression at every reference,
    even inside a function that runs for each element of an array.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace. Null text yields an empty array."""
    return array_remove(split(coalesce(text, lit("")), f"[{WHITESPACE_CHARS}]+"), "")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def uniform_draw(seed: int, *keys: Column) -> Column:
    """Hash the seed and keys to a uniform value in [0, 1), deterministic across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(2**53)
