"""String column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    lit,
    lower,
    regexp_replace,
    sha2,
    substring,
    translate,
    trim,
    when,
)

# Turkish-to-ASCII transliteration table for file names.
_TURKISH_LETTERS = "çğıöşüÇĞİÖŞÜ"
_ASCII_EQUIVALENTS = "cgiosuCGIOSU"


def any_of(conditions: Iterable[Column]) -> Column:
    """Check whether any condition is true. Nulls count as false, so the result is never null."""
    return coalesce(reduce(operator.or_, conditions, lit(False)), lit(False))


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null, leaving all other values unchanged."""
    return when(text != "", text)


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return text.isNull() | (trim(text) == "")


def contains_any(text: Column, terms: Iterable[str | Column]) -> Column:
    """Check whether the text contains any of the terms, using a literal, case-sensitive match."""
    return any_of(text.contains(term) for term in terms)


def fold_case(text: Column) -> Column:
    """Lowercase the text, normalizing the dotted and dotless Turkish i to ``i``."""
    return lower(translate(text, "İIı", "iii"))


def format_yes_no(flag: Column) -> Column:
    """Format a boolean as ``YES`` or ``NO`` for reports; null becomes ``NO``."""
    return when(flag, "YES").otherwise("NO")


def matching_labels(conditions: dict[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in the order given."""
    return array_compact(
        array(*(when(condition, label) for label, condition in conditions.items()))
    )


def file_safe(name: Column) -> Column:
    """Convert any value to a readable ASCII file name that is unique to that value.

    The hash suffix avoids collisions when values differ only in case, accents or punctuation.
    """
    transliterated = translate(name, _TURKISH_LETTERS, _ASCII_EQUIVALENTS)
    slug = substring(regexp_replace(transliterated, "[^A-Za-z0-9]+", "-"), 1, 60)
    digest = substring(sha2(name, 256), 1, 16)
    return coalesce(concat(slug, lit("-"), digest), lit("unknown"))
