"""Numeric parsing and exact monetary aggregation that does not depend on row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, try_divide, when

# Monetary amounts are summed as decimals with 24 integer digits and 12 fractional digits.
AMOUNT_TYPE = "decimal(36,12)"
CENTS_TYPE = "decimal(26,0)"

_NUMBER_PATTERN = r"\A *+[+-]?+\d++(?:\.\d++)?+ *+\z"
_INTEGER_PATTERN = r"\A *+[+-]?+\d++ *+\z"


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return when(text.rlike(pattern), text.try_cast(data_type))


def read_number(text: Column) -> Column:
    """Parse digits with an optional sign and fractional part as a double; null if invalid."""
    return _cast_if_matches(text, _NUMBER_PATTERN, "double")


def read_amount(text: Column) -> Column:
    """Parse the same format as :func:`read_number` into an exact decimal."""
    return _cast_if_matches(text, _NUMBER_PATTERN, AMOUNT_TYPE)


def read_cents(text: Column) -> Column:
    """Parse the :func:`read_number` format into whole cents, rounding half away from zero."""
    return (_cast_if_matches(text, _NUMBER_PATTERN, "decimal(26,2)") * 100).cast(
        CENTS_TYPE
    )


def is_too_large(text: Column) -> Column:
    """Check whether a well-formed number has more integer digits than an amount can hold."""
    return (
        (octet_length(text) > 24)
        & text.rlike(_NUMBER_PATTERN)
        & read_cents(text).isNull()
    )


def is_beyond_amounts(text: Column) -> Column:
    """Check whether a well-formed, non-zero number overflows ``AMOUNT_TYPE`` or underflows to 0."""
    is_null_or_zero = coalesce(read_amount(text), lit(0)) == 0
    return (
        (octet_length(text) > 14)
        & text.rlike(_NUMBER_PATTERN)
        & text.rlike("[1-9]")
        & is_null_or_zero
    )


def parse_digits(text: Column) -> Column:
    """Parse a string consisting only of 1 to 19 ASCII digits as a bigint; null if invalid."""
    return _cast_if_matches(text, r"\A[0-9]{1,19}\z", "bigint")


def read_whole_number(text: Column) -> Column:
    """Parse digits with an optional sign as a bigint; null if invalid."""
    return _cast_if_matches(text, _INTEGER_PATTERN, "bigint")


def sum_if_any(amount: Column, condition: Column) -> Column:
    """Sum ``amount`` over rows matching ``condition``, treating nulls as 0; null if none match."""
    return F.sum(when(condition, coalesce(amount, lit(0))))


def total(amount: Column | str) -> Column:
    """Sum ``amount`` exactly, then cast to double for reporting; 0 if there are no values."""
    return coalesce(F.sum(amount).cast("double"), lit(0.0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if either operand is null or ``denominator`` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide like :func:`safe_divide`, but return 0 instead of null."""
    return coalesce(safe_divide(numerator, denominator), lit(0.0))
