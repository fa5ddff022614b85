"""Parse raw invoice lines, which are mostly strings, into typed lines with derived columns."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    format_string,
    isnotnull,
    lit,
    raise_error,
    when,
)

from tallyward.functions.numbers import (
    is_beyond_amounts,
    is_too_large,
    read_amount,
    read_cents,
    read_number,
    read_whole_number,
)
from tallyward.functions.text import any_of, empty_to_null
from tallyward.functions.times import age_in_years, read_time
from tallyward.invoices.rules import DEFAULT_RULES, InvoiceRules
from tallyward.operators.columns import lowercase_column_names, require_columns

LINE_TYPES = {
    "line_id": "bigint",
    "invoiceno": "string",
    "booked_at": "timestamp_ntz",
    "customerno": "string",
    "date_tag": "string",
    "main_category_code": "string",
    "price_tag": "string",
    "payment_tag": "string",
    "revenue": "string",
    "price_no_discount": "string",
    "enter_date": "string",
    "leave_date": "string",
    "birth_date": "string",
    "state": "string",
    "gender": "string",
    "store_code": "string",
    "store_name": "string",
    "name_surname": "string",
    "seller_name": "string",
}
LINE_COLUMNS = list(LINE_TYPES)
LINE_SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in LINE_TYPES.items())
TEXT_COLUMNS = [name for name, data_type in LINE_TYPES.items() if data_type == "string"]
TYPED_COLUMNS = [*LINE_COLUMNS, "operation", "session_no", "age", "is_bundle"]
INVOICE_NUMBER_WIDTH = 20

# A session is one customer's purchases on one business day. Null is a valid key value.
SESSION_KEY = ["customerno", "date_tag"]

# Parsers for the string columns that hold numbers, dates and timestamps.
COLUMN_PARSERS = {
    "price_tag": read_whole_number,
    "revenue": read_number,
    "price_no_discount": read_number,
    "enter_date": lambda text: read_time(text).cast("date"),
    "leave_date": lambda text: read_time(text).cast("date"),
    "birth_date": read_time,
}


def booking_order() -> list[Column]:
    """Return the sort keys for lines: booking time (nulls last), then posting order."""
    return [asc_nulls_last("booked_at"), asc("line_id")]


def session_no() -> Column:
    """Return the session number shown in reports. It is not unique, so never group by it."""
    return concat(*(coalesce(key, lit("nan")) for key in SESSION_KEY))


def prepare_lines(
    raw_lines: DataFrame, rules: InvoiceRules = DEFAULT_RULES, *, strict: bool = False
) -> DataFrame:
    """Parse raw lines and add derived columns. The result is the input to all invoice reports.

    Empty strings become null. Unparseable numbers and timestamps also become null, or fail the job
    if ``strict`` is set. The added columns are:

    * ``operation``, ``session_no``, ``age`` and ``category``;
    * the flags ``is_bundle``, ``is_component``, ``is_billable``, ``is_seller_fee`` and
      ``is_depot_fee``, which are never null;
    * ``amount``, ``list_amount`` and ``revenue_cents``: the prices as exact numerics for summing.
      A price that overflows (25 integer digits) or underflows (first non-zero digit after the
      twelfth decimal place) is never treated as 0: any report that needs it fails with an error
      identifying the line.

    This is a projection, so Spark prunes the columns that a report does not use.
    """
    require_columns(raw_lines, LINE_COLUMNS, "invoice lines")
    cleaned_columns, typed_columns, derived_columns = _projections(rules)
    lines = lowercase_column_names(raw_lines).withColumns(cleaned_columns)
    if strict:
        lines = lines.filter(_assert_parseable())
    normalised = lines.replace(dict(rules.store_names), subset="store_name")
    return normalised.withColumns(typed_columns).withColumns(derived_columns)


@lru_cache(maxsize=8)
def _projections(rules: InvoiceRules) -> tuple[dict[str, Column], ...]:
    """Build the column expressions, cached because this takes longer than running a small batch."""
    payment_tag = col("payment_tag")
    text_columns = {
        name: empty_to_null(col(name).cast("string")) for name in TEXT_COLUMNS
    }
    key_columns = {
        name: col(name).cast(LINE_TYPES[name]) for name in ("line_id", "booked_at")
    }
    typed_columns = {name: parser(col(name)) for name, parser in COLUMN_PARSERS.items()}
    amount_columns = {
        "amount": _parse_strict("revenue", read_amount, is_beyond_amounts),
        "list_amount": _parse_strict(
            "price_no_discount", read_amount, is_beyond_amounts
        ),
        "revenue_cents": _parse_strict("revenue", read_cents, is_too_large),
    }
    is_bundle = any_of(rule.matches() for rule in rules.bundles)
    derived_columns = {
        "operation": lit(rules.operation).cast("string"),
        "session_no": session_no(),
        "age": age_in_years(col("enter_date"), col("birth_date")),
        "category": rules.category(),
        "is_bundle": is_bundle,
        "is_component": payment_tag.eqNullSafe(rules.component_tag),
        "is_billable": ~any_of([is_bundle, payment_tag.isin(*rules.unbilled_tags)]),
        "is_seller_fee": rules.seller_fee.matches(),
        "is_depot_fee": rules.depot_fee.matches(),
    }
    return text_columns | key_columns, typed_columns | amount_columns, derived_columns


def _parse_strict(
    name: str,
    parser: Callable[[Column], Column],
    is_out_of_range: Callable[[Column], Column],
) -> Column:
    message_template = (
        f"invoice line %s has a {name} of %s, which cannot be added exactly"
    )
    error = raise_error(format_string(message_template, "line_id", name))
    return when(is_out_of_range(col(name)), error).otherwise(parser(col(name)))


def _assert_parseable() -> Column:
    """Return a predicate that is true or raises on an unparseable value, even in unused columns."""

    def describe_parse_error(name: str) -> Column:
        is_unparseable = isnotnull(name) & COLUMN_PARSERS[name](col(name)).isNull()
        return when(is_unparseable, format_string(f"{name} '%s'", name))

    first_error = coalesce(*map(describe_parse_error, COLUMN_PARSERS))
    message = format_string(
        "invoice line %s has an unreadable %s", "line_id", first_error
    )
    return when(first_error.isNull(), True).otherwise(raise_error(message).isNull())
