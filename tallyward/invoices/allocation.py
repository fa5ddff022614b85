"""Allocate each session's bundle revenue to its component lines.

A bundle is sold at one price while its components are listed at their own prices. Scaling the
components by the session's *ratio* (bundle total / component total) attributes the bundle revenue
to the categories of the goods actually bought. Input lines must come from ``prepare_lines``.

A shared walk-in account heavily skews session sizes, so line-level session windows are avoided.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    desc,
    format_string,
    greatest,
    lit,
    pmod,
    raise_error,
    try_divide,
    when,
)

from tallyward.functions.numbers import AMOUNT_TYPE, safe_divide, sum_if_any, total
from tallyward.invoices.lines import SESSION_KEY, session_no
from tallyward.operators.joins import join_group_aggregates
from tallyward.operators.ordering import number_rows

UNBUNDLED_COLUMNS = [
    "line_id",
    *SESSION_KEY,
    "session_no",
    "payment_tag",
    "is_bundle",
    "revenue",
]
# The prepared-line columns that :func:`unbundle` reads.
UNBUNDLING_INPUT_COLUMNS = [
    *(name for name in UNBUNDLED_COLUMNS if name != "session_no"),
    "is_component",
    "amount",
]


def session_totals() -> list[Column]:
    """Return the ``bundle_total`` and ``component_total`` aggregates, null if no line matches."""
    amount = col("amount")
    return [
        sum_if_any(amount, col("is_bundle")).alias("bundle_total"),
        sum_if_any(amount, col("is_component")).alias("component_total"),
    ]


def session_ratio() -> Column:
    """Return the ratio of :func:`session_totals`; null if either is null or the divisor is 0."""
    return safe_divide(col("bundle_total"), col("component_total"))


def allocate_bundle_revenue(component_amount: Column, bundle_ratio: Column) -> Column:
    """Return the bundle revenue allocated to ``component_amount``, or 0 if the ratio is null.

    The result is cast back to decimal so that sums do not depend on row order.
    """
    return coalesce(
        (component_amount.cast("double") * bundle_ratio).cast(AMOUNT_TYPE), lit(0)
    )


def compute_session_ratios(lines: DataFrame) -> DataFrame:
    """Compute line counts, totals and the ratio for each session with a bundle or component."""
    return (
        lines.filter(col("is_bundle") | col("is_component"))
        .groupBy(*SESSION_KEY)
        .agg(
            count_if("is_bundle").alias("bundle_lines"),
            count_if("is_component").alias("component_lines"),
            *session_totals(),
        )
        .select(
            *SESSION_KEY,
            "bundle_lines",
            "component_lines",
            col("bundle_total").cast("double").alias("bundle_revenue"),
            col("component_total").cast("double").alias("component_revenue"),
            session_ratio().alias("ratio"),
        )
    )


def find_ambiguous_session_numbers(lines: DataFrame) -> DataFrame:
    """Find session numbers that collide, such as ``1`` + ``23`` and ``12`` + ``3``.

    Allocation keeps these sessions separate, but a report grouped by the number would merge them.
    """
    return (
        lines.groupBy(*SESSION_KEY)
        .agg(count("*").alias("lines"), F.sum("amount").alias("amount"))
        .groupBy(session_no().alias("session_no"))
        .agg(
            count("*").alias("sessions"),
            F.sum("lines").alias("lines"),
            total("amount").alias("revenue"),
        )
        .filter(col("sessions") > 1)
    )


def unbundle(lines: DataFrame, sessions_with: Column | None = None) -> DataFrame:
    """Return each line with its session's ``ratio`` and its ``allocated_revenue``.

    Allocated revenue is revenue times ratio for components and the original revenue otherwise.
    ``sessions_with`` limits the result to sessions in which at least one line meets that condition.
    """
    projected = lines.select(*UNBUNDLING_INPUT_COLUMNS).drop("amount")
    filter_aggs = (
        [] if sessions_with is None else [bool_or(sessions_with).alias("is_wanted")]
    )
    sessions = (
        lines.groupBy(*SESSION_KEY)
        .agg(count("*").alias("session_lines"), *session_totals(), *filter_aggs)
        .withColumn("ratio", session_ratio())
        .drop("bundle_total", "component_total")
    )
    revenue = col("revenue")
    allocated = when(col("is_component"), revenue * col("ratio")).otherwise(revenue)
    with_ratio = join_group_aggregates(
        projected, sessions, SESSION_KEY, size="session_lines", spread_by=["line_id"]
    )
    filtered = (
        with_ratio.filter("is_wanted") if filter_aggs else with_ratio
    ).withColumn("session_no", session_no())
    return filtered.select(
        *UNBUNDLED_COLUMNS, "ratio", allocated.alias("allocated_revenue")
    )


def allocate_cells(
    lines: DataFrame, dimensions: Sequence[str | Column], *measures: Column
) -> DataFrame:
    """Allocate revenue on pre-aggregated cells, avoiding a join of the ratio to every line.

    A *cell* groups a session's lines by ``dimensions`` and the flags ``is_bundle``,
    ``is_component`` and ``is_billable``. The ratio is constant within a cell, so it is applied to
    the sum. Each cell has ``lines``, the booked ``amount``, ``ratio``, ``allocated`` (never null)
    and any additional ``measures``. Use low-cardinality ``dimensions`` such as store or month, so
    that even a large session has few cells.
    """
    session_window = Window.partitionBy(*SESSION_KEY)
    amount = col("amount")
    bundle_ratio = safe_divide(
        sum_if_any(amount, col("is_bundle")).over(session_window),
        sum_if_any(amount, col("is_component")).over(session_window),
    )
    allocated = when(col("is_component"), allocate_bundle_revenue(amount, col("ratio")))
    return (
        lines.groupBy(
            *SESSION_KEY, "is_bundle", "is_component", "is_billable", *dimensions
        )
        .agg(count("*").alias("lines"), F.sum(amount).alias("amount"), *measures)
        .withColumn("ratio", bundle_ratio)
        .withColumn("allocated", coalesce(allocated, amount, lit(0)))
    )


def allocate_billable_cells(
    lines: DataFrame, dimensions: Sequence[str | Column], *measures: Column
) -> DataFrame:
    """Return the billable cells from :func:`allocate_cells`. Ratios are based on all lines."""
    return allocate_cells(lines, dimensions, *measures).filter("is_billable")


def allocate_cents(lines: DataFrame) -> DataFrame:
    """Allocate bundle revenue in whole cents so that components sum exactly to the bundle total.

    Uses the largest remainder method: each share is rounded down and the leftover cents go to the
    largest remainders, with ties broken by lowest ``line_id``. Sessions without a ratio produce no
    rows. A result that overflows 64 bits fails the job with an error identifying the line.
    """
    cents = col("revenue_cents")
    wide_decimal = "decimal(38,0)"
    bundle_cents = col("bundle_cents")
    component_cents = col("component_cents")
    allocation_lines = lines.filter(col("is_bundle") | col("is_component")).fillna(
        {"revenue_cents": 0}
    )
    totals = allocation_lines.groupBy(*SESSION_KEY).agg(
        count_if("is_component").alias("parts"),
        sum_if_any(cents, col("is_bundle")).alias("bundle_cents"),
        sum_if_any(cents, col("is_component")).alias("component_cents"),
    )
    component_lines = allocation_lines.filter("is_component").select(
        "line_id", *SESSION_KEY, cents
    )
    # Each share is ``numerator / divisor``. The numerator carries the sign so the divisor is positive.
    numerator = (
        when(component_cents < 0, -bundle_cents)
        .otherwise(bundle_cents)
        .cast(wide_decimal)
        * cents
    )
    divisor = F.abs(component_cents)
    remainder = pmod(numerator, divisor)
    share = try_divide(bundle_cents.cast("double") * cents, component_cents)
    fits_bigint = (
        greatest(
            *(
                F.abs(column.cast("double"))
                for column in (cents, share, component_cents)
            )
        )
        < 9e18
    )
    error_message = format_string(
        "the cents of invoice line %s exceed 64 bits", "line_id"
    )

    def cast_to_bigint_or_raise(value: Column) -> Column:
        return when(fits_bigint, value.cast("bigint")).otherwise(
            raise_error(error_message)
        )

    shares = (
        join_group_aggregates(
            component_lines, totals, SESSION_KEY, size="parts", spread_by=["line_id"]
        )
        .filter(bundle_cents.isNotNull() & (component_cents != 0))
        .select(
            "line_id",
            *SESSION_KEY,
            cast_to_bigint_or_raise(cents).alias("revenue_cents"),
            bundle_cents,
            cast_to_bigint_or_raise(
                call_function("div", numerator - remainder, divisor)
            ).alias("whole"),
            cast_to_bigint_or_raise(remainder).alias("lost"),
        )
    )
    ranked = number_rows(shares, [*SESSION_KEY, desc("lost"), "line_id"], "place")
    leftover_cents = F.max(bundle_cents) - F.sum(col("whole").cast(wide_decimal))
    rank_cutoffs = ranked.groupBy(*SESSION_KEY).agg(
        count("*").alias("parts"),
        (F.min("place") + leftover_cents).alias("first_unserved"),
    )
    extra_cent = (col("place") < col("first_unserved")).cast("int")
    return join_group_aggregates(
        ranked, rank_cutoffs, SESSION_KEY, size="parts", spread_by=["line_id"]
    ).select(
        *component_lines.columns, (col("whole") + extra_cent).alias("allocated_cents")
    )
