"""The customer dashboard: profile, fee flags and allocated revenue per category.

It is built with one scan and two aggregations: lines to sessions, then sessions to customers. Both
use partial aggregation before the shuffle, so a skewed customer or session does not become a
bottleneck.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, isnotnull, lit, struct, when

from tallyward.functions.numbers import AMOUNT_TYPE, safe_divide
from tallyward.functions.text import format_yes_no
from tallyward.invoices.allocation import session_ratio, allocate_bundle_revenue
from tallyward.invoices.lines import SESSION_KEY, session_no
from tallyward.invoices.rules import DEFAULT_RULES, InvoiceRules

PROFILE_COLUMNS = [
    "state",
    "gender",
    "age",
    "store_code",
    "store_name",
    "operation",
    "name_surname",
    "seller_name",
    "enter_date",
    "leave_date",
]
_FEE_FLAGS = {
    "has_seller_fee": "seller_fee_includes",
    "has_depot_fee": "depot_fee_includes",
}


def build_customer_dashboard(
    lines: DataFrame, rules: InvoiceRules = DEFAULT_RULES
) -> DataFrame:
    """Build the dashboard from prepared ``lines``, with one row per customer.

    Each profile column takes its first non-null value, ordered by session number and ``line_id``.
    Fee flags consider all lines. Each category column holds the allocated revenue of the billable
    lines, and is null if the customer has none in that category.
    """
    contributions = compute_session_contributions(
        summarise_sessions(lines, rules), rules
    )
    return build_dashboard_from_totals(
        aggregate_customer_totals(contributions, rules), rules
    )


def summarise_sessions(
    lines: DataFrame, rules: InvoiceRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate lines to one row per session with all the measures the dashboard needs."""
    measures = _session_measures(rules).items()
    return (
        lines.filter(isnotnull("customerno"))
        .groupBy(*SESSION_KEY)
        .agg(*(agg_func(expr).alias(name) for name, (agg_func, expr) in measures))
    )


def summarise_bundles(
    lines: DataFrame, rules: InvoiceRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the sums needed for allocation, for each session with a bundle or component."""
    measures = _session_measures(rules)
    return (
        lines.filter(isnotnull("customerno") & (col("is_bundle") | col("is_component")))
        .groupBy(*SESSION_KEY)
        .agg(
            *(
                F.sum(measures[name][1]).alias(name)
                for name in _bundle_sum_columns(rules)
            )
        )
    )


def _bundle_sum_columns(rules: InvoiceRules) -> list[str]:
    component_columns = (
        f"{column}_components" for column in rules.category_columns.values()
    )
    return ["bundle_total", "component_total", *component_columns]


@lru_cache(maxsize=8)
def _session_measures(
    rules: InvoiceRules,
) -> dict[str, tuple[Callable[..., Column], Column]]:
    """Map each measure name to its aggregate function and line-level expression."""
    amount = coalesce("amount", lit(0))
    is_component = col("is_component")
    measures = {
        "bundle_total": (F.sum, when(col("is_bundle"), amount)),
        "component_total": (F.sum, when(is_component, amount)),
        "has_seller_fee": (bool_or, col("is_seller_fee")),
        "has_depot_fee": (bool_or, col("is_depot_fee")),
    }
    for category, column in rules.category_columns.items():
        is_billable_in_category = col("is_billable") & (col("category") == category)
        measures[f"{column}_components"] = F.sum, when(
            is_billable_in_category & is_component, amount
        )
        measures[f"{column}_plain"] = F.sum, when(
            is_billable_in_category & ~is_component, amount
        )
    for name in PROFILE_COLUMNS:
        measures[f"first_{name}"] = F.min, when(
            isnotnull(name), struct("line_id", name)
        )
    return measures


def compute_session_contributions(
    sessions: DataFrame, rules: InvoiceRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the contribution of each complete session summary to its customer's totals."""
    with_ratio = sessions.withColumns(
        {"session_no": session_no(), "ratio": session_ratio()}
    )
    return with_ratio.select(
        "customerno",
        *(expr.alias(name) for name, expr in _contribution_columns(rules).items()),
    )


@lru_cache(maxsize=8)
def _contribution_columns(rules: InvoiceRules) -> dict[str, Column]:
    """Build the contribution expressions, cached because every incremental refresh needs them."""

    def with_session_order(name: str) -> Column:
        return when(isnotnull(name), struct("session_no", name))

    def compute_revenue(column: str) -> Column:
        direct_revenue = col(f"{column}_plain").cast(AMOUNT_TYPE)
        share = _allocated_share(col(f"{column}_components"), col("ratio"))
        return coalesce(direct_revenue + share, direct_revenue, share)

    return {
        "session_no": col("session_no"),
        **{
            f"first_{name}": with_session_order(f"first_{name}")
            for name in PROFILE_COLUMNS
        },
        **{flag: col(flag) for flag in _FEE_FLAGS},
        **{
            column: compute_revenue(column)
            for column in rules.category_columns.values()
        },
    }


def _allocated_share(component_amount: Column, bundle_ratio: Column) -> Column:
    return when(
        component_amount.isNotNull(),
        allocate_bundle_revenue(component_amount, bundle_ratio),
    )


def compute_direct_contributions(
    lines: DataFrame, rules: InvoiceRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate, per customer, the contributions that do not depend on a session's other lines.

    These are the profile, the fee flags and the revenue of non-component lines.
    """
    return (
        lines.filter(isnotnull("customerno"))
        .groupBy("customerno")
        .agg(*_direct_aggregates(rules))
    )


@lru_cache(maxsize=8)
def _direct_aggregates(rules: InvoiceRules) -> tuple[Column, ...]:
    line_exprs = {name: expr for name, (_, expr) in _session_measures(rules).items()}

    def first_non_null(name: str) -> Column:
        alias = f"first_{name}"
        sortable_value = struct("session_no", line_exprs[alias].alias(alias))
        return F.min(when(isnotnull(name), sortable_value)).alias(alias)

    return (
        F.min("session_no").alias("session_no"),
        *map(first_non_null, PROFILE_COLUMNS),
        *(bool_or(line_exprs[flag]).alias(flag) for flag in _FEE_FLAGS),
        *(
            F.sum(line_exprs[f"{name}_plain"]).alias(name)
            for name in rules.category_columns.values()
        ),
    )


def compute_allocation_deltas(
    partial_sums: DataFrame, is_new: Column, rules: InvoiceRules = DEFAULT_RULES
) -> DataFrame:
    """Compute how new rows change each session's allocated bundle revenue per category.

    ``partial_sums`` holds rows from :func:`summarise_bundles`. Sessions without new rows are omitted.
    """
    sum_columns = _bundle_sum_columns(rules)
    sessions = partial_sums.groupBy(*SESSION_KEY).agg(
        bool_or(is_new).alias("is_touched"),
        struct(
            *(F.sum(when(~is_new, col(name))).alias(name) for name in sum_columns)
        ).alias("before"),
        struct(*(F.sum(name).alias(name) for name in sum_columns)).alias("after"),
    )

    def compute_share(snapshot: str, column: str) -> Column:
        bundle_ratio = safe_divide(
            col(f"{snapshot}.bundle_total"), col(f"{snapshot}.component_total")
        )
        return _allocated_share(col(f"{snapshot}.{column}_components"), bundle_ratio)

    def compute_delta(column: str) -> Column:
        previous_share = coalesce(compute_share("before", column), lit(0))
        return (compute_share("after", column) - previous_share).alias(column)

    deltas = map(compute_delta, rules.category_columns.values())
    return sessions.filter("is_touched").select("customerno", *deltas)


def aggregate_customer_totals(
    contributions: DataFrame, rules: InvoiceRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate contributions per customer. The result has the same columns and can be re-aggregated."""
    first_value_columns = ["session_no", *(f"first_{name}" for name in PROFILE_COLUMNS)]
    return contributions.groupBy("customerno").agg(
        *(F.min(name).alias(name) for name in first_value_columns),
        *(bool_or(name).alias(name) for name in _FEE_FLAGS),
        *(F.sum(name).alias(name) for name in rules.category_columns.values()),
    )


def build_dashboard_from_totals(
    totals: DataFrame, rules: InvoiceRules = DEFAULT_RULES
) -> DataFrame:
    """Convert customer totals to the dashboard's output schema."""
    return totals.select(
        "customerno",
        "session_no",
        *(col(f"first_{name}.first_{name}.{name}") for name in PROFILE_COLUMNS),
        *(
            format_yes_no(col(flag)).alias(output_name)
            for flag, output_name in _FEE_FLAGS.items()
        ),
        *(col(name).cast("double") for name in rules.category_columns.values()),
    )


def customer_revenue(rules: InvoiceRules = DEFAULT_RULES) -> Column:
    """Return the sum of a dashboard row's category amounts as a decimal, treating nulls as 0."""
    amounts = (coalesce(column, lit(0.0)) for column in rules.category_columns.values())
    return reduce(operator.add, amounts).cast(AMOUNT_TYPE)


def dashboard_headings(rules: InvoiceRules = DEFAULT_RULES) -> dict[str, str]:
    """Map dashboard columns to spreadsheet headers: the uppercased name, or the category name."""
    spaced_columns = [*PROFILE_COLUMNS, "seller_fee_includes", "depot_fee_includes"]
    return {
        **{name: name.upper() for name in ("customerno", "session_no")},
        **{name: name.upper().replace("_", " ") for name in spaced_columns},
        **{column: category for category, column in rules.category_columns.items()},
    }
