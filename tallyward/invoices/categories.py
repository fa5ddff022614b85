"""Revenue category maintenance: gaps in rule coverage and the impact of alternative rule sets.

A rule table has ``rule_id``, ``rule_set``, ``main_category_code``, the inclusive bounds ``min_tag``
and ``max_tag`` (null if unbounded) and ``category``. Within a rule set, the matching rule with the
highest id takes precedence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    isnotnull,
    lit,
    struct,
)

from tallyward.functions.numbers import total
from tallyward.invoices.allocation import allocate_billable_cells
from tallyward.invoices.rules import DEFAULT_RULES, InvoiceRules
from tallyward.operators.joins import join_lookup
from tallyward.workspace import materialize


def find_uncategorised_goods(
    lines: DataFrame, rules: InvoiceRules = DEFAULT_RULES
) -> DataFrame:
    """Summarise billable lines in the fallback category by goods code, with volume and revenue."""
    cells = allocate_billable_cells(
        lines,
        ["category", "main_category_code"],
        F.min("booked_at").alias("first_booked_at"),
        F.max("booked_at").alias("last_booked_at"),
    )
    return (
        cells.filter(col("category") == rules.fallback_category)
        .groupBy("main_category_code")
        .agg(
            F.sum("lines").alias("lines"),
            count_distinct("customerno").alias("customers"),
            total("allocated").alias("revenue"),
            F.min("first_booked_at").alias("first_booked_at"),
            F.max("last_booked_at").alias("last_booked_at"),
        )
    )


def compute_rule_impact(
    lines: DataFrame, rule_table: DataFrame, rules: InvoiceRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the billable lines and revenue that each rule set moves between categories.

    Rules depend only on a line's code and price tag, so lines are pre-aggregated by those columns
    and additional rule sets add no per-line cost.
    """
    group_keys = ["main_category_code", "price_tag", "category"]
    rule_sets = rule_table.agg(collect_set("rule_set")).scalar()
    return (
        allocate_billable_cells(lines, group_keys)
        .groupBy(*group_keys)
        .agg(F.sum("lines").alias("lines"), F.sum("allocated").alias("allocated"))
        .withColumn("rule_sets", rule_sets)
        .withColumn("rule_set", explode("rule_sets"))
        .join(
            _group_rules_by_code(rule_table, ["rule_set"]),
            ["rule_set", "main_category_code"],
            "left",
        )
        .groupBy(
            "rule_set",
            col("category").alias("default_category"),
            _resolve_category(rules).alias("new_category"),
        )
        .agg(F.sum("lines").alias("lines"), total("allocated").alias("revenue"))
    )


def pivot_revenue_by_category(
    lines: DataFrame,
    rule_table: DataFrame,
    rule_set: str,
    rules: InvoiceRules = DEFAULT_RULES,
) -> DataFrame:
    """Pivot allocated revenue per customer, with a column for each category ``rule_set`` assigns.

    Unlike the dashboard, the result omits categories without purchases and customers without
    billable lines.
    """
    rules_by_code = _group_rules_by_code(
        rule_table.filter(col("rule_set") == rule_set), []
    )
    with_customer = lines.filter(isnotnull("customerno"))
    recategorised = join_lookup(
        with_customer,
        rules_by_code,
        ["main_category_code"],
        "left",
        spread_by=["line_id"],
    ).withColumn("category", _resolve_category(rules))
    amounts = (
        allocate_billable_cells(recategorised, ["category"])
        .groupBy("customerno", "category")
        .agg(total("allocated").alias("revenue"))
    )
    # Materialize because pivot reads its input twice, first to discover the columns.
    return materialize(amounts).groupBy("customerno").pivot("category").sum("revenue")


def _group_rules_by_code(rule_table: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    rule = struct("rule_id", "category", "min_tag", "max_tag")
    return rule_table.groupBy(*group_keys, "main_category_code").agg(
        collect_list(rule).alias("rules")
    )


def _resolve_category(rules: InvoiceRules) -> Column:
    def matches_price_tag(rule: Column) -> Column:
        price_tag = col("price_tag")
        min_tag = rule["min_tag"]
        max_tag = rule["max_tag"]
        return (min_tag.isNull() | (price_tag >= min_tag)) & (
            max_tag.isNull() | (price_tag <= max_tag)
        )

    highest_priority_rule = array_max(F.filter("rules", matches_price_tag))
    return coalesce(highest_priority_rule["category"], lit(rules.fallback_category))
