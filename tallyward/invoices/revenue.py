"""Revenue reports over prepared invoice lines."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    year,
)

from tallyward.functions.numbers import safe_divide, sum_if_any, total
from tallyward.functions.times import month_index, truncate_to_month
from tallyward.invoices.allocation import (
    allocate_cells,
    allocate_billable_cells,
    allocate_bundle_revenue,
)
from tallyward.invoices.dashboard import customer_revenue
from tallyward.invoices.lines import SESSION_KEY
from tallyward.invoices.rules import DEFAULT_RULES, InvoiceRules
from tallyward.operators.groups import aggregate_with_subtotals, top_per_group


def daily_store_revenue(lines_df: DataFrame) -> DataFrame:
    """Sum pre-allocation revenue and bundle sales per store and day. Supports streaming input."""
    return (
        lines_df.filter(isnotnull("booked_at"))
        .groupBy("store_code", col("booked_at").cast("date").alias("booked_day"))
        .agg(
            count("*").alias("lines"),
            total("amount").alias("revenue"),
            count_if("is_bundle").alias("bundle_lines"),
            total(when(col("is_bundle"), col("amount"))).alias("bundle_revenue"),
        )
    )


def reconcile_allocation(lines_df: DataFrame) -> DataFrame:
    """Reconcile ``booked`` and ``reported`` revenue for each business day.

    Booked revenue is the sum of bundles, excluded lines, components and plain lines. In a session
    with no ratio, bundle revenue stays unallocated and components report no revenue.
    """
    is_bundle = col("is_bundle")
    is_component = col("is_component")
    is_billable = col("is_billable")
    conditions = {
        "booked": lit(True),
        "bundles": is_bundle,
        "excluded": ~is_bundle & ~is_billable,
        "components": is_billable & is_component,
        "plain": is_billable & ~is_component,
        "unspread_bundles": is_bundle & isnull("ratio"),
        "unpriced_components": is_billable & is_component & isnull("ratio"),
    }
    return (
        allocate_cells(lines_df, [])
        .groupBy("date_tag")
        .agg(
            *(
                total(when(condition, col("amount"))).alias(name)
                for name, condition in conditions.items()
            ),
            total(when(is_billable, col("allocated"))).alias("reported"),
        )
    )


def compute_bundle_destinations(
    lines_df: DataFrame, rules: InvoiceRules = DEFAULT_RULES
) -> DataFrame:
    """Break down each bundle code's revenue by allocation outcome and category.

    ``outcome`` is ``reported`` for revenue allocated to a billable component's ``category``,
    ``unbilled`` for non-billable components, or ``unspread`` for sessions with no ratio.
    ``bundle_lines`` counts the contributing lines. Each code's rows sum to its booked revenue.
    """
    session_window = Window.partitionBy(*SESSION_KEY)
    amount = col("amount")
    is_component = col("is_component")
    is_billable = col("is_billable")
    has_ratio = isnotnull("ratio")

    def compute_share(is_target: Column) -> Column:
        target_total, component_total = (
            sum_if_any(amount, condition).over(session_window)
            for condition in (is_target, is_component)
        )
        return safe_divide(target_total, component_total)

    def build_destination(outcome: str, category: str | None, share: Column) -> Column:
        labels = lit(outcome).alias("outcome"), lit(category).cast("string").alias(
            "category"
        )
        return struct(*labels, share.alias("share"))

    destinations = array(
        *(
            build_destination(
                "reported",
                name,
                compute_share(is_component & is_billable & (col("category") == name)),
            )
            for name in rules.category_columns
        ),
        build_destination("unbilled", None, compute_share(is_component & ~is_billable)),
        build_destination("unspread", None, when(~has_ratio, 1.0)),
    )
    bundle_code = when(col("is_bundle"), col("main_category_code")).alias("bundle_code")
    return (
        allocate_cells(
            lines_df.filter(col("is_bundle") | is_component), [bundle_code, "category"]
        )
        .withColumn("destinations", destinations)
        .filter("is_bundle")
        .select("bundle_code", "lines", amount, inline("destinations"))
        .filter(isnotnull("share"))
        .groupBy("bundle_code", "outcome", "category")
        .agg(
            F.sum("lines").alias("bundle_lines"),
            total(allocate_bundle_revenue(amount, col("share"))).alias("revenue"),
        )
    )


def build_revenue_rollup(lines_df: DataFrame) -> DataFrame:
    """Roll up lines, exact customer counts and allocated revenue by state, store and category."""
    keys = ["state", "store_code", "category"]
    return aggregate_with_subtotals(
        allocate_billable_cells(lines_df, keys),
        {"category": keys, "store": keys[:2], "state": keys[:1], "all": []},
        [
            F.sum("lines").alias("lines"),
            count_distinct("customerno").alias("customers"),
            total("allocated").alias("revenue"),
        ],
    )


def compute_monthly_trend(lines_df: DataFrame) -> DataFrame:
    """Compute monthly, previous-month and year-to-date allocated revenue per store and category."""
    keys = ["store_code", "category"]
    month = col("booked_month")
    month_window = Window.partitionBy(*keys).orderBy(month_index(month))
    ytd_window = Window.partitionBy(*keys, year(month)).orderBy(month)
    return (
        allocate_billable_cells(
            lines_df, [*keys, truncate_to_month(col("booked_at")).alias("booked_month")]
        )
        .filter(month.isNotNull())
        .groupBy(*keys, month)
        .agg(F.sum("allocated").alias("amount"))
        .withColumn("previous", F.sum("amount").over(month_window.rangeBetween(-1, -1)))
        .select(
            *keys,
            month,
            col("amount").cast("double").alias("revenue"),
            col("previous").cast("double").alias("previous_revenue"),
            F.sum("amount").over(ytd_window).cast("double").alias("year_to_date"),
        )
    )


def get_top_customers(lines_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each store's top customers by allocated revenue, with their share of store revenue."""
    customer_totals_df = (
        allocate_billable_cells(
            lines_df.filter(isnotnull("customerno")), ["store_code"]
        )
        .filter(isnotnull("store_code"))
        .groupBy("store_code", "customerno")
        .agg(F.sum("allocated").alias("amount"))
    )
    store_totals_df = customer_totals_df.groupBy("store_code").agg(
        F.sum("amount").alias("store_amount")
    )
    rank_order = [F.round("amount", 4).desc(), "customerno"]
    return (
        top_per_group(customer_totals_df, ["store_code"], rank_order, top_n, "place")
        .join(store_totals_df, "store_code")
        .select(
            "store_code",
            "place",
            "customerno",
            col("amount").cast("double").alias("revenue"),
            safe_divide(col("amount"), col("store_amount")).alias("store_share"),
        )
    )


def compute_seller_performance(lines_df: DataFrame) -> DataFrame:
    """Compute each seller's realised share of list price after bundling, and their fee frequency.

    Only billable lines that have both a list price and allocated revenue are compared.
    """
    seller_keys = ["store_code", "seller_name"]
    has_prices = (isnotnull("amount") & isnotnull("list_amount")).alias("has_prices")
    cells_df = allocate_cells(
        lines_df,
        [*seller_keys, has_prices],
        F.sum("list_amount").alias("list_amount"),
        bool_or("is_seller_fee").alias("seller_fee"),
        bool_or("is_depot_fee").alias("depot_fee"),
    )
    is_allocated = ~col("is_component") | isnotnull("ratio")
    is_comparable = col("is_billable") & col("has_prices") & is_allocated
    sessions_df = cells_df.groupBy(*SESSION_KEY, *seller_keys).agg(
        bool_or("seller_fee").alias("seller_fee"),
        bool_or("depot_fee").alias("depot_fee"),
        F.sum(when(is_comparable, col("list_amount"))).alias("listed"),
        F.sum(when(is_comparable, col("allocated"))).alias("net"),
    )
    return sessions_df.groupBy(*seller_keys).agg(
        count("*").alias("sessions"),
        count_if("seller_fee").alias("seller_fee_sessions"),
        count_if("depot_fee").alias("depot_fee_sessions"),
        total("listed").alias("list_total"),
        total("net").alias("net_total"),
        safe_divide(F.sum("net"), F.sum("listed")).alias("realised_share"),
    )


def build_demographic_cube(
    dashboard_df: DataFrame, rules: InvoiceRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate the dashboard by every combination of state, gender and ten-year age band."""
    keys = ["state", "gender", "age_band"]
    age = col("age")
    grouping_sets = (
        subset
        for size in range(len(keys), -1, -1)
        for subset in combinations(keys, size)
    )
    return aggregate_with_subtotals(
        dashboard_df.withColumn("age_band", when(age >= 0, age - age % 10)),
        {"+".join(subset) or "all": subset for subset in grouping_sets},
        [
            count("*").alias("customers"),
            count_if(col("seller_fee_includes") == "YES").alias("seller_fee_customers"),
            count_if(col("depot_fee_includes") == "YES").alias("depot_fee_customers"),
            total(customer_revenue(rules)).alias("revenue"),
        ],
        label="grouped_by",
    )
