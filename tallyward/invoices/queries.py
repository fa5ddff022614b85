"""Predefined invoice queries over a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by

from tallyward.datasets import prepared_lines, load_raw_lines, read_table
from tallyward.invoices import allocation, categories, customers, revenue
from tallyward.invoices.baskets import find_frequent_itemsets
from tallyward.invoices.changes import LineStore, preview_changes
from tallyward.invoices.dashboard import build_customer_dashboard
from tallyward.invoices.lines import TYPED_COLUMNS, booking_order
from tallyward.invoices.refunds import match_refunds
from tallyward.operators.ordering import slice_rows
from tallyward.operators.sketches import heavy_hitters, compute_key_ranges
from tallyward.sources import csv_files
from tallyward.sources.stored import StoredTable
from tallyward.workspace import new_folder_path


def invoice_typed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed lines with session number, age, mapped store name, operation and bundle flag."""
    return prepared_lines(spark, data_dir).select(*TYPED_COLUMNS)


def invoice_line_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's revenue category and billable flag."""
    return prepared_lines(spark, data_dir).select(
        "line_id",
        "main_category_code",
        "price_tag",
        "payment_tag",
        "category",
        "is_billable",
    )


def session_bundle_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bundle total, component total and their ratio for each session."""
    return allocation.compute_session_ratios(prepared_lines(spark, data_dir))


def session_number_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find session numbers shared by multiple sessions, with the revenue booked under each."""
    return allocation.find_ambiguous_session_numbers(prepared_lines(spark, data_dir))


def invoice_unbundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line with its allocated share of the session's bundle revenue."""
    return allocation.unbundle(prepared_lines(spark, data_dir))


def bundle_cent_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate bundle revenue in whole cents for the ledger."""
    return allocation.allocate_cents(prepared_lines(spark, data_dir))


def invoice_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer with profile, fee flags and allocated revenue per category."""
    return build_customer_dashboard(prepared_lines(spark, data_dir))


def dashboard_demographic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the dashboard by every combination of state, gender and age band."""
    return revenue.build_demographic_cube(invoice_dashboard(spark, data_dir))


def allocation_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reported revenue with booked revenue for each business day."""
    return revenue.reconcile_allocation(prepared_lines(spark, data_dir))


def bundle_revenue_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each bundle's revenue by category, including unbilled and unallocated amounts."""
    return revenue.compute_bundle_destinations(prepared_lines(spark, data_dir))


def category_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up allocated revenue by state, store and category, with subtotals and a grand total."""
    return revenue.build_revenue_rollup(prepared_lines(spark, data_dir))


def monthly_category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly, previous-month and year-to-date revenue per store and category."""
    return revenue.compute_monthly_trend(prepared_lines(spark, data_dir))


def top_customers_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's top ten customers by allocated revenue."""
    return revenue.get_top_customers(prepared_lines(spark, data_dir))


def seller_discounts_and_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's realised share of list price and how often they charge fees."""
    return revenue.compute_seller_performance(prepared_lines(spark, data_dir))


def unmapped_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the goods codes that match no category rule."""
    return categories.find_uncategorised_goods(prepared_lines(spark, data_dir))


def category_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue that each proposed rule set would move between categories."""
    rules_df = read_table(spark, data_dir, "category_rules")
    return categories.compute_rule_impact(prepared_lines(spark, data_dir), rules_df)


def dynamic_category_pivot(
    spark: SparkSession, data_dir: str, rule_set: str | None = None
) -> DataFrame:
    """Pivot customer revenue by category. ``rule_set`` defaults to that of the latest rule."""
    rules_df = read_table(spark, data_dir, "category_rules")
    if rule_set is None:
        rule_set = rules_df.agg(max_by("rule_set", "rule_id")).first()[0]
    return categories.pivot_revenue_by_category(
        prepared_lines(spark, data_dir), rules_df, rule_set
    )


def frequent_code_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of goods codes sold on the same invoice."""
    return find_frequent_itemsets(prepared_lines(spark, data_dir))


def customer_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the fees charged to each customer with a fee flag on the dashboard."""
    return customers.summarise_fee_payers(prepared_lines(spark, data_dir))


def customer_profile_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose lines have conflicting state, gender or name values."""
    return customers.find_profile_conflicts(prepared_lines(spark, data_dir))


def customer_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which each customer was recorded in each state."""
    return customers.build_state_history(prepared_lines(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort retention, split by whether the customer started with a bundle."""
    return customers.compute_cohort_retention(prepared_lines(spark, data_dir))


def customers_present_by_day(
    spark: SparkSession, data_dir: str, year: int = 2013
) -> DataFrame:
    """Count the customers present at each store on each day of the report year."""
    return customers.count_daily_present_customers(
        prepared_lines(spark, data_dir), year
    )


def linked_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link customer numbers that belong to the same person, accounting for name changes."""
    return customers.find_linked_accounts(prepared_lines(spark, data_dir))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per store and month, with totals, from stored sketches."""
    sketch_table = StoredTable(spark, new_folder_path(spark, "customer-sketches"))
    sketch_table.append(
        customers.build_customer_sketches(prepared_lines(spark, data_dir))
    )
    return customers.estimate_distinct_customers(sketch_table.read())


def approx_heavy_customers(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Estimate which accounts have at least ``share`` of a store's lines, e.g. walk-in accounts."""
    heavy_df = heavy_hitters(
        prepared_lines(spark, data_dir), "store_code", "customerno", share
    )
    return heavy_df.withColumnsRenamed(
        {"group_rows": "store_lines", "item_rows": "estimated_lines"}
    )


def approx_extract_ranges(
    spark: SparkSession, data_dir: str, parts: int = 16
) -> DataFrame:
    """Split ``line_id`` into ranges with similar row counts for parallel database extraction."""
    ranges_df = compute_key_ranges(load_raw_lines(spark, data_dir), "line_id", parts)
    return ranges_df.toDF("range_no", "min_line_id", "max_line_id", "lines")


def invoice_row_slice(
    spark: SparkSession, data_dir: str, skip: int = 1000, take: int = 500
) -> DataFrame:
    """Return up to ``take`` lines in booking order, starting at offset ``skip``."""
    return slice_rows(load_raw_lines(spark, data_dir), booking_order(), skip, take)


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to the sale it reverses, keeping unmatched refunds."""
    return match_refunds(prepared_lines(spark, data_dir))


def invoice_changes_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all inserts, updates and deletes into a stored copy of the lines and return it."""
    store = LineStore(spark, new_folder_path(spark, "invoice-lines"))
    store.load(load_raw_lines(spark, data_dir))
    store.merge(read_table(spark, data_dir, "invoice_changes"))
    return store.lines()


def dashboard_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the dashboard amounts that the invoice changes would affect."""
    changes_df = read_table(spark, data_dir, "invoice_changes")
    return preview_changes(load_raw_lines(spark, data_dir), changes_df)
