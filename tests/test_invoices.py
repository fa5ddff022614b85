"""Tests for invoice rules on synthetic examples, and approximate queries against exact results."""

from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import desc

from tallyward.invoices import queries
from tallyward.invoices.allocation import allocate_cents, unbundle
from tallyward.invoices.baskets import find_frequent_itemsets
from tallyward.invoices.dashboard import build_customer_dashboard
from tallyward.invoices.lines import LINE_SCHEMA, prepare_lines
from tallyward.invoices.revenue import compute_bundle_destinations
from tallyward.invoices.rules import DEFAULT_RULES, InvoiceRules, goods_rule
from tallyward.operators.columns import MissingColumnsError
from tests.made_up import make_invoice_line
from tests.support import (
    assert_same_rows,
    collect_tuples,
    run_statement,
    read_table_rows,
)

INPUT_COLUMNS = [
    "customerno",
    "date_tag",
    "main_category_code",
    "price_tag",
    "payment_tag",
    "revenue",
]
AMOUNT_COLUMNS = list(DEFAULT_RULES.category_columns.values())
EXAMPLE_LINES = [
    ("C1", "D1", "147", "5", "N", "150", None),
    ("C1", "D1", "102", "5", "P", "120", "North"),
    ("C1", "D1", "113", "5", "P", "80", "South"),
    ("C1", "D1", "04", "1", "M", "10", "South"),
    ("C1", "D2", "04", "60", None, "40", "South"),
    ("C2", "D1", "103", "5", "P", "70", "East"),
    ("C2", "D1", "45", "5", "N", "5", "East"),
    ("C2", "D1", "44", "24", "N", "7", "East"),
    ("C3", "D1", "44", "25", "N", "99", "West"),
    ("C4", "D1", "115", "5", "N", "50", "West"),
    ("C4", "D1", "04", "70", "P", "0", "West"),
]


def make_raw_lines_df(spark, rows):
    lines = [
        make_invoice_line(n, **dict(zip([*INPUT_COLUMNS, "state"], row)))
        for n, row in enumerate(rows, 1)
    ]
    return spark.createDataFrame(lines, LINE_SCHEMA)


def test_dashboard_matches_worked_example(spark):
    dashboard_df = build_customer_dashboard(
        prepare_lines(make_raw_lines_df(spark, EXAMPLE_LINES))
    )
    columns = [
        "customerno",
        "session_no",
        "state",
        "seller_fee_includes",
        "depot_fee_includes",
    ]
    assert_same_rows(
        dashboard_df.select(*columns, *AMOUNT_COLUMNS),
        [
            ("C1", "C1D1", "North", "YES", "NO", 60.0, None, None, 40.0, 90.0),
            ("C2", "C2D1", "East", "NO", "YES", None, 0.0, 12.0, None, None),
            ("C3", "C3D1", "West", "NO", "NO", None, None, None, None, None),
            ("C4", "C4D1", "West", "NO", "NO", None, 0.0, None, None, None),
        ],
    )


def test_custom_rules_apply_and_last_matching_category_takes_precedence(spark):
    rules = InvoiceRules(
        bundles=(goods_rule("04", max_tag=1),),
        categories=(
            ("Food & drink", goods_rule("102 113")),
            ("Garden", goods_rule("113")),
        ),
        fallback_category="Rest",
        depot_fee=goods_rule("147"),
        unbilled_tags=(),
        operation="Outlet",
    )
    dashboard_df = build_customer_dashboard(
        prepare_lines(make_raw_lines_df(spark, EXAMPLE_LINES[:5]), rules), rules
    )
    assert dashboard_df.columns[-3:] == ["food_drink", "garden", "rest"]
    assert_same_rows(
        dashboard_df.select("operation", *dashboard_df.columns[-4:]),
        [("Outlet", "YES", 6.0, 4.0, 190.0)],
    )
    with pytest.raises(ValueError, match="same column"):
        replace(rules, fallback_category="GARDEN")


def test_bundle_destinations_account_for_all_bundle_revenue(spark):
    rows = [*EXAMPLE_LINES, ("C5", "D1", "147", "5", "P", "30", None)]
    assert_same_rows(
        compute_bundle_destinations(prepare_lines(make_raw_lines_df(spark, rows))),
        [
            ("147", "reported", "SUPPLEMENT", 1, 90.0),
            ("147", "reported", "CONSUMABLES", 1, 60.0),
            ("147", "unbilled", None, 1, 30.0),
            ("44", "unspread", None, 1, 99.0),
            ("115", "unspread", None, 1, 50.0),
        ],
    )


def test_offsetting_amounts_sum_to_exactly_zero(spark):
    rows = [
        ("C", "D", "102", "1", tag, price)
        for tag in "NP"
        for price in ("0.1", "0.2", "-0.3")
    ]
    for day, sign in (("E", ""), ("F", "-")):
        rows += [
            ("C", day, "147", "1", "N", f"{sign}10"),
            ("C", day, "102", "1", "P", f"{sign}3"),
        ]
    lines_df = prepare_lines(
        make_raw_lines_df(spark, [*rows, ("C", "D", "147", "1", "N", "9")])
    )
    assert unbundle(lines_df).filter("date_tag = 'D' AND ratio IS NOT NULL").isEmpty()
    assert build_customer_dashboard(lines_df).first()["supplement"] == 0


def test_sessions_with_colliding_session_no_do_not_share_revenue(spark):
    rows = [("1", "23", "147", "1", "N", "50"), ("12", "3", "102", "1", "P", "10")]
    allocated_df = unbundle(prepare_lines(make_raw_lines_df(spark, rows)))
    assert_same_rows(allocated_df.select("session_no", "ratio"), [("123", None)] * 2)


def test_allocate_cents_uses_largest_remainder_method(spark):
    rows = [
        ("C", "D", "147", "1", "N", "1.00"),
        *[("C", "D", "102", "1", "P", "5")] * 3,
    ]
    rows += [
        ("C", "E", "147", "1", "N", "-1.00"),
        *[("C", "E", "102", "1", "P", "-5")] * 3,
    ]
    rows += [("C", "F", "147", "1", "P", "90000000000.01")]
    allocated_df = allocate_cents(prepare_lines(make_raw_lines_df(spark, rows)))
    assert_same_rows(
        allocated_df.select("line_id", "allocated_cents"),
        [(2, 34), (3, 33), (4, 33), (6, -33), (7, -33), (8, -34), (9, 9000000000001)],
    )


def test_dashboard_is_identical_regardless_of_row_order(spark, odd_dir):
    raw_df = queries.load_raw_lines(spark, odd_dir)
    shuffled_df = raw_df.repartition(7, "invoiceno").sortWithinPartitions(
        desc("revenue")
    )
    expected, actual = (
        set(collect_tuples(build_customer_dashboard(prepare_lines(df))))
        for df in (raw_df, shuffled_df)
    )
    assert expected == actual


@pytest.mark.parametrize("revenue", ["1" + "0" * 24, "0.0000000000004"])
def test_unrepresentable_amount_raises_instead_of_counting_as_zero(spark, revenue):
    lines_df = prepare_lines(
        make_raw_lines_df(
            spark, [EXAMPLE_LINES[0], ("C1", "D1", "102", "5", "P", revenue)]
        )
    )
    with pytest.raises(Exception, match=f"invoice line 2 has a revenue of {revenue}"):
        build_customer_dashboard(lines_df).collect()


def test_cents_overflow_raises_only_when_it_affects_output(spark):
    overflow_row = ("C9", "D1", "147", "5", "N", str(10**18))
    allocated_df = allocate_cents(
        prepare_lines(make_raw_lines_df(spark, [*EXAMPLE_LINES[:3], overflow_row]))
    )
    assert_same_rows(allocated_df.select("allocated_cents"), [(9000,), (6000,)])
    with pytest.raises(Exception, match="cents of invoice line 2 exceed"):
        allocate_cents(
            prepare_lines(
                make_raw_lines_df(
                    spark, [overflow_row, ("C9", "D1", "102", "5", "P", "1")]
                )
            )
        )


def test_prepare_lines_reports_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="price_tag, revenue"):
        prepare_lines(
            make_raw_lines_df(spark, EXAMPLE_LINES).drop("revenue", "price_tag")
        )


def test_strict_mode_reports_unparseable_value(spark):
    empty_values_df = make_raw_lines_df(spark, [*EXAMPLE_LINES, ("C", "D", "4", "")])
    assert prepare_lines(empty_values_df, strict=True).count() == 12
    malformed_df = make_raw_lines_df(
        spark, [*EXAMPLE_LINES, ("C", "D", "102", "1", "N", "12,50")]
    )
    with pytest.raises(Exception, match="line 12 has an unreadable revenue '12,50'"):
        prepare_lines(malformed_df, strict=True).count()


def test_frequent_itemsets_respect_max_size_for_large_baskets(spark):
    basket_items = [(invoice, code) for invoice in range(3) for code in range(200, 240)]
    basket_items += [(invoice, 102) for invoice in range(3, 600)]
    lines = [
        make_invoice_line(n, invoiceno=str(invoice), main_category_code=str(code))
        for n, (invoice, code) in enumerate(basket_items)
    ]
    itemsets_df = find_frequent_itemsets(
        prepare_lines(spark.createDataFrame(lines, LINE_SCHEMA)), max_size=3
    )
    size_counts_df = itemsets_df.groupBy("set_size", "invoices", "support").count()
    assert_same_rows(size_counts_df, [(2, 3, 0.005, 780), (3, 3, 0.005, 9880)])


def test_dynamic_pivot_has_one_column_per_observed_category(spark, data_dir):
    latest_rule = max(
        read_table_rows(data_dir, "category_rules"), key=lambda rule: rule["rule_id"]
    )
    amounts = defaultdict(lambda: defaultdict(float))
    for row in run_statement("recategorised_lines", data_dir):
        if row["rule_set"] == latest_rule["rule_set"] and row["customerno"] is not None:
            amounts[row["customerno"]][row["new_category"]] += (
                row["allocated_revenue"] or 0
            )
    categories = sorted(
        {category for totals in amounts.values() for category in totals}
    )
    pivot_df = queries.dynamic_category_pivot(spark, data_dir)
    assert pivot_df.columns == ["customerno", *categories]
    assert_same_rows(
        pivot_df,
        [
            (customer, *map(totals.get, categories))
            for customer, totals in amounts.items()
        ],
    )


def test_approx_distinct_customers_is_within_tolerance_at_every_grouping_level(
    spark, data_dir
):
    customers = defaultdict(list)
    for row in read_table_rows(data_dir, "invoice_lines"):
        if row["booked_at"] and row["customerno"] and row["store_code"]:
            store = row["store_code"]
            month = row["booked_at"].date().replace(day=1)
            rollup_keys = [
                ("store", store, None),
                ("month", None, month),
                ("all", None, None),
            ]
            for group in [("store_month", store, month), *rollup_keys]:
                customers[group].append(row["customerno"])
    estimates = collect_tuples(queries.approx_distinct_customers(spark, data_dir))
    assert_same_rows(
        [row[:4] for row in estimates], [(*g, len(c)) for g, c in customers.items()]
    )
    for *group, _, estimate in estimates:
        exact = len(set(customers[tuple(group)]))
        assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_heavy_customers_finds_all_heavy_hitters(spark, data_dir):
    rows = read_table_rows(data_dir, "invoice_lines")
    pairs = [(row["store_code"], row["customerno"]) for row in rows]
    pair_counts = Counter(pair for pair in pairs if all(pair))
    store_counts = Counter(store for store, _ in pair_counts.elements())
    heavy_hitters = {
        row[:2]: row[2:]
        for row in collect_tuples(queries.approx_heavy_customers(spark, data_dir))
    }
    assert {
        pair
        for pair, count in pair_counts.items()
        if count * 100 >= store_counts[pair[0]]
    } <= set(heavy_hitters)
    for pair, (store_lines, estimate) in heavy_hitters.items():
        assert store_lines == store_counts[pair[0]]
        assert pair_counts[pair] >= 0.009 * store_lines
        assert 0 <= pair_counts[pair] - estimate <= 0.001 * store_lines


def test_approx_extract_ranges_partition_lines_evenly(spark, data_dir):
    line_count = len(read_table_rows(data_dir, "invoice_lines"))
    sizes = [
        row["lines"] for row in queries.approx_extract_ranges(spark, data_dir).collect()
    ]
    assert (len(sizes), sum(sizes)) == (16, line_count)
    assert all(abs(size - line_count / 16) <= 0.005 * line_count + 1 for size in sizes)
