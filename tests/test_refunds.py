"""Tests comparing refund matching with a LIFO stack per customer, category code and amount."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

from tallyward.invoices.lines import LINE_SCHEMA, prepare_lines
from tallyward.invoices.queries import refund_matching
from tallyward.invoices.refunds import match_refunds
from tests.made_up import make_invoice_line
from tests.support import assert_same_rows, run_statement

OUTPUT_COLUMNS = [
    "line_id",
    "customerno",
    "main_category_code",
    "store_code",
    "revenue",
]


def match_refunds_with_stack(lines):
    unmatched_sales, refunds = defaultdict(list), []
    for row in sorted(
        lines, key=lambda row: (row["booked_at"] or datetime.max, row["line_id"])
    ):
        revenue = row["revenue"] or 0
        match_key = row["customerno"], row["main_category_code"], abs(revenue)
        if revenue > 0 and None not in match_key:
            unmatched_sales[match_key].append(row)
        elif revenue < 0:
            sale = (
                unmatched_sales[match_key].pop() if unmatched_sales[match_key] else {}
            )
            has_dates = row["booked_at"] and sale.get("booked_at")
            days = (
                (row["booked_at"].date() - sale["booked_at"].date()).days
                if has_dates
                else None
            )
            refunds.append((*map(row.get, OUTPUT_COLUMNS), sale.get("line_id"), days))
    return refunds


def test_refund_matches_latest_unmatched_sale(spark):
    transactions = [
        ("-5", 1),
        ("5", 2),
        ("5.0", 3),
        ("-5.00", 4),
        ("-6", 4),
        ("-5", None),
        ("-5", None),
    ]
    key_fields = {"customerno": "1", "main_category_code": "102"}
    lines = [
        make_invoice_line(
            line_id,
            revenue=revenue,
            booked_at=day and datetime(2013, 1, day, 24 - day),
            **key_fields,
        )
        for line_id, (revenue, day) in enumerate(transactions)
    ]
    matched = match_refunds(prepare_lines(spark.createDataFrame(lines, LINE_SCHEMA)))
    assert_same_rows(
        matched.select("line_id", "sale_line_id", "days_since_sale"),
        [(0, None, None), (3, 2, 1), (4, None, None), (5, 1, None), (6, None, None)],
    )


def test_matches_refunds_for_hot_key_across_buckets(spark):
    rng = random.Random(0)
    timestamps = [
        None,
        *(datetime(2013, 1, 1) + timedelta(hours=9 * step) for step in range(50)),
    ]
    lines = [
        make_invoice_line(
            line_id,
            customerno=rng.choice(["busy"] * 8 + ["other", None]),
            main_category_code=rng.choice(["102"] * 8 + ["103", ""]),
            revenue=rng.choice(["5", "-5", "5", "-5", "7", "-7", "0", None]),
            booked_at=rng.choice(timestamps),
        )
        for line_id in range(1_500)
    ]
    prepared = prepare_lines(spark.createDataFrame(lines, LINE_SCHEMA))
    expected = match_refunds_with_stack(prepared.toArrow().to_pylist())
    assert_same_rows(match_refunds(prepared, bucket_lines=7), expected)


def test_refund_matching(spark, usual_dir):
    expected = match_refunds_with_stack(run_statement("invoice_typed_lines", usual_dir))
    assert_same_rows(refund_matching(spark, usual_dir), expected)
