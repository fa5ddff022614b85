"""Test reports on a few synthetic invoice lines and patients against hand-calculated results."""

from datetime import date, datetime

import pytest

from tallyward.cli import ready_made_queries
from tests.made_up import make_invoice_line, write_tables
from tests.support import assert_same_rows

QUERIES = ready_made_queries()

JAN_5, FEB_5, APR_5 = (datetime(2013, month, 5) for month in (1, 2, 4))
JAN, FEB, APR = (date(2013, month, 1) for month in (1, 2, 4))
_INPUT_COLUMNS = "customerno date_tag main_category_code price_tag payment_tag revenue booked_at".split()
# The first session's bundle revenue of 150 is allocated to its components as 90 and 60.
# The last session's bundle has no components.
_SALES = [
    ("1", "23", "147", "5", "N", "150", JAN_5),
    ("1", "23", "102", "5", "P", "120", JAN_5),
    ("1", "23", "113", "5", "P", "80", JAN_5),
    ("1", "24", "102", "5", "N", "10", FEB_5),
    ("1", "25", "102", "5", "N", "5", APR_5),
    ("12", "3", "04", "1", "M", "2", JAN_5),
    ("12", "3", "45", "5", "N", "165", JAN_5),
    (None, None, "999", None, None, "7", None),
    (None, None, "115", None, None, "30", None),
]
_LOCATIONS = [("North", "S")] * 3 + [("South", "S"), ("North", "S")] + [(None, "S")] * 2
_LOCATIONS += [(None, None)] * 2
LINES = [
    make_invoice_line(
        line_id,
        **dict(zip(_INPUT_COLUMNS, sale)),
        state=state,
        store_code=store,
        price_no_discount="100"
    )
    for line_id, (sale, (state, store)) in enumerate(
        zip(_SALES, _LOCATIONS, strict=True), 1
    )
]

INVOICE_REPORTS = {
    "customer_fees": [("12", 1, 2.0, 1, 165.0)],
    "session_number_collisions": [("123", 2, 5, 517.0)],
    "session_bundle_ratios": [
        ("1", "23", 1, 2, 150.0, 200.0, 0.75),
        (None, None, 1, 0, 30.0, None, None),
    ],
    "top_customers_per_store": [("S", 1, "1", 165.0, 0.5), ("S", 2, "12", 165.0, 0.5)],
    "unmapped_codes": [
        ("45", 1, 1, 165.0, JAN_5, JAN_5),
        ("999", 1, 0, 7.0, None, None),
    ],
    "category_revenue_rollup": [
        ("category", "North", "S", "SUPPLEMENT", 2, 1, 95.0),
        ("category", "North", "S", "CONSUMABLES", 1, 1, 60.0),
        ("category", "South", "S", "SUPPLEMENT", 1, 1, 10.0),
        ("category", None, "S", "Other", 1, 1, 165.0),
        ("category", None, None, "Other", 1, 0, 7.0),
        ("store", "North", "S", None, 3, 1, 155.0),
        ("store", "South", "S", None, 1, 1, 10.0),
        ("store", None, "S", None, 1, 1, 165.0),
        ("store", None, None, None, 1, 0, 7.0),
        ("state", "North", None, None, 3, 1, 155.0),
        ("state", "South", None, None, 1, 1, 10.0),
        ("state", None, None, None, 2, 1, 172.0),
        ("all", None, None, None, 6, 2, 337.0),
    ],
    "monthly_category_trend": [
        ("S", "SUPPLEMENT", JAN, 90.0, None, 90.0),
        ("S", "SUPPLEMENT", FEB, 10.0, 90.0, 100.0),
        ("S", "SUPPLEMENT", APR, 5.0, None, 105.0),
        ("S", "CONSUMABLES", JAN, 60.0, None, 60.0),
        ("S", "Other", JAN, 165.0, None, 165.0),
    ],
    "allocation_reconciliation": [
        ("23", 350.0, 150.0, 0.0, 200.0, 0.0, 0.0, 0.0, 150.0),
        ("24", 10.0, 0.0, 0.0, 0.0, 10.0, 0.0, 0.0, 10.0),
        ("25", 5.0, 0.0, 0.0, 0.0, 5.0, 0.0, 0.0, 5.0),
        ("3", 167.0, 0.0, 2.0, 0.0, 165.0, 0.0, 0.0, 165.0),
        (None, 37.0, 30.0, 0.0, 0.0, 7.0, 30.0, 0.0, 7.0),
    ],
    "customer_state_history": [
        ("1", 1, "North", JAN_5, FEB_5, 3),
        ("1", 2, "South", FEB_5, APR_5, 1),
        ("1", 3, "North", APR_5, None, 1),
    ],
    "customer_profile_conflicts": [("1", "state", 2, "North", "North", 1)],
    "customer_cohort_retention": [
        *((JAN, True, months, 1, 1, 1.0) for months in (0, 1, 3)),
        (JAN, False, 0, 1, 1, 1.0),
    ],
    "seller_discounts_and_fees": [
        ("S", None, 4, 1, 1, 500.0, 330.0, 0.66),
        (None, None, 1, 0, 0, 100.0, 7.0, 0.07),
    ],
    "category_rule_impact": [
        ("new", "SUPPLEMENT", "LATER", 3, 105.0),
        ("new", "CONSUMABLES", "Other", 1, 60.0),
        ("new", "Other", "Other", 2, 172.0),
    ],
}
CATEGORY_RULES = [
    (1, "new", "102", None, None, "EARLIER"),
    (2, "new", "102", 5, 5, "LATER"),
    (3, "new", "999", 0, None, "NEEDS A TAG"),
]

# Patient 1's units are issued exactly 24 hours apart, then 24 hours and one minute apart.
DAY_1, DAY_2, DAY_3 = (datetime(2021, 2, day, 10) for day in (1, 2, 3))
DAY_4 = datetime(2021, 2, 4, 10, 1)
MARCH = datetime(2021, 3, 6, 10, 1)
RECORDS = [
    (
        "A",
        "1",
        "Eritrosit",
        "2.2.2021 10:00",
        "1.2.2021 10:00 HGB = 10",
        "W",
        "U1",
        DAY_3,
    ),
    (
        "A",
        "1",
        "Eritrosit",
        "3.2.2021 10:00",
        "3.2.2021 10:00 HGB = 11",
        "W",
        "U2",
        DAY_2,
    ),
    (
        "A",
        "1",
        "Eritrosit",
        "4.2.2021 10:01",
        "3.2.2021 10:00 HGB = 11.0",
        None,
        "U3",
        MARCH,
    ),
    ("B", "1", "Eritrosit", "2.2.2021 10:00", "SGPT = 40,5 PT = 12", None, "U1", DAY_2),
    ("B", None, "Plazma", "unknown", None, None, "U2", DAY_2),
]
AUDIT_RULES = [
    (1, "x", ["ritrosit"], "HGB", None, 10.0, 24),
    (2, "x", ["a", "E"], "PT", 41.0, None, None),
]

AUDIT_REPORTS = {
    "transfusion_episodes": [
        ("A", "1", 1, DAY_2, DAY_3, 2, 1),
        ("A", "1", 2, DAY_4, DAY_4, 1, 1),
        ("B", "1", 1, DAY_2, DAY_2, 1, 1),
    ],
    "peak_red_cell_use": [
        ("A", "1", 3, 1, DAY_2, False),
        ("B", "1", 1, 1, DAY_2, False),
    ],
    "history_lab_readings": [
        ("A", "1", "HGB", DAY_1, 10.0, 1),
        ("A", "1", "HGB", DAY_3, 11.0, 2),
        ("B", "1", "PT", None, 40.0, 1),
        ("B", "1", "PT", None, 12.0, 1),
    ],
    "latest_lab_before_issue": [
        ("A", "1", "red_cell", DAY_2, 1, DAY_1, 10.0, "indicated"),
        ("A", "1", "red_cell", DAY_3, 1, DAY_3, 11.0, "off_indication"),
        ("A", "1", "red_cell", DAY_4, 1, DAY_3, 11.0, "stale"),
        ("B", "1", "red_cell", DAY_2, 1, None, None, "no_evidence"),
    ],
    "lab_follow_up_after_issue": [
        ("A", "red_cell", 3, 2, 1, 1, 1.0),
        ("B", "red_cell", 1, 0, 0, 0, None),
    ],
    "evidence_age_bands": [
        *(("A", "red_cell", band, 1, 1 / 3) for band in ("to_6h", "to_24h", "to_48h")),
        ("B", "red_cell", "no_evidence", 1, 1.0),
        ("B", "plasma", "no_evidence", 1, 1.0),
    ],
    "audit_by_rule_table": [
        (1, "x", "A", 2, 0, 1, 3),
        (1, "x", "B", 0, 1, 0, 1),
        (2, "x", "A", 0, 3, 0, 3),
        (2, "x", "B", 1, 1, 0, 2),
    ],
    "reissued_units": [("U1", 2, 2, "A; B", DAY_2, DAY_2)],
    "hospital_delivery_delays": [
        ("A", 3, 1, 1, 1, 0, 1, 30.0),
        ("B", 1, 0, 0, 0, 0, 0, 0.0),
    ],
    "hospital_record_counts": [
        ("A", True, 3, 3, 1, MARCH),
        ("B", False, 2, 1, 1, DAY_2),
        ("C", True, 0, 0, 0, None),
    ],
    "audit_rollup": [
        ("ward", "Ege", "A", "W", 1, 0, 0, 2, 1),
        ("ward", "Ege", "A", None, 1, 0, 1, 1, 1),
        ("ward", None, "B", None, 0, 2, 0, 2, 1),
        ("hospital", "Ege", "A", None, 2, 0, 1, 3, 1),
        ("hospital", None, "B", None, 0, 2, 0, 2, 1),
        ("region", "Ege", None, None, 2, 0, 1, 3, 1),
        ("region", None, None, None, 0, 2, 0, 2, 1),
        ("all", None, None, None, 2, 2, 1, 5, 2),
    ],
    "monthly_audit_trend": [
        ("A", "red_cell", date(2021, 2, 1), 2, 3, 2 / 3, None, 2 / 3),
        ("B", "red_cell", date(2021, 2, 1), 0, 1, 0.0, None, 0.0),
    ],
    "hospital_outliers": [
        ("A", "red_cell", 2, 3, 0.5, 1.5, 0.5 / 0.75**0.5, "usual"),
        ("B", "red_cell", 0, 1, 0.5, 0.5, -1.0, "usual"),
        ("B", "plasma", 0, 1, 0.0, 0.0, 0.0, "usual"),
    ],
    "product_class_coverage": [
        ("Eritrosit", True, False, False, 1, 4, 2),
        ("Plazma", False, False, True, 1, 1, 1),
    ],
    "lab_extraction_gaps": [
        ("A", "HGB", 3, 3, 0, 0, 0),
        ("B", "PT", 1, 1, 1, 1, 1),
        *(("A", lab, 0, 0, 0, 0, 0) for lab in ("PLT", "aPTT", "PT", "INR")),
        *(("B", lab, 0, 0, 0, 0, 0) for lab in ("HGB", "PLT", "aPTT", "INR")),
    ],
    "transfusion_validation": [
        ("B", None, "Plazma", "unknown", "U2", 1, problem)
        for problem in ("no_patient", "bad_issue_time")
    ],
}
EXPECTED = INVOICE_REPORTS | AUDIT_REPORTS


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    tables = {
        "invoice_lines": LINES,
        "category_rules": CATEGORY_RULES,
        "transfusions": RECORDS,
        "hospitals": [("A", "Ege"), ("C", None)],
        "audit_rules": AUDIT_RULES,
    }
    return write_tables(tmp_path_factory.mktemp("example"), tables)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_returns_expected_rows(spark, example_dir, name):
    assert_same_rows(QUERIES[name](spark, example_dir), EXPECTED[name])


def test_daily_presence_handles_open_overlapping_prior_year_and_inverted_stays(
    spark, tmp_path
):
    stays = [
        ("open", "2013-12-30", None),
        ("twice", "2013-12-29", "2013-12-30"),
        ("twice", "2013-12-30", "2013-12-30"),
        ("earlier", "2012-06-01", "2013-01-01"),
        ("backwards", "2013-12-31", "2013-12-29"),
    ]
    lines = [
        make_invoice_line(
            line_id,
            store_code="S",
            customerno=customer,
            enter_date=enter,
            leave_date=leave,
        )
        for line_id, (customer, enter, leave) in enumerate(stays)
    ]
    data_dir = write_tables(tmp_path, {"invoice_lines": lines})
    daily_counts = {(1, 1): 1, (12, 29): 1, (12, 30): 2, (12, 31): 1}
    expected = [("S", date(2013, *day), count) for day, count in daily_counts.items()]
    assert_same_rows(QUERIES["customers_present_by_day"](spark, data_dir), expected)
