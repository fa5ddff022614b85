"""Tests that the live dashboard's per-session state holds only values that late lines can change."""

from functools import partial

import pytest

from tallyward.invoices.dashboard import build_customer_dashboard
from tallyward.invoices.lines import LINE_SCHEMA, prepare_lines
from tallyward.operators import joins
from tallyward.streaming import invoices
from tests.made_up import make_invoice_line
from tests.support import assert_same_rows, collect_tuples


def make_sale_line(line_id, day, code, revenue, **overrides):
    session = {"customerno": "1", "date_tag": day}
    return make_invoice_line(
        line_id, **session, main_category_code=code, revenue=revenue, **overrides
    )


def test_session_state_stores_only_bundle_and_component_sums(spark, tmp_path):
    rows = [
        make_sale_line(1, "20130301", "102", "5", state="A"),
        make_sale_line(2, "20130302", "147", "7", state="B"),
    ]
    job = invoices.LiveDashboard(spark, tmp_path)
    job.apply(spark.createDataFrame(rows, LINE_SCHEMA), 0)
    summaries = job.summaries.read()
    assert_same_rows(summaries.select("date_tag"), [("20130302",)])
    assert not [
        name for name, data_type in summaries.dtypes if data_type.startswith("struct")
    ]
    assert_same_rows(job.read().select("state", "supplement"), [("A", 5.0)])


@pytest.mark.parametrize("limit", [0, joins.BROADCAST_THRESHOLD_BYTES])
def test_late_lines_update_only_affected_sessions(spark, tmp_path, monkeypatch, limit):
    monkeypatch.setattr(
        invoices, "narrow_down", partial(joins.narrow_down, broadcast_bytes=limit)
    )
    early = [
        make_sale_line(5, "20130301", "102", "3", payment_tag="P", state="later"),
        make_sale_line(6, "20130301", "147", "10"),
        make_sale_line(7, "20130302", "113", "4", payment_tag="P"),
        make_sale_line(8, "20130302", "147", "9"),
        make_sale_line(9, None, "103", "2", payment_tag="P"),
        make_sale_line(10, None, "147", "6"),
    ]
    late = [
        make_sale_line(1, "20130301", "106", "4", payment_tag="P", state="earlier"),
        make_sale_line(2, None, "103", "-2", payment_tag="P"),
    ]
    job = invoices.LiveDashboard(spark, tmp_path)
    for batch_id, rows in enumerate([early, late]):
        job.apply(spark.createDataFrame(rows, LINE_SCHEMA), batch_id)
    all_lines = prepare_lines(spark.createDataFrame(early + late, LINE_SCHEMA))
    assert collect_tuples(job.read()) == collect_tuples(
        build_customer_dashboard(all_lines)
    )
