"""Test that validation streams invoice lines to the clean and quarantine tables."""

from tallyward.invoices.lines import LINE_SCHEMA
from tallyward.plans.validation import validate_invoice_lines
from tests.made_up import make_invoice_line
from tests.support import assert_same_rows, logged_tasks


def test_validates_lines_without_buffering_in_memory(spark, tmp_path):
    common_fields = {"customerno": "1", "date_tag": "20130301", "price_tag": "1"}
    rows = [
        make_invoice_line(n, **common_fields, revenue="5" if n % 2 else None)
        for n in range(40)
    ]
    with logged_tasks(spark, tmp_path) as tasks:
        result = validate_invoice_lines(
            spark.createDataFrame(rows, LINE_SCHEMA), tmp_path / "out"
        )
    assert max(task.memory_bytes for task in tasks) == 0
    assert_same_rows(result.clean.select("line_id"), [(n,) for n in range(1, 40, 2)])
    assert_same_rows(
        result.quarantine.select("line_id"), [(n,) for n in range(0, 40, 2)]
    )
