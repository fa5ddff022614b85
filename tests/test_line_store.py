"""Tests that LineStore shuffles lines only when necessary."""

from tallyward.invoices import changes
from tallyward.invoices.lines import LINE_SCHEMA
from tests.made_up import make_invoice_line
from tests.support import assert_same_rows, logged_tasks


def test_presorted_lines_load_without_shuffle_or_sort(spark, tmp_path):
    lines = spark.createDataFrame(
        [make_invoice_line(n) for n in range(400)], LINE_SCHEMA
    )
    store = changes.LineStore(spark, tmp_path / "lines", range_lines=20)
    with logged_tasks(spark, tmp_path) as tasks:
        store.load(lines)
    assert sum(task.shuffled_rows for task in tasks) < 100
    assert max(task.memory_bytes for task in tasks if task.written_rows) == 0
    assert_same_rows(store.lines().select("line_id"), [(n,) for n in range(400)])


def test_unsorted_lines_are_repartitioned_by_range(spark, tmp_path):
    lines = spark.createDataFrame(
        [make_invoice_line(n * 37 % 400) for n in range(400)], LINE_SCHEMA
    )
    store = changes.LineStore(spark, tmp_path, range_lines=20)
    store.load(lines)
    assert len(store.lines().inputFiles()) == 20
    assert_same_rows(store.lines().select("line_id"), [(n,) for n in range(400)])
