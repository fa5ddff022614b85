"""Tests that recomputing sessions shuffles their lines once and skips unaffected sessions."""

from functools import partial

import pytest
from pyspark.sql.functions import concat, lit, sha2

from tallyward.invoices.lines import LINE_SCHEMA
from tallyward.operators import joins
from tallyward.sources.stored import StoredTable
from tallyward.streaming import invoices
from tests.made_up import make_invoice_line
from tests.support import assert_same_rows, logged_tasks, collect_tuples


@pytest.mark.parametrize("limit", [0, joins.BROADCAST_THRESHOLD_BYTES])
def test_upserts_only_affected_sessions(spark, tmp_path, monkeypatch, limit):
    def make_sale_line(line_id, day, code, revenue, **overrides):
        return make_invoice_line(
            line_id, date_tag=day, main_category_code=code, revenue=revenue, **overrides
        )

    monkeypatch.setattr(
        invoices, "narrow_down", partial(joins.narrow_down, broadcast_bytes=limit)
    )
    early = [
        make_sale_line(n, f"2013030{n}", "102", "4", payment_tag="P") for n in (1, 2)
    ]
    job = invoices.LiveUnbundledLines(spark, tmp_path)
    for batch_id, rows in enumerate(
        [early, [make_sale_line(3, "20130301", "147", "6")]]
    ):
        job.apply(spark.createDataFrame(rows, LINE_SCHEMA), batch_id)
    (patch,) = job.allocated.folder.latest()["patches"]
    upserted = spark.read.parquet(str(tmp_path / "allocated" / patch))
    assert_same_rows(upserted.select("line_id"), [(1,), (3,)])
    assert_same_rows(
        job.read().select("line_id", "session_no", "allocated_revenue"),
        [(1, "nan20130301", 6.0), (2, "nan20130302", None), (3, "nan20130301", 6.0)],
    )


def test_read_does_not_shuffle_rows_from_latest_upsert(spark, tmp_path, configure):
    def make_rows(count, version):
        return spark.range(count).withColumn(
            "value", sha2(concat("id", lit(version)), 512)
        )

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table = StoredTable(spark, tmp_path / "table", key=["id"])
    for count, version in [(10, "a"), (20, "b"), (5_000, "c")]:
        table.upsert(make_rows(count, version))
    with logged_tasks(spark, tmp_path) as tasks:
        assert_same_rows(table.read(), collect_tuples(make_rows(5_000, "c")))
    assert 0 < sum(task.shuffled_bytes for task in tasks) < 5_000 * 40
