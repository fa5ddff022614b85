"""Tests that each streaming job matches the batch result after recovering from a mid-batch failure."""

import os

import pytest
from pyspark.sql.functions import isnotnull

from tallyward.datasets import hospitals, load_raw_lines, read_table, records
from tallyward.invoices.changes import CHANGE_SCHEMA
from tallyward.invoices.lines import LINE_SCHEMA
from tallyward.streaming import invoices, transfusions
from tallyward.streaming.jobs import read_parquet_stream
from tallyward.transfusions.findings import RECORD_SCHEMA
from tests import made_up
from tests.brute_force import read_workbook_contents, write_workbook_tables
from tests.support import (
    assert_matches_statement,
    assert_same_rows,
    stopped_at_commit,
    read_table_rows,
)


@pytest.fixture
def feed(spark, tmp_path):
    def run_with_restart(job, df, schema, last_table, committed=False):
        """Run three micro-batches, interrupting the second at its last commit and replaying it."""
        input_dir = str(tmp_path / "inbox")
        df.repartition(3).write.parquet(input_dir)
        with stopped_at_commit(last_table, after=1, committed=committed):
            job.catch_up(
                read_parquet_stream(spark, input_dir, schema, files_per_batch=1)
            )
        job.catch_up(read_parquet_stream(spark, input_dir, schema, files_per_batch=1))
        return job.read()

    return run_with_restart


@pytest.mark.parametrize("committed", [False, True])
def test_dashboard(spark, odd_dir, tmp_path, feed, committed):
    job = invoices.LiveDashboard(spark, tmp_path)
    result = feed(
        job, load_raw_lines(spark, odd_dir), LINE_SCHEMA, job.dashboard, committed
    )
    assert_matches_statement(result, "invoice_dashboard", odd_dir)


def test_unbundled_lines(spark, odd_dir, tmp_path, feed):
    job = invoices.LiveUnbundledLines(spark, tmp_path)
    result = feed(job, load_raw_lines(spark, odd_dir), LINE_SCHEMA, job.allocated)
    assert_matches_statement(result, "invoice_unbundle", odd_dir)


def test_daily_revenue(spark, odd_dir, tmp_path, feed):
    job = invoices.LiveDailyRevenue(spark, tmp_path)
    result = feed(
        job, load_raw_lines(spark, odd_dir), LINE_SCHEMA, job.days, committed=True
    )
    assert_matches_statement(result, "daily_store_revenue", odd_dir)


def test_line_changes(spark, odd_dir, tmp_path, feed):
    job = invoices.LiveLineStore(spark, tmp_path)
    job.store.load(load_raw_lines(spark, odd_dir))
    changes = read_table(spark, odd_dir, "invoice_changes")
    result = feed(job, changes, CHANGE_SCHEMA, job.store.table, committed=True)
    assert_matches_statement(result, "invoice_changes_merge", odd_dir)


@pytest.mark.parametrize("committed", [False, True])
def test_audit(spark, odd_dir, tmp_path, feed, committed):
    job = transfusions.LiveAudit(spark, tmp_path, hospitals(spark, odd_dir))
    result = feed(job, records(spark, odd_dir), RECORD_SCHEMA, job.summary, committed)
    assert_matches_statement(result, "transfusion_audit", odd_dir)
    assert "RocksDB" in (tmp_path / "checkpoint/offsets/0").read_text()


@pytest.mark.parametrize("committed", [False, True])
def test_alerts(spark, odd_dir, tmp_path, feed, committed):
    job = transfusions.LiveAlerts(spark, tmp_path)
    result = feed(job, records(spark, odd_dir), RECORD_SCHEMA, job.log, committed)
    assert_matches_statement(result, "audit_alerts", odd_dir)
    assert "RocksDB" in (tmp_path / "checkpoint/offsets/0").read_text()


def test_out_of_order_workbooks_are_ingested_exactly_once(spark, odd_dir, tmp_path):
    files = read_table_rows(odd_dir, "hospital_files")
    files.sort(key=lambda file: file["modified_at"], reverse=True)
    input_dir = tmp_path / "inbox"
    job = transfusions.WorkbookIntake(spark, tmp_path / "job")
    input_dir.mkdir()

    def write_and_ingest(batch_files):
        for file in batch_files:
            (input_dir / file["file_name"]).write_bytes(file["file_bytes"])
            os.utime(
                input_dir / file["file_name"], (0, file["modified_at"].timestamp())
            )
        job.catch_up(transfusions.read_workbook_stream(spark, str(input_dir)))

    write_and_ingest(files[:-2])
    with stopped_at_commit(job.summary):
        write_and_ingest(files[-2:])
    write_and_ingest([])

    reference_dir = made_up.write_tables(
        tmp_path / "delivered", {"hospital_files": files}
    )
    inventory, rows = read_workbook_contents(reference_dir)
    assert_matches_statement(
        job.read(), "transfusion_audit", write_workbook_tables(reference_dir, tmp_path)
    )
    assert_same_rows(job.detail.read().drop("hgb", "plt", "aptt", "pt", "inr"), rows)
    assert_same_rows(
        job.rejected.read().filter(isnotnull("reason")).select("file_name"),
        [(name,) for name, _, status, *_ in inventory if status != "ok"],
    )
