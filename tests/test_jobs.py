"""End-to-end tests for the batch jobs, including interruptions and reruns."""

import json
import uuid
from collections import defaultdict
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import month, to_date

from tallyward.cli import main
from tallyward.datasets import load_raw_lines, read_table, records
from tallyward.invoices.changes import CHANGE_SCHEMA, LineStore, MergeCounts
from tallyward.invoices.lines import LINE_SCHEMA, TYPED_COLUMNS
from tallyward.invoices.queries import invoice_dashboard
from tallyward.plans import audit_reports, validation
from tallyward.plans.dashboard import IncrementalDashboard, write_store_workbooks
from tallyward.plans.monthly_audit import MonthlyAudit
from tallyward.sources.versions import get_published_path
from tests import made_up
from tests.brute_force import write_workbook_tables
from tests.support import (
    assert_matches_statement,
    assert_same_rows,
    local_path,
    open_workbook,
    collect_tuples,
    split_header_and_rows,
    run_statement,
    stopped_at_commit,
    unpack_files,
)


def test_store_workbooks_match_manifest(spark, odd_dir, tmp_path):
    manifest = write_store_workbooks(invoice_dashboard(spark, odd_dir), tmp_path)
    written = []
    for file in local_path(get_published_path(spark, tmp_path)).glob("*.xlsx"):
        header, data = split_header_and_rows(open_workbook(file)["sheet1"])
        [store] = {row[header.index("store_code")] for row in data}
        revenue = sum(amount or 0.0 for row in data for amount in row[-5:])
        written.append((store, len(data), revenue, file.name))
    assert_same_rows(manifest, written)


def test_merge_returns_counts_and_ignores_stale_changes(spark, tmp_path):
    def make_changes(*rows):
        lines = [
            made_up.make_invoice_line(n, change_id=i, change_type=op, state=str(i))
            for i, n, op in rows
        ]
        return spark.createDataFrame(lines, CHANGE_SCHEMA)

    store = LineStore(spark, tmp_path)
    store.load(
        spark.createDataFrame(
            [made_up.make_invoice_line(n) for n in (1, 2, 3)], LINE_SCHEMA
        )
    )
    first_batch = make_changes((10, 1, "I"), (11, 2, "D"), (12, 4, "U"), (13, 5, "D"))
    assert store.merge(first_batch) == MergeCounts(inserted=1, updated=1, deleted=1)
    assert store.merge(first_batch) == MergeCounts()
    assert store.merge(
        make_changes((5, 2, "U"), (6, 1, "D"), (14, 5, "I"))
    ) == MergeCounts(inserted=1)
    expected = [(1, "10"), (3, None), (4, "12"), (5, "14")]
    assert_same_rows(store.lines().select("line_id", "state"), expected)


def test_incremental_refresh_recomputes_only_affected_customers(
    spark, odd_dir, tmp_path
):
    dashboard = IncrementalDashboard(spark, tmp_path)
    dashboard.load(load_raw_lines(spark, odd_dir))
    changes = read_table(spark, odd_dir, "invoice_changes")
    with stopped_at_commit(dashboard.lines.table):
        dashboard.refresh(changes)
    assert dashboard.refresh(changes).updated > 0
    assert dashboard.refresh(changes) == MergeCounts()
    assert_matches_statement(dashboard.read(), "dashboard_incremental_refresh", odd_dir)
    patches = (
        tmp_path / "dashboard" / name
        for name in dashboard.table.folder.latest()["patches"]
    )
    interrupted_count, retry_count, noop_count = (
        spark.read.parquet(str(patch)).count() for patch in patches
    )
    assert 0 == noop_count < interrupted_count == retry_count < dashboard.read().count()


def test_monthly_audit_applies_each_delivery_exactly_once(spark, odd_dir, tmp_path):
    is_early = month(to_date("received_at")) < 7
    early = records(spark, odd_dir).filter(is_early)
    late = records(spark, odd_dir).filter(~is_early)
    audit = MonthlyAudit(spark, tmp_path)
    with stopped_at_commit(audit.summary):
        audit.add("early", early)
    assert audit.add("late", late) and audit.add("early", early)
    assert not audit.add("late", late)
    assert audit.deliveries() == ["late", "early"]
    assert_matches_statement(audit.read(), "monthly_audit", odd_dir)


def test_every_line_is_either_clean_or_quarantined(spark, odd_dir, tmp_path):
    lines = load_raw_lines(spark, odd_dir)
    result = validation.validate_invoice_lines(lines, tmp_path)
    invalid_ids = {
        row["line_id"] for row in run_statement("invoice_validation", odd_dir)
    }
    typed_rows = [
        tuple(row.values()) for row in run_statement("invoice_typed_lines", odd_dir)
    ]
    assert result.clean.columns == TYPED_COLUMNS
    assert_same_rows(
        result.clean, [row for row in typed_rows if row[0] not in invalid_ids]
    )
    invalid_rows = [row for row in collect_tuples(lines) if row[0] in invalid_ids]
    assert_same_rows(result.quarantine.drop("problems"), invalid_rows)


def test_clean_and_quarantined_records_reconcile_with_input(spark, odd_dir, tmp_path):
    result = validation.validate_transfusions(records(spark, odd_dir), tmp_path)
    quarantined = [
        row
        for *row, count, _ in collect_tuples(result.quarantine)
        for _ in range(count)
    ]
    assert_same_rows(
        collect_tuples(result.clean) + quarantined,
        collect_tuples(records(spark, odd_dir)),
    )


def test_each_hospitals_patient_list_is_sorted_across_its_files(
    spark, odd_dir, tmp_path
):
    audit_reports.write_patient_lists(records(spark, odd_dir), tmp_path)
    partition_dirs = list(
        local_path(get_published_path(spark, tmp_path)).glob("hospital_folder=*")
    )
    assert (
        len(partition_dirs)
        == records(spark, odd_dir).select("hospital").distinct().count()
    )
    for partition_dir in partition_dirs:
        files = sorted(partition_dir.glob("*.parquet"))
        rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        counts = [row["transfusions"] for row in rows]
        assert len({row["hospital"] for row in rows}) == 1
        assert counts == sorted(counts, reverse=True)


def test_workbook_audit_writes_all_three_reports(spark, data_dir, tmp_path):
    input_dir = unpack_files(data_dir, "hospital_files", tmp_path / "in")
    audit = audit_reports.audit_workbooks(spark, input_dir, tmp_path / "out")
    reference_dir = write_workbook_tables(data_dir, tmp_path)
    assert_matches_statement(audit.summary, "transfusion_audit", reference_dir)
    [summary_file] = local_path(audit.path).glob("summary/*.xlsx")
    expected_summary = audit.summary.columns, sorted(collect_tuples(audit.summary))
    assert (
        split_header_and_rows(open_workbook(summary_file)["page"]) == expected_summary
    )

    labs = ["hgb", "plt", "aptt", "pt", "inr"]
    expected_reports = {row[0]: defaultdict(list) for row in expected_summary[1]}
    for row in run_statement("transfusion_lab_detail", reference_dir):
        expected_reports[row["hospital"]]["detail"].append(
            [row["history"], *map(row.get, labs)]
        )
    for row in run_statement("patient_transfusion_counts", reference_dir):
        expected_reports[row["hospital"]]["patients"].append(
            (row["patient_id"], float(row["transfusions"]))
        )
    assert audit.files.count() == len(expected_reports)
    for hospital, file_name in audit.files.collect():
        sheets = open_workbook(local_path(audit.path) / "hospitals" / file_name)
        header, detail = split_header_and_rows(sheets["lab detail"])
        assert header[-5:] == labs
        actual = [[row[header.index("Geçmiş")], *row[-5:]] for row in detail]
        assert_same_rows(actual, expected_reports[hospital]["detail"])
        ranked = sorted(
            expected_reports[hospital]["patients"], key=lambda row: (-row[1], row[0])
        )
        assert split_header_and_rows(sheets["patients"]) == (
            ["patient_id", "transfusions"],
            ranked,
        )


def test_lab_detail_preserves_hospital_specific_columns(spark, tmp_path, capsys):
    header = [*made_up.SHEET_HEADER[:4], "Not"]
    wide_row = ["1", "Plazma", "3.2.2021 10:00", "INR = 1.2", "=x", "untitled"]
    rows = [header, wide_row, ["2", "", "?"]]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "sivas.xlsx").write_bytes(
        made_up.make_workbook(made_up.make_text_rows_xml(rows))
    )
    main(["audit-workbooks", f"--input={tmp_path}/in", f"--output={tmp_path}/out"])
    [file] = local_path(capsys.readouterr().out.strip()).glob("hospitals/sivas-*.xlsx")
    output_header, detail = split_header_and_rows(open_workbook(file)["lab detail"])
    assert output_header == [*header, None, "hgb", "plt", "aptt", "pt", "inr"]
    assert detail == [
        (
            "1",
            "Plazma",
            datetime(2021, 2, 3, 10),
            "INR = 1.2",
            "=x",
            "untitled",
            *[None] * 4,
            1.2,
        ),
        ("2", None, "?", *[None] * 8),
    ]


def test_headings_flag_applies_auditor_headers_to_hospital_report(
    spark, tmp_path, capsys
):
    rows = [made_up.SHEET_HEADER[:4], ["1", "Plazma", "3.2.2021 10:00", "INR = 1.2"]]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "sivas.xlsx").write_bytes(
        made_up.make_workbook(made_up.make_text_rows_xml(rows))
    )
    main(
        [
            "audit-workbooks",
            f"--input={tmp_path}/in",
            f"--output={tmp_path}/out",
            "--headings",
        ]
    )
    [file] = local_path(capsys.readouterr().out.strip()).glob("hospitals/*.xlsx")
    sheets = open_workbook(file)
    assert sheets["lab detail"][1][-3:] == ["aPTT Değer", "PT Değer", "INR Değer"]
    assert split_header_and_rows(sheets["patients"]) == (
        ["Dosya No", "Transfüzyon Sayısı"],
        [("1", 1)],
    )
