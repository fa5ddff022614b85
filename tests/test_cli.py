"""End-to-end CLI tests that run commands on synthetic tables, as a scheduler would."""

import json
import shlex

import pytest

from tallyward.cli import main
from tallyward.rulebook import RulesError
from tests.brute_force import read_csv_records, read_workbook_contents
from tests.support import (
    assert_matches_statement,
    assert_same_rows,
    local_path,
    open_workbook,
    split_header_and_rows,
    run_statement,
    read_table_rows,
    unpack_files,
)


@pytest.fixture
def run(spark, odd_dir, tmp_path, capsys):
    """Run a CLI command and return its stdout. Names in braces are path placeholders."""
    paths = {
        "lines": f"{odd_dir}/invoice_lines.parquet",
        "changes": f"{odd_dir}/invoice_changes.parquet",
        "records": f"{odd_dir}/transfusions.parquet",
        "hospitals": f"{odd_dir}/hospitals.parquet",
        "tmp": tmp_path,
    }

    def run_command(command):
        main([arg.format(**paths) for arg in shlex.split(command)])
        return capsys.readouterr().out.strip()

    return run_command


@pytest.fixture
def other_rules(tmp_path):
    overrides = {
        "invoices": {"fallback_category": "Rest"},
        "audit": {"max_age_hours": 48},
    }
    (tmp_path / "rules.json").write_text(json.dumps(overrides))
    return "--rules {tmp}/rules.json"


def test_rules_command_prints_effective_rules(run, other_rules):
    rules = json.loads(run(f"rules {other_rules}"))
    assert (rules["audit"]["max_age_hours"], rules["invoices"]["component_tag"]) == (
        48,
        "P",
    )


@pytest.mark.parametrize(
    ("line", "message"),
    [
        ("extract --sql anything", "--sql needs --database"),
        ("stream-changes --input {changes}", "the first run needs --lines"),
        (
            "stream-alerts --input {records} --every 1s --snapshot {tmp}/now",
            "not allowed with",
        ),
        ("validate-lines --lines {lines} --rules {tmp}/absent.json", "No such file"),
        (
            "audit-workbooks --input {tmp} --headings --rules {tmp}/rules.json",
            "default limits",
        ),
    ],
)
def test_usage_errors_are_reported_before_writing_output(
    run, other_rules, tmp_path, capsys, line, message
):
    with pytest.raises(SystemExit):
        run(line + " --output {tmp}/out")
    assert message in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_strict_refresh_fails_without_publishing_on_malformed_lines(spark, run):
    command = "refresh-dashboard --parquet {lines} --target strictly --mode create --output {tmp}"
    with pytest.raises(Exception, match="has an unreadable"):
        run(f"{command} --strict")
    assert not spark.catalog.tableExists("strictly")


def test_dashboard_applies_corrections_only_with_original_rules(
    spark, odd_dir, run, other_rules
):
    run("load-dashboard --lines {lines} --output {tmp}/out")
    command = (
        "correct-dashboard --changes {changes} --output {tmp}/out --snapshot {tmp}/now"
    )
    with pytest.raises(RulesError):
        run(f"{command} {other_rules}")
    corrected_df = spark.read.parquet(run(command))
    assert_matches_statement(corrected_df, "dashboard_incremental_refresh", odd_dir)
    with pytest.raises(ValueError, match="several parts"):
        run("published --output {tmp}/out/dashboard")


def test_store_workbooks_apply_custom_rules_and_headings(run, other_rules):
    path = run(
        "store-workbooks --lines {lines} --output {tmp}/out --headings " + other_rules
    )
    header, _ = split_header_and_rows(
        open_workbook(next(local_path(path).glob("*.xlsx")))["sheet1"]
    )
    assert header[:6] == [
        "CUSTOMERNO",
        "SESSION_NO",
        "STATE",
        "GENDER",
        "AGE",
        "STORE CODE",
    ]
    assert header[-3:] == ["PROFESSIONAL", "Rest", "SUPPLEMENT"]


def test_audit_records_writes_all_three_reports(spark, odd_dir, run):
    command = "audit-records --records {records} --hospitals {hospitals} --output {tmp}"
    path = run(f"{command} --headings")
    [summary_path] = local_path(path).glob("summary/*.xlsx")
    header, data = split_header_and_rows(open_workbook(summary_path)["page"])
    assert (header[:2], header[-1]) == (["Hastane", "HGB > 10"], "Toplam Hasta Sayısı")
    expected = run_statement("transfusion_audit", odd_dir)
    assert data == sorted(tuple(row.values()) for row in expected)
    statements = {
        "lab_detail": "transfusion_lab_detail",
        "patients": "patient_transfusion_counts",
    }
    for subdir, statement in statements.items():
        report_df = spark.read.parquet(f"{path}/{subdir}").drop("hospital_folder")
        assert_matches_statement(report_df, statement, odd_dir)


def test_add_delivery_is_idempotent(spark, odd_dir, run):
    command = "add-delivery --records {records} --name all --output {tmp}/out"
    audit_df = spark.read.parquet(run(command + " --snapshot {tmp}/now"))
    assert_matches_statement(audit_df, "monthly_audit", odd_dir)
    assert run(command) == "all was added before"


@pytest.mark.parametrize(
    ("line", "statement"),
    [
        ("stream-lines daily-revenue --input {lines}", "daily_store_revenue"),
        ("stream-changes --input {changes} --lines {lines}", "invoice_changes_merge"),
        ("stream-audit --input {records} --hospitals {hospitals}", "transfusion_audit"),
        ("stream-alerts --input {records} --partitions 2", "audit_alerts"),
    ],
)
def test_stream_rerun_is_idempotent(spark, odd_dir, run, line, statement):
    run(line + " --output {tmp}/out")
    snapshot_path = run(line + " --output {tmp}/out --snapshot {tmp}/now")
    assert_matches_statement(spark.read.parquet(snapshot_path), statement, odd_dir)


def test_stream_restart_rejects_changed_rules(run, other_rules, tmp_path):
    (tmp_path / "inbox").mkdir()
    command = "stream-workbooks --input {tmp}/inbox --output {tmp}/out"
    run(command)
    with pytest.raises(RulesError):
        run(f"{command} {other_rules}")


@pytest.mark.parametrize(
    "line",
    [
        "extract --parquet {hospitals} --no-cutoff",
        "save-query --sql 'SELECT * FROM {{listed}}' --tables listed={hospitals}",
    ],
)
def test_table_without_timestamps_is_exported_in_full(spark, odd_dir, run, line):
    exported_df = spark.read.csv(run(line + " --output {tmp}"), header=True)
    assert exported_df.columns == ["HOSPITAL", "REGION_NAME"]
    assert exported_df.count() == len(read_table_rows(odd_dir, "hospitals"))


def test_ingests_csv_and_xlsx_directories(spark, odd_dir, run, tmp_path):
    unpack_files(odd_dir, "invoice_extracts", tmp_path / "csv")
    loaded_df = spark.read.parquet(
        run("load-extracts --input {tmp}/csv --output {tmp}/lines")
    )
    assert loaded_df.filter("outcome = 'clean'").count() == len(
        read_csv_records(odd_dir)[0]
    )
    restored_path = run("restore-lines --input {tmp}/csv --output {tmp}/restored")
    assert (
        spark.read.parquet(f"{restored_path}/lines").filter("versions > 1").count() > 0
    )
    unpack_files(odd_dir, "hospital_files", tmp_path / "xlsx")
    path = run("load-workbooks --input {tmp}/xlsx --output {tmp}/rows")
    assert_same_rows(
        spark.read.parquet(f"{path}/records"), read_workbook_contents(odd_dir)[1]
    )


@pytest.mark.parametrize(
    ("line", "table", "counted"),
    [
        ("validate-lines --lines {lines}", "invoice_lines", "count(*)"),
        ("validate-records --records {records}", "transfusions", "sum(copies)"),
        (
            "export-pages --parquet {lines} --order line_id",
            "invoice_lines",
            "max(row_in_page)",
        ),
    ],
)
def test_output_accounts_for_every_row(spark, odd_dir, run, line, table, counted):
    output_df = spark.read.parquet(run(line + " --output {tmp}"))
    assert output_df.selectExpr(counted).first()[0] == len(
        read_table_rows(odd_dir, table)
    )


def test_saved_risk_model_scores_records_without_lab_value(spark, odd_dir, run):
    run("train-risk --records {records} --model {tmp}/model")
    path = run("score-risk --records {records} --model {tmp}/model --output {tmp}/out")
    findings = run_statement("transfusion_findings", odd_dir)
    missing_lab_count = sum(row["lab_value"] is None for row in findings)
    assert (
        spark.read.parquet(path).filter("risk BETWEEN 0 AND 1").count()
        == missing_lab_count
    )


def test_saved_category_model_labels_uncategorised_lines(spark, odd_dir, run):
    run("train-categories --lines {lines} --model {tmp}/model")
    path = run(
        "suggest-categories --lines {lines} --model {tmp}/model --output {tmp}/out"
    )
    lines = run_statement("invoice_line_categories", odd_dir)
    assert_same_rows(
        spark.read.parquet(path)
        .filter("suggested_category != 'Other'")
        .select("line_id"),
        [
            (row["line_id"],)
            for row in lines
            if row["is_billable"] and row["category"] == "Other"
        ],
    )
