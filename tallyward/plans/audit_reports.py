"""Jobs that build and write audit reports from hospital transfusion records."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc,
    col,
    concat,
    desc,
    lit,
    transform,
    when,
)

from tallyward.functions.labs import lab_value
from tallyward.functions.times import read_time
from tallyward.operators.ordering import paginate
from tallyward.plans.validation import ValidationResult
from tallyward.sources import workbooks, xlsx
from tallyward.sources.folders import distribute_files, list_files
from tallyward.sources.tables import write_by_group, write_parquet
from tallyward.sources.versions import replacing
from tallyward.transfusions import sheets as hospital_sheets
from tallyward.transfusions.audit import hospital_audit, patient_counts, rank_patients
from tallyward.transfusions.findings import lab_detail
from tallyward.transfusions.rules import DEFAULT_RULES, AuditRules
from tallyward.workspace import materialize


@dataclass(frozen=True)
class WorkbookAudit:
    """Audit result: output path, summary, report file name per hospital and rejected files."""

    path: str
    summary: DataFrame
    files: DataFrame
    rejected: DataFrame


def audit_workbooks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    rules: AuditRules = DEFAULT_RULES,
    headings: workbooks.Headings = None,
) -> WorkbookAudit:
    """Audit a directory with one workbook per hospital, replacing the reports in ``output_dir``.

    * ``hospitals/``: a workbook per hospital with the sheets ``lab detail`` and ``patients``;
    * ``summary/``: the audit counts of all hospitals, as a workbook;
    * ``rejected/``: a table of the files that could not be audited, with the reason.
    """
    sheets = _materialize_sheets(spark, input_dir)
    records = hospital_sheets.extract_sheet_records(sheets)
    hospitals = hospital_sheets.build_file_inventory(sheets).filter(
        hospital_sheets.is_auditable()
    )
    summary = materialize(hospital_audit(records, hospitals, rules))
    lab_sheets = _build_lab_detail_sheets(sheets, rules, headings)
    report_sheets = lab_sheets.unionByName(
        _build_patient_sheets(records, hospitals, headings)
    )
    file_name = workbooks.group_file_name(col("hospital")).alias("file_name")
    with replacing(spark, output_dir) as path:
        workbooks.write_sheets(
            report_sheets.select("*", file_name), f"{path}/hospitals"
        )
        _write_summary(summary, f"{path}/summary", headings)
        rejected = write_parquet(
            hospital_sheets.get_rejected_files(sheets), f"{path}/rejected"
        )
    return WorkbookAudit(path, summary, summary.select("hospital", file_name), rejected)


def audit_records(
    records: DataFrame,
    hospitals: DataFrame,
    output_dir: str,
    rules: AuditRules = DEFAULT_RULES,
    headings: workbooks.Headings = None,
) -> str:
    """Audit a table of records, replace the reports in ``output_dir`` and return their path.

    ``summary/`` is a workbook. A hospital's records can exceed the worksheet row limit, so
    ``lab_detail/`` and ``patients/`` are Parquet tables partitioned by hospital.
    """
    ranked = rank_patients(patient_counts(records))
    with replacing(records.sparkSession, output_dir) as path:
        write_by_group(lab_detail(records, rules), f"{path}/lab_detail", "hospital")
        write_by_group(ranked, f"{path}/patients", "hospital", _patient_sort_order())
        _write_summary(
            hospital_audit(records, hospitals, rules), f"{path}/summary", headings
        )
    return path


def load_workbooks(
    spark: SparkSession, input_dir: str, output_dir: str
) -> ValidationResult:
    """Load all workbook rows into one Parquet table and list the rejected files in another."""
    sheets = _materialize_sheets(spark, input_dir)
    with replacing(spark, output_dir) as path:
        return ValidationResult(
            write_parquet(
                hospital_sheets.extract_sheet_records(sheets), f"{path}/records"
            ),
            write_parquet(
                hospital_sheets.get_rejected_files(sheets), f"{path}/rejected"
            ),
        )


def write_lab_detail(
    records: DataFrame, output_dir: str, rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """Write and return all records with their lab values, partitioned by hospital."""
    with replacing(records.sparkSession, output_dir) as path:
        return write_by_group(lab_detail(records, rules), path, "hospital")


def write_patient_lists(records: DataFrame, output_dir: str) -> DataFrame:
    """Write each hospital's patients by descending transfusion count and return the rows."""
    ranked = rank_patients(patient_counts(records))
    with replacing(records.sparkSession, output_dir) as path:
        return write_by_group(ranked, path, "hospital", _patient_sort_order())


def _materialize_sheets(spark: SparkSession, path: str) -> DataFrame:
    files = distribute_files(
        spark, list_files(spark, path, hospital_sheets.WORKBOOK_SUFFIXES)
    )
    return materialize(hospital_sheets.read_sheets(files))


def _patient_sort_order() -> list[Column]:
    return [desc("transfusions"), asc("patient_id")]


def _write_summary(
    summary: DataFrame, output_dir: str, headings: workbooks.Headings
) -> None:
    pages = paginate(summary, ["hospital"], workbooks.SHEET_DATA_ROWS)
    workbooks.write_page_workbooks(pages, output_dir, headings)


def _build_lab_detail_sheets(
    sheets: DataFrame, rules: AuditRules, headings: workbooks.Headings
) -> DataFrame:
    """Append lab values to the source columns and convert parseable issue times to date cells."""
    is_header = col("row_no") == 1
    issued_at = col("issued_at")

    def with_issue_cell(col_name: str, replacement: Column) -> Column:
        def replace_cell(cell: Column, index: Column) -> Column:
            return when(index == col("issue_index"), replacement).otherwise(cell)

        return when(issued_at.isNull(), col(col_name)).otherwise(
            transform(col_name, replace_cell)
        )

    values = array(
        *(lab_value(col("history"), lab).cast("string") for lab in rules.labs)
    )
    titles = workbooks.column_titles([lab.lower() for lab in rules.labs], headings)
    lab_texts = when(is_header, titles).otherwise(values)
    lab_types = array_repeat(
        when(is_header, xlsx.TEXT).otherwise(xlsx.NUMBER), len(rules.labs)
    )
    extracted_cols = {
        "history": hospital_sheets.record_cell("history"),
        "issued_at": read_time(hospital_sheets.record_cell("issued_at")),
        "issue_index": hospital_sheets.header_index("issued_at"),
    }
    return (
        sheets.filter(hospital_sheets.is_auditable())
        .withColumns(extracted_cols)
        .select(
            "hospital",
            "row_no",
            concat(with_issue_cell("texts", issued_at.cast("string")), lab_texts).alias(
                "texts"
            ),
            concat(with_issue_cell("kinds", lit(xlsx.TIME)), lab_types).alias("kinds"),
        )
        .withColumns({"sheet_no": lit(1), "sheet_name": lit("lab detail")})
    )


def _build_patient_sheets(
    records: DataFrame, hospitals: DataFrame, headings: workbooks.Headings
) -> DataFrame:
    """Build each hospital's ``patients`` sheet, ordered by descending transfusion count.

    A hospital's patients come from a single input sheet, which bounds the window partition size.
    """
    counts = patient_counts(records)
    sheet_schema = counts.drop("hospital").schema
    row_number = F.row_number().over(
        Window.partitionBy("hospital").orderBy(*_patient_sort_order())
    )
    return (
        hospitals.select(
            "hospital", *workbooks.header_row(sheet_schema.names, headings)
        )
        .unionByName(
            counts.select("hospital", *workbooks.data_row(row_number, sheet_schema))
        )
        .withColumns({"sheet_no": lit(2), "sheet_name": lit("patients")})
    )
