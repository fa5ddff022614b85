"""Ingest transfusion records from workbooks, one per hospital and named after it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    get,
    isnotnull,
    lit,
    regexp_replace,
    size,
    when,
)

from tallyward.functions.times import read_time
from tallyward.sources.workbooks import SUFFIX, read_first_sheets
from tallyward.transfusions.rules import LABS

# Maps transfusion record columns to sheet headers. The last two are optional.
HEADERS = {
    "patient_id": "Dosya No",
    "product": "Kan Ürünü Cinsi",
    "issued_at": "Çıkış Tarihi",
    "history": "Geçmiş",
    "ward": "Servis",
    "unit_no": "Ünite No",
}
REQUIRED_HEADERS = [
    HEADERS[name] for name in ("patient_id", "product", "issued_at", "history")
]
# Turkish column headings for the auditors' reports. They hard-code the default thresholds.
REPORT_HEADINGS = {
    "hospital": "Hastane",
    "patient_id": HEADERS["patient_id"],
    "transfusions": "Transfüzyon Sayısı",
    **{lab.lower(): f"{lab} Değer" for lab in LABS},
    "red_cell_off_indication": "HGB > 10",
    "red_cell_no_evidence": "Kanıtsız ES Sayı",
    "red_cell_stale": "Son 24s Kanıtsız ES",
    "red_cell_total": "Toplam ES Sayısı",
    "platelet_off_indication": "PLT > 100.000",
    "platelet_no_evidence": "Kanıtsız PLT Sayı",
    "platelet_stale": "Son 24s Kanıtsız PLT",
    "platelet_total": "Toplam PLT Trans.",
    "plasma_off_indication": "INR < 1,5",
    "plasma_no_evidence": "Kanıtsız TDP Sayı",
    "plasma_stale": "Son 24s Kanıtsız TDP",
    "plasma_total": "Top TDP Trans.",
    "all_off_indication": "Toplam End. Dışı",
    "all_no_evidence": "Toplam Kanıtsız",
    "all_stale": "Toplam Son 24s Kanıtsız",
    "all_total": "Toplam Transfüzyon",
    "patients": "Toplam Hasta Sayısı",
}
LEGACY_SUFFIX = ".xls"
WORKBOOK_SUFFIXES = (SUFFIX, LEGACY_SUFFIX)


def read_sheets(files: DataFrame, headers_only: bool = False) -> DataFrame:
    """Parse the first sheet of each file, adding its ``hospital`` and ``status`` to every row.

    The status is ``legacy``, ``ignored``, ``unreadable``, ``missing_columns`` or ``ok``, and
    ``reason`` explains any status other than ``ok``. An invalid file never fails the job.
    """
    file_name = col("file_name")
    missing_headers = array_except(lit(REQUIRED_HEADERS), "header")
    rejection_rules = {
        "legacy": (
            file_name.endswith(LEGACY_SUFFIX),
            lit(f"save the workbook as {SUFFIX}"),
        ),
        "ignored": (
            ~file_name.endswith(SUFFIX),
            lit(f"the name does not end in {SUFFIX}"),
        ),
        "unreadable": (isnotnull("error"), col("error")),
        "missing_columns": (
            size(missing_headers) > 0,
            concat(lit("row 1 lacks "), array_join(missing_headers, ", ")),
        ),
    }
    statuses = (
        when(condition, status) for status, (condition, _) in rejection_rules.items()
    )
    reasons = (
        when(condition, reason) for condition, reason in rejection_rules.values()
    )
    is_workbook = file_name.endswith(SUFFIX) | file_name.endswith(LEGACY_SUFFIX)
    return read_first_sheets(files, headers_only).withColumns(
        {
            "hospital": when(is_workbook, regexp_replace(file_name, r"\.xlsx?\z", "")),
            "status": coalesce(*statuses, lit("ok")),
            "reason": coalesce(*reasons),
        }
    )


def is_auditable() -> Column:
    """Return whether a row belongs to a valid workbook.

    Applies to the output of :func:`read_sheets` and :func:`build_file_inventory`.
    """
    return col("status") == "ok"


def build_file_inventory(sheets: DataFrame) -> DataFrame:
    """Return each file's hospital, status, size, data row count (if valid) and rejection reason."""
    data_row_count = when(is_auditable(), col("data_rows")).alias("data_rows")
    return sheets.filter(col("row_no") == 1).select(
        "file_name", "hospital", "status", "size_bytes", data_row_count, "reason"
    )


def get_rejected_files(sheets: DataFrame) -> DataFrame:
    """Return the files that cannot be audited, with the rejection reason."""
    return build_file_inventory(sheets).filter(~is_auditable()).drop("data_rows")


def header_index(column_name: str) -> Column:
    """Return the zero-based index of the first header for a record column, or -1 if absent."""
    return array_position("header", HEADERS[column_name]).cast("int") - 1


def record_cell(column_name: str) -> Column:
    """Return a sheet row's cell text for the given record column."""
    return get("texts", header_index(column_name))


def extract_sheet_records(sheets: DataFrame) -> DataFrame:
    """Extract the data rows of all valid workbooks into one DataFrame of records."""
    return (
        sheets.filter(is_auditable() & (col("row_no") > 1))
        .select(
            "hospital",
            "sheet_row",
            *(record_cell(name).alias(name) for name in HEADERS),
        )
        .withColumn("issued_at", read_time(col("issued_at")))
    )
