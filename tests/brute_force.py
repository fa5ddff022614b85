"""Pure Python reference implementations of logic that SQL cannot express."""

from __future__ import annotations

import csv
import io
import re
from datetime import datetime
from pathlib import Path

from tallyward.invoices.lines import LINE_COLUMNS
from tests.made_up import SHEET_HEADER, write_tables
from tests.support import open_workbook, read_table_rows


def parse_timestamp(text: str | None) -> datetime | None:
    pattern = r"(\d{4}-\d\d-\d\d|\d\d?\.\d\d?\.\d{4})( \d\d?:\d\d(:\d\d)?)?"
    if text is None or not re.fullmatch(pattern, text.strip(" "), re.ASCII):
        return None
    fields = [int(field) for field in re.findall(r"\d+", text)]
    try:
        return datetime(*(fields if "-" in text else [*fields[2::-1], *fields[3:]]))
    except ValueError:
        return None


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for row, source_char in enumerate(source, 1):
        previous_costs, costs = costs, [row]
        for column, target_char in enumerate(target):
            substitution_cost = previous_costs[column] + (source_char != target_char)
            costs.append(
                min(
                    substitution_cost, previous_costs[column + 1] + 1, costs[column] + 1
                )
            )
    return costs[-1]


def read_csv_records(data_dir: str) -> tuple[list[tuple], list[str]]:
    """Return the staged extracts' valid records and the file name of each malformed record."""
    valid_records, malformed_file_names = [], []
    for file in read_table_rows(data_dir, "invoice_extracts"):
        name, text = file["file_name"], file["csv_text"]
        if not name.endswith(".csv"):
            continue
        # The appended sentinel parses as its own record unless a quote is unterminated.
        *rows, last_row = filter(
            None, csv.reader(io.StringIO(f"{text}\nend", newline=""))
        )
        header, *records = rows or [[]]
        malformed_file_names += [name] * (
            len(re.findall(r"[^\r\n]+", '"'.join(["", *last_row]))) - 1
        )
        for record in records:
            if len(record) == len(header):
                fields = dict(zip(header, record))
                valid_records.append(
                    (
                        name,
                        *(
                            fields.get(column.upper()) or None
                            for column in LINE_COLUMNS
                        ),
                    )
                )
            else:
                malformed_file_names.append(name)
    return valid_records, malformed_file_names


def read_workbook_contents(data_dir: str) -> tuple[list[tuple], list[tuple]]:
    """Return the hospital file inventory and the records from the valid workbooks."""
    inventory, records = [], []
    for file in read_table_rows(data_dir, "hospital_files"):
        name = file["file_name"]
        content = file["file_bytes"]
        hospital, _, suffix = name.rpartition(".")
        status, rows = (
            _read_first_sheet(content) if suffix == "xlsx" else ("ignored", None)
        )
        status = "legacy" if suffix == "xls" else status
        hospital = None if status == "ignored" else hospital
        data_row_count = None if rows is None else len(rows)
        inventory.append((name, hospital, status, len(content), data_row_count))
        records += [(hospital, *row) for row in rows or []]
    return inventory, records


def write_workbook_tables(data_dir: str, output_dir: Path) -> str:
    """Write ``transfusions`` and ``hospitals`` from valid workbooks and return their directory."""
    inventory, records = read_workbook_contents(data_dir)
    transfusions = [
        (
            hospital,
            patient_id,
            product,
            issued_at and str(issued_at),
            *rest,
            datetime(2022, 1, 1),
        )
        for hospital, _, patient_id, product, issued_at, *rest in records
    ]
    hospitals = [
        (hospital, None) for _, hospital, status, *_ in inventory if status == "ok"
    ]
    return write_tables(
        output_dir / "stacked", {"transfusions": transfusions, "hospitals": hospitals}
    )


def _read_first_sheet(content: bytes) -> tuple[str, list[tuple] | None]:
    try:
        rows = next(iter(open_workbook(content).values()))
    except Exception:
        return "unreadable", None
    header = rows.pop(1, [])
    if not set(SHEET_HEADER[:4]) <= set(header):
        return "missing_columns", None

    def parse_cell(row: list, column_name: str) -> object:
        cell = (
            dict(enumerate(row)).get(header.index(column_name))
            if column_name in header
            else None
        )
        if column_name == "Çıkış Tarihi" and not isinstance(cell, datetime):
            return parse_timestamp(cell) if isinstance(cell, str) else None
        return f"{cell:.0f}" if isinstance(cell, float) else cell or None

    return "ok", [
        (row_number, *(parse_cell(row, column_name) for column_name in SHEET_HEADER))
        for row_number, row in rows.items()
        if any(cell not in (None, "") for cell in row)
    ]
