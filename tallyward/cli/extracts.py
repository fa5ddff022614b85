"""Commands that move rows between databases, CSV files and spreadsheets."""

from __future__ import annotations

import json

from tallyward.cli.options import (
    CUTOFF,
    DATABASE_HELP,
    OUTPUT,
    SOURCE,
    Arguments,
    Command,
    database_file,
    option,
    parquet,
    session,
    source,
)
from tallyward.plans.exports import export_pages, export_workbooks, replace_report_table
from tallyward.plans.extracts import (
    MonthlyExtract,
    extract_csv,
    load_csv_extracts,
    restore_lines,
    save_query_as_csv,
)
from tallyward.sources.tables import read_source
from tallyward.sources.versions import published
from tallyward.sources.workbooks import NUMBER_DIGITS, SHEET_DATA_ROWS


def _extract(arguments: Arguments) -> str:
    """Save the lines after the cutoff as CSV."""
    cutoff = None if arguments.no_cutoff else arguments.cutoff
    return extract_csv(session(), source(arguments), arguments.output, cutoff).path


def _save_query(arguments: Arguments) -> str:
    """Save the whole result of any query as CSV."""
    tables = {name: parquet(path) for name, path in arguments.tables}
    origin = arguments.database or tables
    sql = arguments.sql
    return save_query_as_csv(
        session(), origin, sql, arguments.output, arguments.split_by
    ).path


def _extract_monthly(arguments: Arguments) -> str:
    """Add newly posted lines to folders by booking month."""
    extract = MonthlyExtract(session(), arguments.output, arguments.cutoff)
    extract.run(source(arguments), arguments.steps)
    return json.dumps(extract.table.progress())


def _load_extracts(arguments: Arguments) -> str:
    """Load a folder of staged CSV extracts, setting broken records aside."""
    load_csv_extracts(session(), arguments.input, arguments.output)
    return published(session(), arguments.output)


def _restore_lines(arguments: Arguments) -> str:
    """Rebuild one table of lines from overlapping staged extracts, keeping the newest versions."""
    restore_lines(session(), arguments.input, arguments.output)
    return published(session(), arguments.output)


def _export_workbooks(arguments: Arguments) -> str:
    """Write a result of any size as spreadsheet pages."""
    rows, order = source(arguments), arguments.order
    layout = {
        "page_size": arguments.page_size,
        "number_digits": arguments.number_digits,
    }
    return export_workbooks(session(), rows, order, arguments.output, **layout).path


def _export_pages(arguments: Arguments) -> str:
    """Write a result of any size as Parquet pages."""
    rows, order = source(arguments), arguments.order
    export_pages(session(), rows, order, arguments.output, arguments.page_size)
    return published(session(), arguments.output)


def _replace_table(arguments: Arguments) -> str:
    """Replace a reporting database's table; lines that do not fit go to the output folder."""
    lines = read_source(session(), source(arguments))
    database = arguments.target_database
    table = arguments.target
    widths = dict(arguments.text_widths)
    set_aside = replace_report_table(lines, database, table, arguments.output, widths)
    return f"{table} replaced, {set_aside.count()} lines set aside"


def _text_width(setting: str) -> tuple[str, int]:
    column, width = setting.split("=")
    return column.upper(), int(width)


def _named_path(setting: str) -> tuple[str, str]:
    name, path = setting.split("=", 1)
    return name, path


_NO_CUTOFF = option(
    "--no-cutoff", "take every row, with or without a time", action="store_true"
)
_QUERY = (
    option("--sql", "the query; it names each of --tables in braces", required=True),
    option(
        "--tables",
        "Parquet tables, as NAME=PATH",
        type=_named_path,
        nargs="+",
        default=(),
    ),
    option("--database", f"run the query there: {DATABASE_HELP}", type=database_file),
    option("--split-by", "whole-number column by which connections share the result"),
)
_DIGITS = option(
    "--number-digits", "longer numbers become text", type=int, default=NUMBER_DIGITS
)
_STEPS = option("--steps", "commit the backlog in these parts", type=int, default=1)
_INPUT = option("--input", "folder of .csv files", required=True)
_PAGING = (
    option("--order", "columns that order the rows", nargs="+", required=True),
    option("--page-size", "rows on a full page", type=int, default=SHEET_DATA_ROWS),
)
_TARGET = (
    option("--target", "table to replace, as SCHEMA.NAME", required=True),
    option("--target-database", DATABASE_HELP, type=database_file, required=True),
    option(
        "--text-widths",
        "sizes, as COLUMN=WIDTH",
        type=_text_width,
        nargs="+",
        default=(),
    ),
)

COMMANDS = (
    Command("extract", _extract, [SOURCE, CUTOFF, _NO_CUTOFF, OUTPUT]),
    Command("save-query", _save_query, [*_QUERY, OUTPUT]),
    Command("extract-monthly", _extract_monthly, [SOURCE, CUTOFF, _STEPS, OUTPUT]),
    Command("load-extracts", _load_extracts, [_INPUT, OUTPUT]),
    Command("restore-lines", _restore_lines, [_INPUT, OUTPUT]),
    Command("export-workbooks", _export_workbooks, [SOURCE, *_PAGING, _DIGITS, OUTPUT]),
    Command("export-pages", _export_pages, [SOURCE, *_PAGING, OUTPUT]),
    Command("replace-table", _replace_table, [SOURCE, *_TARGET, OUTPUT]),
)
