"""Commands that keep a stored table current from the files that arrive in a folder.

Without ``--every`` a command takes up what has arrived and ends, which suits a scheduler. Either
way it resumes where the last run with the same ``--output`` stopped.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame

from tallyward.cli.options import (
    HOSPITALS,
    OUTPUT,
    RULES,
    SNAPSHOT,
    Arguments,
    Command,
    UsageError,
    option,
    parquet,
    save,
    session,
)
from tallyward.invoices.changes import CHANGE_SCHEMA
from tallyward.invoices.lines import LINE_SCHEMA
from tallyward.streaming import invoices, transfusions
from tallyward.streaming.jobs import StreamJob, watch_parquet
from tallyward.transfusions.findings import RECORD_SCHEMA

_LINE_JOBS = {
    "dashboard": invoices.LiveDashboard,
    "unbundled": invoices.LiveUnbundledLines,
    "daily-revenue": invoices.LiveDailyRevenue,
}


def _lines(arguments: Arguments) -> str:
    """Keep the dashboard, the allocated lines or the daily revenue current from invoice lines."""
    job = _LINE_JOBS[arguments.table](
        session(), arguments.output, arguments.rules.invoices
    )
    return _run(job, watch_parquet(session(), arguments.input, LINE_SCHEMA), arguments)


def _changes(arguments: Arguments) -> str:
    """Keep a stored copy of the invoice lines current from a feed of corrections."""
    job = invoices.LiveLineStore(session(), arguments.output)
    if not job.store.table.exists():
        if not arguments.lines:
            raise UsageError("the first run needs --lines")
        job.store.load(parquet(arguments.lines))
    return _run(
        job, watch_parquet(session(), arguments.input, CHANGE_SCHEMA), arguments
    )


def _audit(arguments: Arguments) -> str:
    """Keep the audit summary current from transfusion records."""
    hospitals = parquet(arguments.hospitals)
    job = transfusions.LiveAudit(
        session(), arguments.output, hospitals, arguments.rules.audit
    )
    return _run(
        job, watch_parquet(session(), arguments.input, RECORD_SCHEMA), arguments
    )


def _alerts(arguments: Arguments) -> str:
    """Log one alert per patient, product class, day and reason as doubtful records arrive."""
    job = transfusions.LiveAlerts(session(), arguments.output, arguments.rules.audit)
    return _run(
        job, watch_parquet(session(), arguments.input, RECORD_SCHEMA), arguments
    )


def _workbooks(arguments: Arguments) -> str:
    """Audit each hospital's workbook once as it arrives."""
    job = transfusions.WorkbookIntake(
        session(), arguments.output, arguments.rules.audit
    )
    return _run(
        job, transfusions.watch_workbooks(session(), arguments.input), arguments
    )


def _run(job: StreamJob, stream: DataFrame, arguments: Arguments) -> str:
    job.start(stream, arguments.every, arguments.partitions).awaitTermination()
    return (
        save(job.read(), arguments.snapshot) if arguments.snapshot else arguments.output
    )


def _add_stream(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--input", required=True, help="folder in which the files arrive"
    )
    parser.add_argument("--partitions", type=int, help="shuffle width of a batch")
    ending = parser.add_mutually_exclusive_group()
    ending.add_argument(
        "--every", help="keep running, with a batch at this interval: '1 minute'"
    )
    SNAPSHOT(ending)


_TABLE = option("table", "the table to keep", choices=_LINE_JOBS)
_FIRST_LINES = option(
    "--lines", "Parquet table of the lines to begin with, read by the first run"
)

COMMANDS = (
    Command("stream-lines", _lines, [_TABLE, _add_stream, RULES, OUTPUT]),
    Command("stream-changes", _changes, [_add_stream, _FIRST_LINES, OUTPUT]),
    Command("stream-audit", _audit, [_add_stream, HOSPITALS, RULES, OUTPUT]),
    Command("stream-alerts", _alerts, [_add_stream, RULES, OUTPUT]),
    Command("stream-workbooks", _workbooks, [_add_stream, RULES, OUTPUT]),
)
