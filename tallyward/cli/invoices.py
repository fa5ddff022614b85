"""Commands that check invoice lines, and build and hand out the customer dashboard."""

from __future__ import annotations

import json
from dataclasses import asdict

from tallyward.cli.options import (
    CUTOFF,
    HEADINGS,
    LINES,
    OUTPUT,
    RULES,
    SNAPSHOT,
    SOURCE,
    Arguments,
    Command,
    option,
    parquet,
    save,
    session,
    source,
)
from tallyward.invoices.dashboard import customer_dashboard, dashboard_headings
from tallyward.invoices.lines import prepare_lines
from tallyward.plans.dashboard import (
    IncrementalDashboard,
    refresh_dashboard,
    write_store_workbooks,
)
from tallyward.plans.validation import validate_invoice_lines
from tallyward.sources.catalog import MODES, PublishedTable
from tallyward.sources.versions import published


def _validate(arguments: Arguments) -> str:
    """Split invoice lines into a clean, typed table and a quarantine."""
    validate_invoice_lines(
        parquet(arguments.lines), arguments.output, arguments.rules.invoices
    )
    return published(session(), arguments.output)


def _refresh(arguments: Arguments) -> str:
    """Extract the lines, compute the customer dashboard and publish it."""
    refresh = refresh_dashboard(
        session(),
        source(arguments),
        PublishedTable(arguments.target, f"{arguments.output}/table"),
        arguments.output,
        cutoff=arguments.cutoff,
        operation=arguments.operation,
        mode=arguments.mode,
        rules=arguments.rules.invoices,
        strict=arguments.strict,
        headings=_headings(arguments),
    )
    return refresh.report.path


def _load(arguments: Arguments) -> str:
    """Store the lines and their dashboard, for later corrections to be applied to."""
    dashboard = IncrementalDashboard(
        session(), arguments.output, arguments.rules.invoices
    )
    dashboard.load(parquet(arguments.lines))
    return (
        save(dashboard.read(), arguments.snapshot)
        if arguments.snapshot
        else arguments.output
    )


def _correct(arguments: Arguments) -> str:
    """Apply corrections to a loaded dashboard, redoing only the customers they touch."""
    dashboard = IncrementalDashboard(
        session(), arguments.output, arguments.rules.invoices
    )
    counts = json.dumps(asdict(dashboard.refresh(parquet(arguments.changes))))
    return save(dashboard.read(), arguments.snapshot) if arguments.snapshot else counts


def _store_workbooks(arguments: Arguments) -> str:
    """Write the customer dashboard as one workbook per store."""
    rules = arguments.rules.invoices
    dashboard = customer_dashboard(
        prepare_lines(parquet(arguments.lines), rules), rules
    )
    write_store_workbooks(dashboard, arguments.output, rules, _headings(arguments))
    return published(session(), arguments.output)


def _headings(arguments: Arguments) -> dict[str, str] | None:
    return dashboard_headings(arguments.rules.invoices) if arguments.headings else None


_REFRESH = (
    option("--target", "catalog table to publish", required=True),
    option("--mode", "whether the table is new", choices=MODES, default="update"),
    option("--operation", "label of the business that the lines belong to"),
    option("--strict", "stop at an unreadable number or time", action="store_true"),
)
_CHANGES = option("--changes", "Parquet table of corrections", required=True)

COMMANDS = (
    Command("validate-lines", _validate, [LINES, RULES, OUTPUT]),
    Command(
        "refresh-dashboard",
        _refresh,
        [SOURCE, CUTOFF, *_REFRESH, RULES, HEADINGS, OUTPUT],
    ),
    Command("load-dashboard", _load, [LINES, RULES, OUTPUT, SNAPSHOT]),
    Command("correct-dashboard", _correct, [_CHANGES, RULES, OUTPUT, SNAPSHOT]),
    Command("store-workbooks", _store_workbooks, [LINES, RULES, HEADINGS, OUTPUT]),
)
