"""Commands that check and audit the hospitals' transfusion records."""

from __future__ import annotations

from tallyward.cli.options import (
    HEADINGS,
    HOSPITALS,
    OUTPUT,
    RECORDS,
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
from tallyward.plans.audit_reports import audit_records, audit_workbooks, load_workbooks
from tallyward.plans.monthly_audit import MonthlyAudit
from tallyward.plans.validation import validate_transfusions
from tallyward.sources.versions import published
from tallyward.transfusions.rules import DEFAULT_RULES
from tallyward.transfusions.sheets import REPORT_HEADINGS


def _validate(arguments: Arguments) -> str:
    """Split transfusion records into a clean table and a quarantine."""
    validate_transfusions(parquet(arguments.records), arguments.output)
    return published(session(), arguments.output)


def _load_workbooks(arguments: Arguments) -> str:
    """Stack the rows of a folder of hospital workbooks into one table."""
    load_workbooks(session(), arguments.input, arguments.output)
    return published(session(), arguments.output)


def _audit_workbooks(arguments: Arguments) -> str:
    """Audit the transfusions in a folder of hospital workbooks."""
    rules = arguments.rules.audit
    headings = _headings(arguments)
    return audit_workbooks(
        session(), arguments.input, arguments.output, rules, headings
    ).path


def _audit_records(arguments: Arguments) -> str:
    """Audit the transfusions in a table of records."""
    rules = arguments.rules.audit
    headings = _headings(arguments)
    records = parquet(arguments.records)
    hospitals = parquet(arguments.hospitals)
    return audit_records(records, hospitals, arguments.output, rules, headings)


def _add_delivery(arguments: Arguments) -> str:
    """Take a delivery of records into the stored monthly audit, unless it is already there."""
    audit = MonthlyAudit(session(), arguments.output, arguments.rules.audit)
    is_new = audit.add(arguments.name, parquet(arguments.records))
    outcome = (
        f"{arguments.name} added" if is_new else f"{arguments.name} was added before"
    )
    return save(audit.read(), arguments.snapshot) if arguments.snapshot else outcome


def _headings(arguments: Arguments) -> dict[str, str] | None:
    if arguments.headings and arguments.rules.audit != DEFAULT_RULES:
        raise UsageError(
            "--headings name the default limits, so they need the default audit rules"
        )
    return REPORT_HEADINGS if arguments.headings else None


_INPUT = option("--input", "folder with one workbook per hospital", required=True)
_NAME = option("--name", "name by which the delivery is recognised", required=True)

COMMANDS = (
    Command("validate-records", _validate, [RECORDS, OUTPUT]),
    Command("load-workbooks", _load_workbooks, [_INPUT, OUTPUT]),
    Command("audit-workbooks", _audit_workbooks, [_INPUT, RULES, HEADINGS, OUTPUT]),
    Command(
        "audit-records", _audit_records, [RECORDS, HOSPITALS, RULES, HEADINGS, OUTPUT]
    ),
    Command("add-delivery", _add_delivery, [RECORDS, _NAME, RULES, OUTPUT, SNAPSHOT]),
)
