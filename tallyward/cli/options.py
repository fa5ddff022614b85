"""The options that several commands share, and what they stand for."""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyward.plans import extracts
from tallyward.rulebook import Rulebook, read_rulebook
from tallyward.session import cluster_session
from tallyward.sources.database import Database, DatabaseQuery
from tallyward.sources.tables import Source
from tallyward.sources.versions import replacing

Arguments = argparse.Namespace
Option = Callable[[argparse.ArgumentParser], object]

DATABASE_HELP = (
    "JSON file with the JDBC url, options such as user and password, and connections"
)


class UsageError(ValueError):
    """The options of a command do not fit together."""


class Command(NamedTuple):
    """A job of the command line. The docstring of ``run`` is its help; its result is printed."""

    name: str
    run: Callable[[Arguments], str]
    options: Sequence[Option] = ()


def option(name: str, purpose: str, **settings: Any) -> Option:
    """An option with its help text; ``settings`` are those of ``argparse``."""
    return lambda parser: parser.add_argument(name, help=purpose, **settings)


def database_file(path: str) -> Database:
    """Connection settings come from a file, so that no password shows in the process list."""
    return Database(**json.loads(Path(path).read_text(encoding="utf-8")))


def _rules_file(path: str) -> Rulebook:
    try:
        return read_rulebook(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _add_source(parser: argparse.ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--parquet", help="read this Parquet file or folder")
    source.add_argument("--table", help="read this catalog table")
    source.add_argument("--sql", help="read the result of this query from --database")
    parser.add_argument("--database", type=database_file, help=DATABASE_HELP)
    parser.add_argument(
        "--split-by", default="LINE_ID", help="key for sharing out --sql"
    )


SOURCE: Option = _add_source
OUTPUT = option("--output", "folder for the job's files", required=True)
SNAPSHOT = option("--snapshot", "also save the current result here, as plain Parquet")
HEADINGS = option(
    "--headings", "title the columns as their readers know them", action="store_true"
)
RULES = option(
    "--rules", "JSON file with rules to change", type=_rules_file, default=Rulebook()
)
CUTOFF = option(
    "--cutoff",
    "take the lines booked after this time",
    type=datetime.fromisoformat,
    default=extracts.CUTOFF,
)
LINES = option("--lines", "Parquet table of raw invoice lines", required=True)
RECORDS = option("--records", "Parquet table of transfusion records", required=True)
HOSPITALS = option(
    "--hospitals", "Parquet table of the hospitals that report", required=True
)


def session() -> SparkSession:
    """The running session, or a new one."""
    return SparkSession.getActiveSession() or cluster_session()


def parquet(path: str) -> DataFrame:
    """The table that an option names."""
    return session().read.parquet(path)


def source(arguments: Arguments) -> Source:
    """What the ``SOURCE`` options name."""
    if not arguments.sql:
        return arguments.table or parquet(arguments.parquet)
    if not arguments.database:
        raise UsageError("--sql needs --database")
    return DatabaseQuery(arguments.database, arguments.sql, arguments.split_by or None)


def save(rows: DataFrame, output: str) -> str:
    """Publish rows in ``output`` as Parquet files that any tool can read, and return their path."""
    with replacing(rows.sparkSession, output) as path:
        rows.write.parquet(path)
    return path
