"""Commands that run the ready-made queries, and that show rules and output folders."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyward.cli.options import (
    OUTPUT,
    RULES,
    Arguments,
    Command,
    option,
    save,
    session,
)
from tallyward.invoices import queries as invoice_queries
from tallyward.models import queries as model_queries
from tallyward.plans import queries as job_queries
from tallyward.rulebook import as_json
from tallyward.sources.versions import published, superseded
from tallyward.transfusions import queries as transfusion_queries


def ready_made_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """All queries over a folder of Parquet tables, by name."""
    return {
        name: query
        for module in (invoice_queries, transfusion_queries, job_queries, model_queries)
        for name, query in vars(module).items()
        if inspect.isfunction(query) and query.__module__ == module.__name__
    }


def _list(arguments: Arguments) -> str:
    """List the ready-made queries."""
    queries = ready_made_queries().items()
    return "\n".join(
        f"{name:32}{query.__doc__.splitlines()[0]}" for name, query in queries
    )


def _query(arguments: Arguments) -> str:
    """Run a ready-made query and save its result as Parquet."""
    return save(
        ready_made_queries()[arguments.name](session(), arguments.data),
        arguments.output,
    )


def _rules(arguments: Arguments) -> str:
    """Print all business rules, in the form that --rules reads."""
    return as_json(arguments.rules)


def _published(arguments: Arguments) -> str:
    """Show where an output folder's current files are."""
    return published(session(), arguments.output)


def _superseded(arguments: Arguments) -> str:
    """List an output folder's earlier versions, which can be removed."""
    return "\n".join(superseded(session(), arguments.output))


_NAME = option(
    "name", "a name that list shows", choices=ready_made_queries(), metavar="NAME"
)
_DATA = option("--data", "folder of <table>.parquet", required=True)

COMMANDS = (
    Command("list", _list),
    Command("query", _query, [_NAME, _DATA, OUTPUT]),
    Command("rules", _rules, [RULES]),
    Command("published", _published, [OUTPUT]),
    Command("superseded", _superseded, [OUTPUT]),
)
