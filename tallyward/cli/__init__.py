"""CLI entry point. Run with ``python -m tallyward <job> ...`` or through ``spark-submit``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from tallyward.cli import audit, extracts, invoices, models, reports, streams
from tallyward.cli.options import UsageError
from tallyward.cli.reports import ready_made_queries

__all__ = ["main", "ready_made_queries"]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its result, usually the output path."""
    parser = argparse.ArgumentParser(prog="tallyward")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for module in (extracts, invoices, audit, streams, models, reports):
        for command in module.COMMANDS:
            help_text = command.run.__doc__
            subparser = subparsers.add_parser(
                command.name, help=help_text, description=help_text
            )
            subparser.set_defaults(run=command.run)
            for add_option in command.options:
                add_option(subparser)
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyward").setLevel(logging.INFO)
    try:
        print(arguments.run(arguments))
    except UsageError as error:
        parser.error(str(error))
