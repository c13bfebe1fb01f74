"""Command-line interface. Each module registers its subcommands and their handler functions."""

import argparse
from collections.abc import Sequence

from tallyworks.cli import batch, cells, streams
from tallyworks.operators.validation import BadLineError
from tallyworks.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="tallyworks", description="Log, table and stream analytics on PySpark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in (batch, streams, cells):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Exit with a short error message if the output exists, a table is missing or a line is invalid."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    handler = options.pop("run")
    try:
        handler(build_session(f"tallyworks {command}"), **options)
    except (FileExistsError, FileNotFoundError, BadLineError) as error:
        parser.exit(1, f"tallyworks: {error}\n")
