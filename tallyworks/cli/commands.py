"""Turning a function into a command."""

import argparse
import inspect
from collections.abc import Callable

from tallyworks.sinks.console import MAX_DISPLAY_ROWS, RowLimit


def summary(documented: object) -> str:
    """The first line of a docstring."""
    return inspect.getdoc(documented).splitlines()[0]


def add_command(
    commands, name: str, run: Callable, *positionals: str
) -> argparse.ArgumentParser:
    """Add a command that calls `run` with the session and with the parsed arguments as keywords."""
    parser = commands.add_parser(
        name,
        help=summary(run),
        description=inspect.getdoc(run),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.set_defaults(run=run)
    for positional in positionals:
        parser.add_argument(positional)
    return parser


def row_limit(text: str) -> RowLimit:
    """A number of rows, or all."""
    return text if text == "all" else int(text)


def add_rows_option(parser, flag: str, what: str, **settings) -> None:
    """Add an option that prints `what`, and may say how much of it."""
    explanation = (
        f"print {what}: {MAX_DISPLAY_ROWS} rows, or the given number, or 'all'"
    )
    parser.add_argument(
        flag,
        nargs="?",
        const=MAX_DISPLAY_ROWS,
        type=row_limit,
        metavar="ROWS",
        help=explanation,
        **settings,
    )
