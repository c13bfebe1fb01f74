"""CLI commands for manually administering a cell table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.cli.commands import add_command
from tallyworks.operators.cells import CELL_KEY, CellColumn, CellFamily
from tallyworks.sinks.batch_tables import generate_batch_name
from tallyworks.sinks.cell_table import CellTable


def create(spark: SparkSession, table: str, families: list[str]) -> None:
    """Create a table with the given column families if it does not exist."""
    CellTable(spark, table).create_if_absent(families)


def drop(spark: SparkSession, table: str) -> None:
    """Drop a table if it exists."""
    CellTable(spark, table).drop_if_exists()


def compact(spark: SparkSession, table: str) -> None:
    """Compact a table, keeping only the latest version of each cell."""
    CellTable(spark, table).compact()


def put(
    spark: SparkSession,
    table: str,
    row_key: str,
    family: str,
    qualifier: str,
    value: str | None,
) -> None:
    """Upsert a single cell."""
    cell_table = CellTable(spark, table)
    column = CellColumn(family, qualifier)
    next_revision = (F.zeroifnull(F.max("revision")) + 1).alias("revision")
    version_df = cell_table.latest(_row_key_df(spark, row_key), column).agg(
        next_revision, F.localtimestamp().alias("written_at")
    )
    cell_table.put(
        generate_batch_name(),
        version_df.select("*", *column.cell(F.lit(row_key), F.lit(value))),
    )


def delete(
    spark: SparkSession, table: str, row_key: str, family: str, qualifier: str
) -> None:
    """Delete a single cell."""
    put(spark, table, row_key, family, qualifier, None)


def get(
    spark: SparkSession, table: str, row_key: str, family: str, qualifier: str
) -> None:
    """Show a single cell."""
    _show_cells(
        CellTable(spark, table).get(
            _row_key_df(spark, row_key), CellColumn(family, qualifier)
        ),
        1,
    )


def scan(
    spark: SparkSession,
    table: str,
    column: list[str] | None,
    family: str | None,
    rows: int,
) -> None:
    """Show the first cells of a table in key order, optionally filtered to one column family or column."""
    column_filter = (
        CellColumn(*column) if column else CellFamily(family) if family else None
    )
    _show_cells(CellTable(spark, table).scan(column_filter), rows)


def _row_key_df(spark: SparkSession, row_key: str) -> DataFrame:
    return spark.range(1, numPartitions=1).select(F.lit(row_key).alias("row_key"))


def _show_cells(cells_df: DataFrame, rows: int) -> None:
    cells_df.select(*CELL_KEY, "cell_value").orderBy(*CELL_KEY).show(
        rows, truncate=False
    )


def add_commands(subparsers) -> None:
    """Register the `cells` command and its subcommands."""
    parser = subparsers.add_parser(
        "cells", help="Create, change or read a keyed table."
    )
    actions = parser.add_subparsers(required=True, metavar="ACTION")
    cell_args = ("table", "row_key", "family", "qualifier")
    add_command(actions, "create", create, "table").add_argument("families", nargs="+")
    add_command(actions, "drop", drop, "table")
    add_command(actions, "compact", compact, "table")
    add_command(actions, "put", put, *cell_args, "value")
    add_command(actions, "delete", delete, *cell_args)
    add_command(actions, "get", get, *cell_args)
    scan_parser = add_command(actions, "scan", scan, "table")
    filter_group = scan_parser.add_mutually_exclusive_group()
    filter_group.add_argument("--family")
    filter_group.add_argument("--column", nargs=2, metavar=("FAMILY", "QUALIFIER"))
    scan_parser.add_argument(
        "--rows", type=int, default=20, help="how many cells to show (default: 20)"
    )
