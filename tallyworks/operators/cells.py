"""Sparse wide-column tables stored as one row per cell: `row_key`, `col_family`, `qualifier`, `cell_value`."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.ranking import get_latest_per_key
from tallyworks.operators.validation import mark_invalid

CELL_KEY = ("row_key", "col_family", "qualifier")
PUT, DELETE = "put", "delete"


class CellFamily(NamedTuple):
    """A column family in a wide-column table."""

    family: str

    def matches(self) -> Column:
        """Return a predicate matching the cells in this column family."""
        return F.col("col_family") == self.family


class CellColumn(NamedTuple):
    """A column in a wide-column table, identified by `family:qualifier`."""

    family: str
    qualifier: str

    def matches(self) -> Column:
        """Return a predicate matching the cells in this column."""
        return (F.col("col_family") == self.family) & (
            F.col("qualifier") == self.qualifier
        )

    def cell(self, row_key: Column, value: Column) -> list[Column]:
        """Build the select expressions for a cell in this column with the given `row_key` and `value`."""
        return [
            row_key.alias("row_key"),
            F.lit(self.family).alias("col_family"),
            F.lit(self.qualifier).alias("qualifier"),
            value.alias("cell_value"),
        ]


def get_latest_values(versions: DataFrame, column: CellColumn) -> DataFrame:
    """Return the latest `cell_value` and `written_at` of `column` for each `row_key`."""
    column_versions = versions.where(column.matches()).select(
        "row_key", "cell_value", "written_at"
    )
    return get_latest_per_key(column_versions, ["row_key"], ["written_at"])


def validate_mutations(mutations: DataFrame, families: Sequence[str]) -> DataFrame:
    """Add a rejection `reason` to mutations that are invalid for a table with the given column families."""
    op = F.col("op")
    return mark_invalid(
        mutations,
        no_row_key=F.col("row_key").isNull() | (F.col("row_key") == ""),
        unknown_family=F.col("col_family").isNull()
        | ~F.col("col_family").isin(*families),
        no_qualifier=F.col("qualifier").isNull(),
        unknown_op=op.isNull() | ~op.isin(PUT, DELETE),
        no_value=(op == PUT) & F.col("cell_value").isNull(),
    )


def to_cell_versions(mutations: DataFrame) -> DataFrame:
    """Convert valid mutations to cell versions: `mutation_id` becomes `revision`, and deletes get a null value."""
    value = F.when(F.col("op") == PUT, F.col("cell_value"))
    return mutations.select(
        *CELL_KEY, value.alias("cell_value"), F.col("mutation_id").alias("revision")
    )
