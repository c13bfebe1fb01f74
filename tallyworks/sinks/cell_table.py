"""A persistent wide-column table with DataFrame-based put, delete, get and scan operations."""

import re
from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks import filesystem
from tallyworks.operators.cells import CELL_KEY, CellColumn, CellFamily
from tallyworks.operators.pruning import build_key_range_filter
from tallyworks.operators.ranking import get_latest_per_key, with_row_number
from tallyworks.operators.skew import join_lookup
from tallyworks.sinks.batch_tables import BatchName, SummaryTable
from tallyworks.sources.tables import CELL_SCHEMA
from tallyworks.workspace import materialize

_VERSION_ORDER = ("revision", "written_at")
_FAMILIES, _DROPPED = "_FAMILIES.", "_DROPPED"


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return get_latest_per_key(versions, CELL_KEY, _VERSION_ORDER)


def _drop_tombstones(latest_versions: DataFrame) -> DataFrame:
    return latest_versions.where(F.col("cell_value").isNotNull())


class CellTable:
    """A table of versioned cells whose column families are fixed at creation.

    A cell's latest version is the one with the highest `revision`, with ties broken by the latest `written_at`;
    nulls rank lowest. A delete is stored as a tombstone (a version with a null value), so a late-arriving older
    put cannot undo it.

    Each creation starts a new `edition=<n>` directory. Dropping the table marks that edition as dropped and, as
    with an external table, leaves file cleanup to the storage owner.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _last_marker(self) -> str | None:
        """Return the latest edition's marker file, whose name lists the column families."""
        return max(
            filesystem.glob(self.spark, f"{self.path}/edition=*/{_FAMILIES}*"),
            default=None,
        )

    def _open_edition(self) -> tuple[str, list[str]]:
        edition_path, _, families = (self._last_marker() or "").rpartition(
            f"/{_FAMILIES}"
        )
        if not edition_path or filesystem.exists(
            self.spark, f"{edition_path}/{_DROPPED}"
        ):
            raise FileNotFoundError(f"there is no table at {self.path}")
        return edition_path, families.split(".")

    def _stored(self) -> SummaryTable:
        return SummaryTable(
            self.spark,
            self._open_edition()[0],
            f"{CELL_SCHEMA}, revision bigint",
            _get_latest_versions,
            "row_key",
        )

    def exists(self) -> bool:
        """Return True if the table has been created and not dropped since."""
        try:
            self._open_edition()
        except FileNotFoundError:
            return False
        return True

    def families(self) -> list[str]:
        """Return the column family names."""
        return self._open_edition()[1]

    def create_if_absent(self, families: Sequence[str]) -> Self:
        """Create an empty table if none exists. An existing table keeps its families and cells."""
        if not families or not all(
            re.fullmatch(r"[\w-]+", family) for family in families
        ):
            raise ValueError(
                f"a table needs families named with letters, digits, '_' and '-', not {families!r}"
            )
        if not self.exists():
            last_marker = self._last_marker()
            edition = (
                int(last_marker.split("/")[-2].removeprefix("edition=")) + 1
                if last_marker
                else 1
            )
            filesystem.touch(
                self.spark,
                f"{self.path}/edition={edition:09d}/{_FAMILIES}{'.'.join(families)}",
            )
        return self

    def drop_if_exists(self) -> Self:
        """Drop the table if it exists."""
        if self.exists():
            filesystem.touch(self.spark, f"{self._open_edition()[0]}/{_DROPPED}")
        return self

    def load(self, batch: BatchName, cells: DataFrame) -> bool:
        """Bulk load existing cell versions unchanged, unless the batch is already committed. Return True if written.

        `cells` must have a `revision` or `written_at` column.
        """
        missing_columns = [name for name in _VERSION_ORDER if name not in cells.columns]
        if len(missing_columns) == len(_VERSION_ORDER):
            raise ValueError("cells need a revision or a written_at")
        return self._stored().append(
            batch, cells.withColumns(dict.fromkeys(missing_columns, F.lit(None)))
        )

    def put(self, batch: BatchName, cells: DataFrame) -> bool:
        """Write new cell versions like `load`, but fail the whole batch on an unknown column family."""
        family = F.col("col_family")
        unknown_family_error = F.raise_error(
            F.concat_ws(" ", F.lit("unknown column family"), family)
        )
        validated_family = F.when(family.isin(self.families()), family).otherwise(
            unknown_family_error
        )
        return self.load(batch, cells.withColumn("col_family", validated_family))

    def delete(self, batch: BatchName, cells: DataFrame) -> bool:
        """Write tombstones that supersede all versions of `cells` before the given `revision` or `written_at`."""
        return self.put(batch, cells.withColumn("cell_value", F.lit(None)))

    def latest(self, row_keys: DataFrame, column: CellColumn) -> DataFrame:
        """Return the latest version of `column` for each given `row_key`, including tombstones.

        Files are sorted by row key, so only the Parquet pages around these keys are read.
        """
        table = self._stored()
        versions = table.partials().where(column.matches())
        if not table.is_empty():
            versions = versions.where(
                build_key_range_filter(row_keys, F.col("row_key"))
            )
        return _get_latest_versions(
            versions.join(row_keys.select("row_key").distinct(), "row_key", "left_semi")
        )

    def get(self, row_keys: DataFrame, column: CellColumn) -> DataFrame:
        """Return the current cell in `column` for each given `row_key`, excluding tombstones."""
        return _drop_tombstones(self.latest(row_keys, column))

    def deciding(self, selector: CellColumn | CellFamily | None = None) -> DataFrame:
        """Return the latest version of each cell, including tombstones, optionally for one column or family."""
        versions = self._stored().partials()
        return _get_latest_versions(
            versions.where(selector.matches()) if selector else versions
        )

    def scan(self, selector: CellColumn | CellFamily | None = None) -> DataFrame:
        """Return all current cells, optionally for one column or family."""
        return _drop_tombstones(self.deciding(selector))

    def scan_family(self, family: str) -> DataFrame:
        """Return a family's cells across all qualifiers, with the 1-based dense rank of the row key as `row_place`."""
        cells = materialize(
            self.scan(CellFamily(family)).select(*CELL_KEY, "cell_value"), "family"
        )
        row_numbers = with_row_number(
            cells.select("col_family", "row_key").distinct(),
            "col_family",
            ["row_key"],
            "number",
        )
        numbered_cells = join_lookup(
            cells, row_numbers.drop("col_family"), ["row_key"], spread="qualifier"
        )
        return numbered_cells.select(
            (F.col("number") + 1).alias("row_place"), *cells.columns
        )

    def history(self, batch: BatchName = "*") -> DataFrame:
        """Read the versions written by one batch or all batches, with the batch name in a `batch` column."""
        return self._stored().history(batch)

    def compact(self) -> None:
        """Compact the table to the latest version of each cell."""
        self._stored().compact()
