"""The blog table and its mutations (puts and deletes), which are applied in `mutation_id` order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.cells import (
    CELL_KEY,
    CellColumn,
    to_cell_versions,
    validate_mutations,
)
from tallyworks.operators.ordered import (
    OrderedScan,
    prepare_ordered_scan,
    previous_non_null,
    sum_after,
)
from tallyworks.operators.ranking import get_latest_per_key
from tallyworks.operators.validation import filter_valid, filter_invalid
from tallyworks.sinks.batch_tables import BatchTable, generate_batch_name
from tallyworks.sinks.cell_table import CellTable
from tallyworks.sinks.quarantine import REJECTED_MUTATION_SCHEMA
from tallyworks.workspace import materialize

# Column families and known columns. The misspellings match the stored data.
FAMILIES = ("artitle", "author")
COLUMNS = {
    "title_english": CellColumn("artitle", "engish"),
    "title_chinese": CellColumn("artitle", "chinese"),
    "body": CellColumn("artitle", "body"),
    "state": CellColumn("artitle", "state"),
    "author_name": CellColumn("author", "name"),
}


def open_blog_table(
    spark: SparkSession, path: str, initial_cells: DataFrame
) -> CellTable:
    """Open the blog table at `path`, creating it and loading `initial_cells` if it does not exist."""
    table = CellTable(spark, path).create_if_absent(FAMILIES)
    table.load("initial", initial_cells)
    return table


def get_latest_mutations(mutations: DataFrame) -> DataFrame:
    """Return the highest-id mutation per cell, formatted for `CellTable.put`. Expects valid mutations."""
    return get_latest_per_key(to_cell_versions(mutations), CELL_KEY, ["revision"])


def merge_mutations(
    table: CellTable, mutations: DataFrame, quarantine_path: str
) -> None:
    """Apply mutations that may be out of order or already applied, writing rejected ones to `quarantine_path`."""
    validated = validate_mutations(mutations, table.families())
    quarantine_table = BatchTable(
        table.spark, quarantine_path, REJECTED_MUTATION_SCHEMA
    )
    quarantine_table.append_new(filter_invalid(validated).distinct(), ["mutation_id"])
    table.put(generate_batch_name(), get_latest_mutations(filter_valid(validated)))


def pivot_cells(cells: DataFrame) -> DataFrame:
    """Pivot to one row per post, with the known columns (null if missing) and a count of `other_cells`."""
    values = {
        name: F.when(column.matches(), F.col("cell_value"))
        for name, column in COLUMNS.items()
    }
    return cells.groupBy("row_key").agg(
        *(F.max(value).alias(name) for name, value in values.items()),
        F.count_if(F.coalesce(*values.values()).isNull()).alias("other_cells"),
    )


def _build_cell_timeline(
    cells: DataFrame, mutations: DataFrame, **extra_columns: Column
) -> OrderedScan:
    """Build an ordered scan of each cell's initial value followed by its deduplicated valid mutations.

    `extra_columns` are added to every event. Deletes have a null value.
    """
    initial = cells.select(
        *CELL_KEY,
        "cell_value",
        F.lit(0).alias("revision"),
        F.lit(False).alias("mutated"),
    )
    changes = to_cell_versions(
        filter_valid(validate_mutations(mutations, FAMILIES))
    ).distinct()
    events = initial.unionByName(changes.withColumn("mutated", F.lit(True)))
    return prepare_ordered_scan(
        materialize(events, "cell-events").withColumns(extra_columns),
        CELL_KEY,
        ["mutated", "revision"],
    )


def build_change_feed(cells: DataFrame, mutations: DataFrame) -> DataFrame:
    """Return each valid mutation's effect on its cell, with the old and new values."""
    old_value = F.col("before.cell_value")
    new_value = F.col("cell_value")
    effect = (
        F.when(old_value.eqNullSafe(new_value), "none")
        .when(old_value.isNull(), "insert")
        .when(new_value.isNull(), "delete")
        .otherwise("update")
    )
    # Wrap the value in a struct so that `previous_non_null` does not skip the null left by a delete.
    events = (
        _build_cell_timeline(cells, mutations, state=F.struct("cell_value"))
        .add(before=previous_non_null("state"))
        .rows()
    )
    return events.where("mutated").select(
        F.col("revision").alias("mutation_id"),
        *CELL_KEY,
        effect.alias("effect"),
        old_value.alias("old_value"),
        new_value.alias("new_value"),
    )


def replay_versioned_mutations(cells: DataFrame, mutations: DataFrame) -> DataFrame:
    """Return the cells that remain when each put adds a version and each delete removes only the latest one.

    For each event, compute the suffix sum with puts as +1 and deletes as -1 (`surplus`). The maximum sum is the
    number of remaining versions, and the last event with a positive sum wrote the latest of them.
    """
    version_delta = F.when(F.col("cell_value").isNull(), -1).otherwise(1)
    candidates = (
        _build_cell_timeline(cells, mutations, step=version_delta)
        .add(later=sum_after("step"))
        .rows()
        .select(
            *CELL_KEY,
            "mutated",
            "revision",
            "cell_value",
            (version_delta + F.col("later")).alias("surplus"),
        )
        .where(F.col("surplus") > 0)
    )
    latest = get_latest_per_key(
        candidates,
        CELL_KEY,
        ["mutated", "revision"],
        F.max("surplus").alias("versions"),
    )
    return latest.select(*CELL_KEY, "cell_value", "versions")
