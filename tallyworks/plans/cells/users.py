"""The user table, where a cell's current value is the version with the latest `written_at`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.cells import CELL_KEY, CellColumn, get_latest_values
from tallyworks.operators.ordered import (
    next_non_null,
    prepare_ordered_scan,
    previous_non_null,
)
from tallyworks.operators.ranking import get_latest_per_key
from tallyworks.sinks.batch_tables import generate_batch_name
from tallyworks.sinks.cell_table import CellTable
from tallyworks.workspace import materialize

FAMILIES = ("info", "billing")
CITY = CellColumn("info", "city")


def scan_cities(versions: DataFrame) -> DataFrame:
    """Return each row in the `info` family with its current `city`, if any, and a formatted `printed` line."""
    city = F.max_by("cell_value", F.when(CITY.matches(), F.col("written_at")))
    template = f"rowkey:%s,columnFamily:{CITY.family}:{CITY.qualifier},value:%s"
    return (
        versions.where(F.col("col_family") == CITY.family)
        .groupBy("row_key")
        .agg(city.alias("city"))
        .withColumn(
            "printed",
            F.format_string(template, "row_key", F.coalesce("city", F.lit("null"))),
        )
    )


def get_current_cities(versions: DataFrame) -> DataFrame:
    """Return `user_id` with the latest `city` and its `written_at` for every user who has a city."""
    return get_latest_values(versions, CITY).withColumnsRenamed(
        {"row_key": "user_id", "cell_value": "city"}
    )


def get_cities(user_ids: DataFrame, versions: DataFrame) -> DataFrame:
    """Look up the current `city` and its `written_at` for each distinct `user_id`, with a `found` flag."""
    return (
        user_ids.select("user_id")
        .distinct()
        .join(get_current_cities(versions), "user_id", "left")
        .select(
            "user_id", F.col("city").isNotNull().alias("found"), "city", "written_at"
        )
    )


def write_compacted(versions: DataFrame, path: str) -> DataFrame:
    """Write the latest version of each cell to a new `path`, leaving the source table unchanged."""
    latest = get_latest_per_key(
        versions, CELL_KEY, ["written_at"], (F.count("*") - 1).alias("versions_dropped")
    )
    latest.write.parquet(path)
    return versions.sparkSession.read.schema(latest.schema).parquet(path)


def build_city_history(versions: DataFrame) -> DataFrame:
    """Build each user's city history (SCD Type 2). Consecutive writes of the same city share one interval."""
    cities = versions.where(CITY.matches()).select(
        F.col("row_key").alias("user_id"),
        F.col("written_at").alias("valid_from"),
        F.col("cell_value").alias("city"),
    )
    return (
        prepare_ordered_scan(cities, ["user_id"], ["valid_from"])
        .add(previous_city=previous_non_null("city"))
        .where(~F.col("city").eqNullSafe(F.col("previous_city")))
        .add(valid_to=next_non_null("valid_from", rising=True))
        .rows()
        .select("user_id", "valid_from", "valid_to", "city")
    )


def load_user_table(table: CellTable, versions: DataFrame) -> CellTable:
    """Create the user table if it does not exist, and load `versions` idempotently."""
    table.create_if_absent(FAMILIES).load("initial", versions)
    return table


def merge_visited_cities(table: CellTable, visits: DataFrame) -> DataFrame:
    """Upsert the city of each user's latest visit, and return every user's record with the merge `outcome`.

    A stored city is updated only if the visit is more recent and its city differs.
    """
    valid_visits = visits.where(
        (F.col("user_id") != "") & (F.col("city") != "")
    ).select(F.col("user_id").alias("row_key"), "visited_at", "line_no", "city")
    should_update = (F.col("visited_at") > F.col("written_at")) & (
        F.col("city") != F.col("cell_value")
    )
    outcome = (
        F.when(F.col("cell_value").isNull(), "inserted")
        .when(should_update, "updated")
        .otherwise("kept")
    )
    is_unchanged = F.col("outcome") == "kept"
    merged = (
        get_latest_per_key(valid_visits, ["row_key"], ["visited_at", "line_no"])
        .join(table.deciding(CITY), "row_key", "full")
        .where(F.coalesce("city", "cell_value").isNotNull())
        .withColumn("outcome", outcome)
        .select(
            "row_key",
            F.when(is_unchanged, F.col("cell_value"))
            .otherwise(F.col("city"))
            .alias("city"),
            F.when(is_unchanged, F.col("written_at"))
            .otherwise(F.col("visited_at"))
            .alias("written_at"),
            "outcome",
            (F.zeroifnull("revision") + 1).alias("revision"),
        )
    )
    merged = materialize(merged, "city-entries")
    upserts = merged.where(~is_unchanged).select(
        *CITY.cell(F.col("row_key"), F.col("city")), "written_at", "revision"
    )
    table.put(generate_batch_name(), upserts)
    return merged.drop("revision")
