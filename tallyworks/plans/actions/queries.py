"""Entry points that run the action jobs on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.actions import cities, time_city
from tallyworks.sinks.cell_table import CellTable
from tallyworks.sources.records import read_actions
from tallyworks.sources.tables import read_table
from tallyworks.workspace import new_output_path


def _user_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_city_cells")


def time_city_recreate_and_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate `time_city`, backfill it from the action topic and return its cells."""
    output_dir = new_output_path(spark, "backfill")
    table = CellTable(spark, f"{output_dir}/time_city")
    messages = read_table(spark, data_dir, "broker_messages")
    time_city.recreate_and_backfill(
        table, messages, _user_cells(spark, data_dir), f"{output_dir}/quarantine"
    )
    return time_city.read_stored_counts(table)


def city_slot_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct active users per slot and city."""
    return cities.count_users_per_slot_and_city(
        read_actions(spark, data_dir), _user_cells(spark, data_dir)
    )


def city_action_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the read/write breakdown per day and city."""
    return cities.count_actions_by_type(
        read_actions(spark, data_dir), _user_cells(spark, data_dir)
    )


def top_users_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most active users in each city."""
    return cities.get_top_users(
        read_actions(spark, data_dir), _user_cells(spark, data_dir)
    )


def city_slot_counts_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actions per slot and city, using each user's city as of the action time."""
    return cities.count_actions_by_as_of_city(
        read_actions(spark, data_dir), _user_cells(spark, data_dir)
    )
