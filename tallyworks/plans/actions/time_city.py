"""The `time_city` cell table, which stores action counts per five-minute slot and city."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.times import HYPHEN, format_time
from tallyworks.operators.cells import CELL_KEY, CellColumn
from tallyworks.operators.deliveries import count_messages
from tallyworks.operators.validation import split_valid_and_errors, with_error_details
from tallyworks.plans.actions.cities import with_city
from tallyworks.sinks.batch_tables import BatchTable
from tallyworks.sinks.cell_table import CellTable
from tallyworks.sinks.quarantine import REJECTED_MESSAGE_SCHEMA
from tallyworks.sources.layouts import parse_actions
from tallyworks.sources.messages import (
    ACTIONS_TOPIC,
    POSITION_COLUMNS,
    filter_by_topic,
    extract_payload,
)
from tallyworks.workspace import materialize

COUNT_COLUMN = CellColumn("info", "city")


def slot_city_key() -> Column:
    """The row key for `slot_start` and `city`, such as `2025-10-01 9:05 Oslo`."""
    return F.concat(format_time(F.col("slot_start"), HYPHEN), F.lit(" "), "city")


def read_stored_counts(table: CellTable) -> DataFrame:
    """Read the table's cells. Counts are stored as decimal strings."""
    return table.scan().select(*CELL_KEY, "cell_value")


def recreate_and_backfill(
    table: CellTable, messages: DataFrame, user_cells: DataFrame, quarantine_path: str
) -> None:
    """Drop and recreate the table, then backfill it from the full actions topic, counting each message once.

    Invalid messages are appended to the table at `quarantine_path`, skipping those already quarantined.
    """
    parsed = with_error_details(
        parse_actions(extract_payload(filter_by_topic(messages, ACTIONS_TOPIC))),
        *POSITION_COLUMNS,
        "msg_value"
    )
    message_counts = count_messages(
        parsed, ["user_id", "slot_start", "evidence"], "actions"
    )
    user_counts, invalid = split_valid_and_errors(
        materialize(message_counts, "user-actions")
    )
    BatchTable(table.spark, quarantine_path, REJECTED_MESSAGE_SCHEMA).append_new(
        invalid, POSITION_COLUMNS
    )

    city_counts = (
        with_city(user_counts, user_cells)
        .groupBy("slot_start", "city")
        .agg(F.sum("actions").alias("actions"))
    )
    cells = city_counts.select(
        *COUNT_COLUMN.cell(slot_city_key(), F.col("actions")),
        F.lit(0).alias("revision")
    )
    table.drop_if_exists().create_if_absent([COUNT_COLUMN.family]).put(
        "backfill", cells
    )
