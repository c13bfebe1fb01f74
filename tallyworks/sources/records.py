"""Read valid traffic records from the stored tables. Invalid records are dropped."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators.validation import filter_valid
from tallyworks.sources.layouts import parse_actions, parse_requests, parse_visits
from tallyworks.sources.messages import ACTIONS_TOPIC, filter_by_topic, extract_payload
from tallyworks.sources.tables import read_table


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid requests from the archived web log."""
    return filter_valid(parse_requests(read_table(spark, data_dir, "weblog_lines")))


def read_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid visits from the access feed."""
    return filter_valid(parse_visits(read_table(spark, data_dir, "access_lines")))


def read_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid user actions, without deduplicating redelivered messages."""
    messages_df = filter_by_topic(
        read_table(spark, data_dir, "broker_messages"), ACTIONS_TOPIC
    )
    return filter_valid(parse_actions(extract_payload(messages_df)))
