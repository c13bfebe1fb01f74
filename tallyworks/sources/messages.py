"""Extract and parse the payloads in the JSON envelopes of topic messages."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.functions.envelopes import (
    is_json_object,
    parse_payload,
    extract_payload_fast,
)
from tallyworks.operators.deliveries import PARTITION_KEY
from tallyworks.operators.validation import (
    with_columns_no_pushdown,
    first_failure_reason,
)
from tallyworks.sources import layouts

ACCESS_TOPIC = "access"
WEBLOG_TOPIC = "weblog"
ACTIONS_TOPIC = "actions"

# Maps each topic to its record parser and schema.
TOPIC_LAYOUTS = {
    ACCESS_TOPIC: (layouts.parse_visits, layouts.VISIT_SCHEMA),
    WEBLOG_TOPIC: (layouts.parse_requests, layouts.REQUEST_SCHEMA),
    ACTIONS_TOPIC: (layouts.parse_actions, layouts.ACTION_SCHEMA),
}

# Each row is one delivery. Rows with the same topic, partition and offset are duplicates of one message.
POSITION_COLUMNS = (*PARTITION_KEY, "msg_offset")
POSITION_SCHEMA = "topic string, partition_id bigint, msg_offset bigint"

# Message values shorter than this are heartbeats.
MIN_ENVELOPE_LENGTH = 10


def filter_by_topic(messages_df: DataFrame, topic: str) -> DataFrame:
    """Return the message deliveries for the given topic."""
    return messages_df.where(F.col("topic") == topic)


def extract_payload(messages_df: DataFrame) -> DataFrame:
    """Add each message's payload as `line_text` for the layout parsers, or a `reason` if extraction fails."""
    value = F.col("msg_value")
    is_valid_json = is_json_object(value)
    payload = F.coalesce(
        extract_payload_fast(value), F.when(is_valid_json, parse_payload(value))
    )
    failure_reason = first_failure_reason(
        no_value=value.isNull(),
        short=F.length(value) < MIN_ENVELOPE_LENGTH,
        bad_json=~is_valid_json,
        no_payload=F.lit(True),
    )
    df = with_columns_no_pushdown(messages_df, line_text=payload)
    return df.withColumn("reason", F.when(F.col("line_text").isNull(), failure_reason))


def parse_topics(
    messages_df: DataFrame, topics: Iterable[str] = TOPIC_LAYOUTS
) -> DataFrame:
    """Parse each message using its topic's layout, in a single pass.

    Adds one struct column per topic, named after the topic, which is null unless the message is a valid record of
    that topic. Also adds `envelope_fault`, the failure reason for messages without a payload.
    """
    df = extract_payload(messages_df).withColumnsRenamed(
        {"line_text": "payload", "reason": "envelope_fault"}
    )
    for topic in topics:
        parser, schema = TOPIC_LAYOUTS[topic]
        topic_lines_df = df.withColumn(
            "line_text", F.when(F.col("topic") == topic, F.col("payload"))
        )
        is_valid = F.col("line_text").isNotNull() & F.col("reason").isNull()
        record = F.when(is_valid, F.struct(*StructType.fromDDL(schema).names))
        df = parser(topic_lines_df).select(*df.columns, record.alias(topic))
    return df.drop("payload")
