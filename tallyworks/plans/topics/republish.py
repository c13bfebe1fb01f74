"""Republish archived log lines as messages so the topic jobs can reprocess historical traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.envelopes import wrap_payload
from tallyworks.functions.text import split_fields
from tallyworks.sinks.batch_tables import BatchName, generate_batch_name
from tallyworks.sinks.topics import FolderTopic, KafkaTopic
from tallyworks.sources.messages import (
    ACCESS_TOPIC,
    ACTIONS_TOPIC,
    WEBLOG_TOPIC,
    extract_payload,
)

# Maps each topic to its field delimiter and the 1-based position of the message key field (client or user).
KEY_FIELDS = {WEBLOG_TOPIC: (" ", 4), ACCESS_TOPIC: (",", 2), ACTIONS_TOPIC: (",", 1)}

_HEADERS = ["line_no bigint"]


def open_target(
    spark: SparkSession, path: str, bootstrap_servers: str | None = None
) -> FolderTopic:
    """Open a sink that records messages and their source `line_no` at `path`, also writing to Kafka if configured."""
    return (
        KafkaTopic(spark, path, bootstrap_servers, _HEADERS)
        if bootstrap_servers
        else FolderTopic(spark, path, _HEADERS)
    )


def publish_lines(
    lines: DataFrame, topic: str, sink: FolderTopic, batch: BatchName | None = None
) -> None:
    """Wrap each line in an envelope and publish it, even if malformed. Idempotent when `batch` is given."""
    delimiter, key_position = KEY_FIELDS[topic]
    key = F.nullif(
        F.get(split_fields(F.col("line_text"), delimiter), key_position - 1), F.lit("")
    )
    value = wrap_payload(F.col("line_text"))
    messages = lines.select(
        F.lit(topic).alias("topic"), key.alias("key"), value.alias("value"), "line_no"
    )
    sink.publish(generate_batch_name() if batch is None else batch, messages)


def published_lines(sink: FolderTopic) -> DataFrame:
    """Read the messages published to `sink`, decoding each `payload` as a consumer would."""
    messages = sink.published.read().withColumnsRenamed(
        {"key": "msg_key", "value": "msg_value"}
    )
    return extract_payload(messages).select(
        "topic", "line_no", "msg_key", "msg_value", F.col("line_text").alias("payload")
    )
