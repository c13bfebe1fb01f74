"""Topic inspection, profiling and reconciliation. Redelivered messages are deduplicated throughout."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.times import MINUTE, floor_time, seconds_between
from tallyworks.operators.deliveries import (
    PARTITION_KEY,
    count_lines_and_messages,
    count_messages,
)
from tallyworks.operators.skew import can_broadcast
from tallyworks.operators.validation import filter_valid
from tallyworks.session import get_shuffle_partitions
from tallyworks.sources.messages import (
    ACCESS_TOPIC,
    ACTIONS_TOPIC,
    POSITION_COLUMNS,
    WEBLOG_TOPIC,
    parse_topics,
    extract_payload,
)
from tallyworks.workspace import materialize


def decode_envelopes(messages: DataFrame) -> DataFrame:
    """Extract each message's `payload`, with a `status` of `ok` or the reason decoding failed."""
    status = F.coalesce("reason", F.lit("ok")).alias("status")
    return (
        extract_payload(messages)
        .select(*POSITION_COLUMNS, status, F.col("line_text").alias("payload"))
        .distinct()
    )


def get_first_messages(
    messages: DataFrame, interval_seconds: int = 5, limit: int = 10
) -> DataFrame:
    """Return the first `limit` messages per topic and arrival interval, ordered by partition and offset.

    `has_more` indicates whether the interval contains further messages.
    """
    batch_keys = ["topic", "interval_start"]
    salted_window = Window.partitionBy(*batch_keys, "lane").orderBy(
        "partition_id", "msg_offset"
    )
    # Spark applies the rank limit before the shuffle, so at most `limit + 1` messages per salt (`lane`) are collected.
    # Duplicates of a message share a rank, and salting keeps them from all landing in one task.
    first_messages = (
        messages.withColumns(
            {
                "interval_start": floor_time(F.col("appended_at"), interval_seconds),
                "lane": F.spark_partition_id()
                % get_shuffle_partitions(messages.sparkSession),
            }
        )
        .withColumn("rank", F.dense_rank().over(salted_window))
        .where(F.col("rank") <= limit + 1)
        .groupBy(*batch_keys)
        .agg(
            F.sort_array(
                F.collect_set(F.struct("partition_id", "msg_offset", "msg_value"))
            ).alias("leading")
        )
    )
    has_more = (F.size("leading") > limit).alias("has_more")
    exploded = first_messages.select(
        *batch_keys,
        has_more,
        F.posexplode(F.slice("leading", 1, limit)).alias("index", "message"),
    )
    return exploded.select(
        *batch_keys, (F.col("index") + 1).alias("place"), "message.*", "has_more"
    )


def profile_partitions(messages: DataFrame) -> DataFrame:
    """Return each partition's message volume, redeliveries, offset gaps and most frequent key."""
    key_stats = count_messages(
        messages,
        [*PARTITION_KEY, "msg_key"],
        "key_messages",
        rows=(F.sum, F.lit(1)),
        lowest=(F.min, "msg_offset"),
        highest=(F.max, "msg_offset"),
    )
    has_key = F.col("msg_key").isNotNull()
    count = F.col("key_messages")
    total = F.sum("key_messages")
    partition_stats = key_stats.groupBy(*PARTITION_KEY).agg(
        total.alias("messages"),
        (F.sum("rows") - total).alias("redeliveries"),
        (F.max("highest") - F.min("lowest") + 1 - total).alias("missing_offsets"),
        F.sum(F.when(has_key, 0).otherwise(count)).alias("keyless"),
        F.min_by("msg_key", F.when(has_key, F.struct(-count, "msg_key"))).alias(
            "top_key"
        ),
        F.max(F.when(has_key, count).otherwise(0)).alias("top_key_messages"),
    )
    return partition_stats.withColumn(
        "topic_share",
        F.col("messages") / F.sum("messages").over(Window.partitionBy("topic")),
    )


def compute_arrival_delays(messages: DataFrame) -> DataFrame:
    """Count records per topic by minutes of delay from event time to arrival, with the cumulative share."""
    event_time = F.coalesce(
        f"{ACCESS_TOPIC}.visited_at",
        f"{WEBLOG_TOPIC}.requested_at",
        f"{ACTIONS_TOPIC}.acted_at",
    )
    delay = (
        seconds_between(event_time, floor_time(F.col("appended_at"), MINUTE)) / MINUTE
    ).cast("bigint")
    records = (
        parse_topics(messages)
        .where(event_time.isNotNull())
        .withColumn("delay_minutes", delay)
    )
    topic_window = Window.partitionBy("topic")
    cumulative_share = F.sum("records").over(
        topic_window.orderBy("delay_minutes")
    ) / F.sum("records").over(topic_window)
    return count_messages(records, ["topic", "delay_minutes"], "records").withColumn(
        "share_within", cumulative_share
    )


def reconcile(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the records whose counts differ between a socket feed and a topic.

    The feeds are compared by digest, and the full text is fetched only for mismatches.
    """
    digest = F.unhex(F.substring(F.sha2("line_text", 256), 1, 32))
    feeds = [
        feed.withColumn("digest", digest)
        for feed in (lines, filter_valid(extract_payload(messages)))
    ]
    counts = count_lines_and_messages(*feeds, "digest", "socket_count", "topic_count")
    mismatches = materialize(
        counts.where(F.col("socket_count") != F.col("topic_count")), "differences"
    )
    texts = DataFrame.union(
        *(
            feed.select("digest", F.col("line_text").alias("record_text"))
            for feed in feeds
        )
    )
    if can_broadcast(mismatches):
        texts = texts.join(F.broadcast(mismatches), "digest", "left_semi")
    return texts.dropDuplicates(["digest"]).join(mismatches, "digest").drop("digest")
