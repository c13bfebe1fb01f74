"""Entry points for the topic and offset jobs, which read their input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.topics import contents, offsets, republish
from tallyworks.sources.messages import ACCESS_TOPIC, WEBLOG_TOPIC, filter_by_topic
from tallyworks.sources.tables import read_table
from tallyworks.workspace import new_output_path


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "broker_messages")


def _commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "offset_commits")


def envelope_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's decoded payload, or the reason it is missing."""
    return contents.decode_envelopes(_messages(spark, data_dir))


def interval_first_ten_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each topic by returning the first ten messages of every five-second batch."""
    return contents.get_first_messages(_messages(spark, data_dir))


def topic_partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each partition's load, offset gaps, redeliveries and hottest key."""
    return contents.profile_partitions(_messages(spark, data_dir))


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile arrival delays per topic, to determine the allowed lateness for time slots."""
    return contents.compute_arrival_delays(_messages(spark, data_dir))


def access_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return access records that differ between the socket feed and the topic."""
    lines = read_table(spark, data_dir, "access_lines")
    return contents.reconcile(
        lines, filter_by_topic(_messages(spark, data_dir), ACCESS_TOPIC)
    )


def latest_committed_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer group's latest offsets for every partition of its topics, or -1 if never committed."""
    return offsets.get_stored_offsets(
        _commits(spark, data_dir), _messages(spark, data_dir)
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag per consumer group and partition."""
    return offsets.compute_consumer_lag(
        _commits(spark, data_dir), _messages(spark, data_dir)
    )


def commit_gap_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps, overlaps and duplicates between consecutive committed offset ranges."""
    return offsets.audit_commits(_commits(spark, data_dir))


def committed_range_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the messages that replaying each committed range would deliver."""
    return offsets.replay_ranges(_commits(spark, data_dir), _messages(spark, data_dir))


def consumer_skipped_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges with messages that a consumer group skipped and never replayed."""
    return offsets.find_skipped_ranges(
        _commits(spark, data_dir), _messages(spark, data_dir)
    )


def rewind_offsets_to_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start offsets for reprocessing the topics from each hour with traffic."""
    return offsets.compute_rewind_offsets(_messages(spark, data_dir))


def log_archive_to_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archived web log and access lines to topics and return the published messages."""
    sink = republish.open_target(spark, new_output_path(spark, "republished"))
    for topic, table in {
        WEBLOG_TOPIC: "weblog_lines",
        ACCESS_TOPIC: "access_lines",
    }.items():
        republish.publish_lines(
            read_table(spark, data_dir, table), topic, sink, batch=table
        )
    return republish.published_lines(sink)
