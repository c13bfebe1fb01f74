"""Consumer offset analysis.

A commit records that a consumer group read a partition from `from_offset` (inclusive) to `until_offset` (exclusive).
The latest commit is the one with the highest `commit_id`, so an offset reset can rewind a group.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.times import HOUR, floor_time
from tallyworks.operators.deliveries import (
    PARTITION_KEY,
    count_messages,
    join_by_partition,
)
from tallyworks.operators.log_totals import add_totals_before_offset
from tallyworks.operators.ordered import (
    next_non_null,
    prepare_ordered_scan,
    previous_non_null,
    sum_before,
)
from tallyworks.workspace import materialize

CONSUMER_KEY = ("group_name", *PARTITION_KEY)
NEVER_COMMITTED = -1


def get_end_offsets(messages: DataFrame) -> DataFrame:
    """Return each partition's `end_offset`: its highest message offset plus one."""
    return messages.groupBy(*PARTITION_KEY).agg(
        (F.max("msg_offset") + 1).alias("end_offset")
    )


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return the latest committed offset range per consumer group and partition."""
    return commits.groupBy(*CONSUMER_KEY).agg(
        *(
            F.max_by(name, "commit_id").alias(name)
            for name in ("from_offset", "until_offset")
        )
    )


def _get_subscriptions(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Pair each consumer group with all partitions of the topics it has committed offsets for."""
    return (
        commits.select("group_name", "topic")
        .distinct()
        .join(get_end_offsets(messages), "topic")
    )


def get_stored_offsets(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the offsets to replay the last batch or resume after it, per consumer group and partition."""
    return (
        _get_subscriptions(commits, messages)
        .join(get_latest_commits(commits), list(CONSUMER_KEY), "full")
        .select(
            *CONSUMER_KEY,
            F.col("from_offset").alias("replay_offset"),
            F.col("until_offset").alias("continue_offset"),
        )
        .fillna(NEVER_COMMITTED, ["replay_offset", "continue_offset"])
    )


def compute_consumer_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Count unread messages per consumer group and partition. Offset gaps do not count toward lag."""
    positions = materialize(
        _get_subscriptions(commits, messages)
        .join(get_latest_commits(commits), list(CONSUMER_KEY), "left")
        .select(
            *CONSUMER_KEY, F.col("until_offset").alias("next_offset"), "end_offset"
        ),
        "positions",
    )
    unread = join_by_partition(
        messages.select(*PARTITION_KEY, "msg_offset", "appended_at"), positions
    ).where(
        F.col("next_offset").isNull() | (F.col("msg_offset") >= F.col("next_offset"))
    )
    backlog = count_messages(
        unread, CONSUMER_KEY, "unread", oldest_unread_at=(F.min, "appended_at")
    )
    return positions.join(backlog, list(CONSUMER_KEY), "left").fillna({"unread": 0})


def audit_commits(commits: DataFrame) -> DataFrame:
    """Find commits that duplicate, overlap or leave a gap after the previous commit's range."""
    ranges = commits.select(*CONSUMER_KEY, "commit_id", "from_offset", "until_offset")
    previous_columns = {
        f"previous_{name}": previous_non_null(name)
        for name in ("commit_id", "from_offset", "until_offset")
    }
    start = F.col("from_offset")
    end = F.col("until_offset")
    offset_delta = start - F.col("previous_until_offset")
    finding = (
        F.when(
            (start == F.col("previous_from_offset"))
            & (end == F.col("previous_until_offset")),
            "repeat",
        )
        .when(offset_delta > 0, "gap")
        .when(offset_delta < 0, "overlap")
    )
    return (
        prepare_ordered_scan(ranges, CONSUMER_KEY, ["commit_id"])
        .add(**previous_columns)
        .rows()
        .select(
            "commit_id",
            *CONSUMER_KEY,
            "previous_commit_id",
            finding.alias("finding"),
            offset_delta.alias("distance"),
        )
        .where(F.col("finding").isNotNull())
    )


def replay_ranges(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute the message count, offset bounds and bytes that replaying each committed range would deliver.

    Ranges can overlap arbitrarily, so a range join to the messages could explode the row count. Instead, each
    range's totals are the difference between the running totals at its two boundaries.
    """
    ranges = commits.withColumn(
        "until_offset", F.greatest("from_offset", "until_offset")
    )
    boundaries = ranges.unpivot(
        [*PARTITION_KEY, "commit_id"],
        ["from_offset", "until_offset"],
        "end",
        "msg_offset",
    )

    def value_at(boundary: str, column_name: str) -> Column:
        return F.max(F.when(F.col("end") == boundary, F.col(column_name)))

    message_count = value_at("until_offset", "messages") - value_at(
        "from_offset", "messages"
    )
    return (
        add_totals_before_offset(boundaries, messages, spread="commit_id")
        .groupBy("commit_id")
        .agg(
            message_count.alias("messages"),
            F.when(message_count > 0, value_at("from_offset", "first_offset")).alias(
                "first_offset"
            ),
            F.when(message_count > 0, value_at("until_offset", "last_offset")).alias(
                "last_offset"
            ),
            (
                value_at("until_offset", "value_bytes")
                - value_at("from_offset", "value_bytes")
            ).alias("value_bytes"),
        )
    )


def find_skipped_ranges(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Find gaps between a consumer group's committed ranges that contain messages it never consumed.

    Unlike `audit_commits`, this excludes gaps covered by a later replay. `next_commit_id` is
    the first commit that starts at the end of the gap.
    """
    is_range_start = F.col("end") == "from_offset"
    coverage_deltas = (
        commits.where(F.col("from_offset") < F.col("until_offset"))
        .unpivot(
            [*CONSUMER_KEY, "commit_id"],
            ["from_offset", "until_offset"],
            "end",
            "offset",
        )
        .groupBy(*CONSUMER_KEY, "offset")
        .agg(
            F.sum(F.when(is_range_start, 1).otherwise(-1)).alias("step"),
            F.min(F.when(is_range_start, F.col("commit_id"))).alias("opener"),
        )
    )
    gaps = (
        prepare_ordered_scan(
            materialize(coverage_deltas, "coverage"), CONSUMER_KEY, ["offset"]
        )
        .add(
            covering=sum_before("step"),
            until_offset=next_non_null("offset", rising=True),
            commit_id=next_non_null("opener"),
        )
        .rows()
        .where(
            (F.col("covering") + F.col("step") == 0) & F.col("until_offset").isNotNull()
        )
        .select(
            *CONSUMER_KEY,
            F.col("offset").alias("from_offset"),
            "until_offset",
            "commit_id",
        )
    )
    gaps = materialize(gaps, "gaps")
    non_empty_gaps = replay_ranges(gaps, messages).where(F.col("messages") > 0)
    skipped = gaps.join(non_empty_gaps, "commit_id").select(*gaps.columns, "messages")
    return skipped.withColumnRenamed("commit_id", "next_commit_id")


def compute_rewind_offsets(messages: DataFrame) -> DataFrame:
    """For each hour with traffic, return each partition's start offset for replaying all messages from that hour on."""
    hourly_offsets = messages.groupBy(
        *PARTITION_KEY, floor_time(F.col("appended_at"), HOUR).alias("hour_start")
    ).agg(
        F.min("msg_offset").alias("start_offset"),
        F.max("msg_offset").alias("msg_offset"),
    )
    hourly_offsets = materialize(hourly_offsets, "hourly-offsets")

    # The set of hours scales with the time span, not the data volume. Start offsets default to the end offset.
    hours = hourly_offsets.agg(F.collect_set("hour_start")).scalar()
    default_offsets = (
        get_end_offsets(hourly_offsets)
        .withColumn("hours", hours)
        .select(
            *PARTITION_KEY,
            F.explode("hours").alias("hour_start"),
            F.col("end_offset").alias("start_offset"),
        )
    )
    hour_desc_window = Window.partitionBy(*PARTITION_KEY).orderBy(F.desc("hour_start"))
    return (
        default_offsets.unionByName(hourly_offsets.drop("msg_offset"))
        .withColumn("start_offset", F.min("start_offset").over(hour_desc_window))
        .distinct()
    )
