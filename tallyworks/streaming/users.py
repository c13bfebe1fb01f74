"""Streaming jobs that track per-user activity from the user actions topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.times import MINUTE, epoch_seconds
from tallyworks.operators.followers import count_following_events
from tallyworks.operators.pruning import build_value_range_filter
from tallyworks.operators.sessions import SESSION_GAP_SECONDS, merge_spans, to_spans
from tallyworks.operators.validation import filter_valid
from tallyworks.plans.actions.cities import WRITE
from tallyworks.sinks.batch_tables import BatchTable
from tallyworks.sources.layouts import parse_actions
from tallyworks.sources.messages import (
    ACCESS_TOPIC,
    ACTIONS_TOPIC,
    POSITION_COLUMNS,
    POSITION_SCHEMA,
    filter_by_topic,
    parse_topics,
    extract_payload,
)
from tallyworks.streaming.summaries import (
    StatefulAggregationJob,
    SummaryJob,
    BatchAggregationJob,
)
from tallyworks.workspace import materialize


class UserTotals(StatefulAggregationJob):
    """Maintains each user's running totals and latest action, and reports the users updated by each batch."""

    schema = (
        "user_id string, actions bigint, write_count bigint, first_at timestamp_ntz, last_at timestamp_ntz, "
        "last_action string"
    )
    keys = ("user_id",)
    version = "actions"

    def prepare(self, source: DataFrame) -> DataFrame:
        ordering_key = F.struct("acted_at", "appended_at", "partition_id", "msg_offset")
        return (
            filter_valid(parse_actions(extract_payload(source)))
            .groupBy("user_id")
            .agg(
                F.count("*").alias("actions"),
                F.count_if(F.col("action") == WRITE).alias("write_count"),
                F.min("acted_at").alias("first_at"),
                F.max("acted_at").alias("last_at"),
                F.max_by("action", ordering_key).alias("last_action"),
            )
        )


class UserSessions(BatchAggregationJob):
    """Sessionizes user actions with a 30-minute inactivity gap.

    Each batch stores its activity spans, which are merged with those of earlier batches. Sessions are never
    finalized, so a late action can still merge two sessions into one.
    """

    schema = "user_id string, started_at timestamp_ntz, ended_at timestamp_ntz, actions bigint"
    keys = ("user_id", "started_at")

    def prepare(self, source: DataFrame) -> DataFrame:
        return filter_valid(parse_actions(extract_payload(source))).select(
            "user_id", "acted_at"
        )

    def tally(self, batch_df: DataFrame) -> DataFrame:
        return to_spans(
            batch_df,
            "user_id",
            "acted_at",
            SESSION_GAP_SECONDS,
            F.count("*").alias("actions"),
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return merge_spans(
            df, "user_id", SESSION_GAP_SECONDS, F.sum("actions").alias("actions")
        )


class VisitFollowUps(SummaryJob):
    """Joins each visit to the same user's actions in the next `within_minutes` minutes, deduplicating messages.

    Each batch joins new visits to all actions so far, and previous visits to new actions. Every match is therefore
    found exactly once, in the batch where the second of its two messages arrives. Events are stored sorted by event
    time, and each batch reads only the time range around its own events. A redelivery has the same event time as
    its original, so that range is also sufficient for deduplication.

    A native stream-stream join would pair all visits and actions of a highly active user in a single task,
    and could not emit unmatched visits without a watermark that drops late data.
    """

    schema = (
        "partition_id bigint, msg_offset bigint, user_id string, visited_at timestamp_ntz, actions bigint, "
        "first_action_at timestamp_ntz"
    )
    keys = ("partition_id", "msg_offset", "user_id", "visited_at")

    def __init__(self, spark: SparkSession, folder: str, within_minutes: int = 5):
        super().__init__(spark, folder)
        self.within_minutes = within_minutes
        schema = f"{POSITION_SCHEMA}, user_id string, time timestamp_ntz, second bigint"
        self.events = BatchTable(
            spark, f"{self.folder}/events", schema, searched_by="second"
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        topics = (ACCESS_TOPIC, ACTIONS_TOPIC)
        events = parse_topics(
            source.where(F.col("topic").isin(*topics)), topics
        ).select(
            *POSITION_COLUMNS,
            F.coalesce(f"{ACCESS_TOPIC}.user_id", f"{ACTIONS_TOPIC}.user_id").alias(
                "user_id"
            ),
            F.coalesce(f"{ACCESS_TOPIC}.visited_at", f"{ACTIONS_TOPIC}.acted_at").alias(
                "time"
            ),
        )
        return events.where(F.col("user_id") != "").withColumn(
            "second", epoch_seconds(F.col("time"))
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        deduplicated, previous = batch_df.distinct(), None
        if not self.events.is_empty():
            deduplicated = materialize(deduplicated, "delivered")
            previous = self._earlier_near(deduplicated, batch_id)
            deduplicated = deduplicated.join(
                previous, list(POSITION_COLUMNS), "left_anti"
            )
        self.events.append(batch_id, deduplicated)
        new = self.events.read_batches([batch_id])
        if previous is None:
            matches = self._match(new, new)
        else:
            matches = self._match(new, new.union(previous)).union(
                self._match(previous, new).where(F.col("actions") > 0)
            )
        self.summary.append(batch_id, matches)

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(
            F.sum("actions").alias("actions"),
            F.min("first_action_at").alias("first_action_at"),
        )

    def _earlier_near(self, events: DataFrame, batch_id: int) -> DataFrame:
        """Return events from previous batches that may be join matches or duplicates of `events`."""
        time_filter = build_value_range_filter(
            events, F.col("second"), self.within_minutes * MINUTE
        )
        stored_events = self.events.history().where(
            time_filter & (F.col("batch") != str(batch_id))
        )
        candidates = stored_events.join(
            events.select("user_id").distinct(), "user_id", "left_semi"
        )
        return materialize(candidates.select(events.columns), "earlier")

    def _match(self, visit_source: DataFrame, action_source: DataFrame) -> DataFrame:
        visits = filter_by_topic(visit_source, ACCESS_TOPIC)
        actions = filter_by_topic(action_source, ACTIONS_TOPIC)
        matches = count_following_events(
            visits, actions, "user_id", "time", self.within_minutes, spread="msg_offset"
        )
        return matches.withColumnsRenamed(
            {
                "time": "visited_at",
                "followers": "actions",
                "first_at": "first_action_at",
            }
        )
