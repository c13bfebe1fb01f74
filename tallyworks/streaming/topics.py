"""Topic consumers that track offsets, resume from committed offsets, and route records."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.deliveries import PARTITION_KEY, join_by_partition
from tallyworks.plans.topics.offsets import get_latest_commits
from tallyworks.sinks.batch_tables import BatchName, BatchTable
from tallyworks.sinks.commit_log import CommitLog
from tallyworks.sinks.ledger import Ledger, MessageTable
from tallyworks.sources.messages import (
    POSITION_COLUMNS,
    POSITION_SCHEMA,
    TOPIC_LAYOUTS,
    parse_topics,
)
from tallyworks.streaming.job import StreamJob
from tallyworks.workspace import cached

ResumeAt = Literal["from_offset", "until_offset"]
# A single topic, a sequence of topics, or None for all topics in the source.
Topics = str | Sequence[str] | None


class OffsetLedger(StreamJob):
    """Records the offset range consumed per batch and partition in `ledger`. Empty batches add no rows."""

    interval_seconds = 5

    def __init__(self, spark: SparkSession, folder: str, group: str):
        super().__init__(spark, folder)
        self.ledger = Ledger(
            spark, f"{self.folder}/ledger", group, **self._ledger_totals()
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return source.select(*POSITION_COLUMNS)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.ledger.record(batch_id, batch_df)

    def report(self, batch_id: BatchName = "*") -> DataFrame:
        return self.ledger.history(batch_id)

    def result(self) -> DataFrame:
        return (
            self.ledger.read()
            .groupBy(*PARTITION_KEY)
            .agg(
                F.min("from_offset").alias("from_offset"),
                F.max("until_offset").alias("until_offset"),
                F.sum("deliveries").alias("deliveries"),
            )
        )

    def _ledger_totals(self) -> dict[str, Column]:
        """Return extra aggregates to record per batch and partition, alongside the offset range."""
        return {}


class ResumedConsumer(OffsetLedger):
    """Resumes from a consumer group's committed offsets, stores deduplicated messages, and updates the ledger.

    Each partition starts at the `resume_at` column of the group's latest commit: `from_offset` replays the last
    batch and `until_offset` continues after it. A partition with no commit starts at its earliest offset.
    Starting offsets are resolved once and stored, so later commits by other consumers do not affect a restart.
    For sources that require a starting offset for every partition, such as Kafka, list them all in `partitions`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        group: str,
        topics: Topics,
        commits: DataFrame,
        partitions: DataFrame | None = None,
        resume_at: ResumeAt = "from_offset",
    ):
        super().__init__(spark, folder, group)
        self._subscribed = F.lit(True)
        if topics is not None:
            self._subscribed = F.col("topic").isin(
                [topics] if isinstance(topics, str) else list(topics)
            )
        self.messages = MessageTable(
            spark, f"{self.folder}/messages", "msg_value string", self.ledger
        )
        self.starts = BatchTable(
            spark,
            f"{self.folder}/starts",
            "topic string, partition_id bigint, start_offset bigint",
        )

        group_commits = commits.where(self._subscribed & (F.col("group_name") == group))
        validated_commits = group_commits.withColumn(
            "commit_id",
            F.coalesce("commit_id", F.raise_error("a commit has no commit_id")),
        )
        start_offsets = get_latest_commits(validated_commits).withColumn(
            "start_offset", F.col(resume_at)
        )
        if partitions is not None:
            subscribed_partitions = (
                partitions.where(self._subscribed).select(*PARTITION_KEY).distinct()
            )
            start_offsets = subscribed_partitions.join(
                start_offsets, list(PARTITION_KEY), "full"
            )
        self.starts.append("initial", start_offsets)

    def start_offsets(self) -> dict[str, dict[int, int | None]]:
        """Return the starting offsets by topic and partition, for sources that support seeking."""
        offsets: dict[str, dict[int, int | None]] = {}
        for topic, partition, start_offset in self.starts.read().collect():
            offsets.setdefault(topic, {})[partition] = start_offset
        return offsets

    def prepare(self, source: DataFrame) -> DataFrame:
        return source.where(self._subscribed).select(*POSITION_COLUMNS, "msg_value")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        start = F.col("start_offset")
        joined = join_by_partition(batch_df, self.starts.read(), "left")
        self.messages.take(
            batch_id,
            joined.where(start.isNull() | (F.col("msg_offset") >= start)).drop(
                "start_offset"
            ),
        )

    def report(self, batch_id: BatchName = "*") -> DataFrame:
        return self.messages.history(batch_id)

    def result(self) -> DataFrame:
        return self.messages.read()


class GroupConsumer(ResumedConsumer):
    """Consumes topics with the group's progress stored entirely in a shared commit log, so any new run can resume.

    Each run starts from the group's offsets in `commit_log` and commits new offsets after writing each batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        group: str,
        topics: Topics,
        commit_log: CommitLog,
        resume_at: ResumeAt = "until_offset",
        partitions: DataFrame | None = None,
    ):
        super().__init__(
            spark, folder, group, topics, commit_log.partials(), partitions, resume_at
        )
        self.commit_log = commit_log

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        super().write_batch(batch_df, batch_id)
        self.commit_log.commit(
            self.name, batch_id, self.ledger.group, self.ledger.bounds(batch_id)
        )

    def report(self, batch_id: BatchName = "*") -> DataFrame:
        """Return the offset range, message count and byte count per batch and partition."""
        return self.ledger.history(batch_id).select(
            "batch",
            *PARTITION_KEY,
            F.col("from_offset").alias("first_offset"),
            (F.col("until_offset") - 1).alias("last_offset"),
            F.col("deliveries").alias("messages"),
            "value_bytes",
        )

    def _ledger_totals(self) -> dict[str, Column]:
        return {"value_bytes": F.zeroifnull(F.sum(F.octet_length("msg_value")))}


class TopicRouter(StreamJob):
    """Routes valid records to their topic's typed table and all other deliveries to `dead_letters`.

    After writing a batch, stores its delivery counts per topic and outcome in `counts`, so reports avoid table scans.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.records = {
            topic: BatchTable(
                spark, f"{self.folder}/{topic}", f"{POSITION_SCHEMA}, {schema}"
            )
            for topic, (_, schema) in TOPIC_LAYOUTS.items()
        }
        self.dead_letters = BatchTable(
            spark,
            f"{self.folder}/dead_letters",
            f"{POSITION_SCHEMA}, msg_value string, outcome string",
        )
        self.counts = BatchTable(
            spark,
            f"{self.folder}/counts",
            "topic string, outcome string, deliveries bigint",
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        envelope_error = F.col("envelope_fault")
        is_valid_record = F.greatest(
            *(F.col(topic).isNotNull() for topic in self.records)
        )
        outcome = (
            F.when(~F.col("topic").isin(*self.records), "unknown_topic")
            .when(envelope_error == "short", "short")
            .when(envelope_error.isNotNull(), "no_payload")
            .when(~is_valid_record, "malformed")
            .otherwise("ok")
        )
        dead_letter_value = F.when(F.col("outcome") != "ok", F.col("msg_value"))
        routed = parse_topics(source).withColumn("outcome", outcome)
        return routed.select(
            *POSITION_COLUMNS,
            *self.records,
            "outcome",
            dead_letter_value.alias("msg_value"),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            for topic, table in self.records.items():
                table.append(
                    batch_id,
                    batch_df.where(F.col(topic).isNotNull()).select(
                        *POSITION_COLUMNS, f"{topic}.*"
                    ),
                )
            self.dead_letters.append(batch_id, batch_df.where(F.col("outcome") != "ok"))
            self.counts.append(
                batch_id,
                batch_df.groupBy("topic", "outcome").agg(
                    F.count("*").alias("deliveries")
                ),
            )

    def report(self, batch_id: BatchName = "*") -> DataFrame:
        return (
            self._written(batch_id)
            .groupBy("batch", "topic", "outcome")
            .agg(F.sum("deliveries").alias("deliveries"))
        )

    def result(self) -> DataFrame:
        return (
            self._written()
            .groupBy("topic", "outcome")
            .agg(F.sum("deliveries").alias("deliveries"))
        )

    def _written(self, batch_id: BatchName = "*") -> DataFrame:
        if self.counts.holds(0):
            return self.counts.history(batch_id)
        # `counts` is incomplete if it lacks the first batch, so fall back to scanning the output tables.
        deliveries = self.dead_letters.history(batch_id).select(
            "batch", "topic", "outcome"
        )
        for table in self.records.values():
            deliveries = deliveries.union(
                table.history(batch_id).select("batch", "topic", F.lit("ok"))
            )
        return deliveries.withColumn("deliveries", F.lit(1))
