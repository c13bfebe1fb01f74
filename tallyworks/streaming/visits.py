"""Streaming jobs that count visits per five-minute slot from access log lines or the access topic."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyworks.functions import times
from tallyworks.functions.text import format_pair
from tallyworks.operators.deliveries import count_messages_in_masks, build_offset_masks
from tallyworks.operators.validation import filter_valid
from tallyworks.sinks.batch_tables import BatchName, BatchTable
from tallyworks.sinks.quarantine import (
    REJECTED_LINE_SCHEMA,
    REJECTED_MESSAGE_SCHEMA,
    Quarantine,
)
from tallyworks.sinks.topics import FolderTopic
from tallyworks.sources.layouts import MALFORMED_KEY, parse_visit_times, parse_visits
from tallyworks.sources.messages import extract_payload
from tallyworks.streaming.job import StreamJob
from tallyworks.streaming.summaries import ValidatedAggregationJob, BatchAggregationJob
from tallyworks.workspace import cached

# The topic, message key and heartbeat key that downstream consumers of the slot counts expect.
COUNTS_TOPIC = "cunchu"
COUNTS_KEY = "key"
HEARTBEAT_KEY = "1"


def _slot_label() -> Column:
    return times.format_time(F.col("slot_start"), times.SLASH)


class SlotCounts(ValidatedAggregationJob):
    """Counts lines per slot, using the third field as the event time. Only lines with a valid timestamp count."""

    schema = "slot_label string, records bigint"
    keys = ("slot_label",)
    quarantine_schema = REJECTED_LINE_SCHEMA

    def prepare(self, source: DataFrame) -> DataFrame:
        return self.quarantine.mark(parse_visit_times(source), "slot_start")

    def tally(self, batch_df: DataFrame) -> DataFrame:
        return (
            batch_df.groupBy("slot_start")
            .agg(F.count("*").alias("records"))
            .withColumn("slot_label", _slot_label())
        )


class SlotCountsPerInterval(BatchAggregationJob):
    """Counts lines per slot, like `SlotCounts`, within each arrival interval.

    Intervals are based on `received_at`, not batch boundaries, so a backfill produces the same rows as a live run.
    """

    schema = "interval_start timestamp_ntz, slot_label string, records bigint"
    keys = ("interval_start", "slot_label")

    def prepare(self, source: DataFrame) -> DataFrame:
        interval = times.floor_time(F.col("received_at"), self.interval_seconds)
        return filter_valid(parse_visit_times(source)).select(
            interval.alias("interval_start"), "slot_start"
        )

    def tally(self, batch_df: DataFrame) -> DataFrame:
        counts = batch_df.groupBy("interval_start", "slot_start").agg(
            F.count("*").alias("records")
        )
        return counts.withColumn("slot_label", _slot_label())


class LateVisitSplit(BatchAggregationJob):
    """Counts on-time and late visits per slot, and writes the late ones to `late_visits`.

    Lateness is determined by each line's own `received_at`. A watermark would make it depend on the other
    lines in the batch, and would drop late data.
    """

    schema = "slot_start timestamp_ntz, on_time bigint, late bigint"
    keys = ("slot_start",)

    def __init__(
        self, spark: SparkSession, folder: str, grace_seconds: int = 10 * times.MINUTE
    ):
        super().__init__(spark, folder)
        self.grace_seconds = grace_seconds
        self.late_visits = BatchTable(
            spark,
            f"{self.folder}/late_visits",
            "slot_start timestamp_ntz, received_at timestamp_ntz, line_text string",
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        is_late = F.col("received_at") >= times.add_seconds(
            F.col("slot_start"), times.SLOT + self.grace_seconds
        )
        return filter_valid(parse_visits(source)).select(
            "slot_start",
            "received_at",
            is_late.alias("is_late"),
            F.when(is_late, F.col("line_text")).alias("line_text"),
        )

    def tally(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy("slot_start").agg(
            F.count_if(~F.col("is_late")).alias("on_time"),
            F.count_if("is_late").alias("late"),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.late_visits.append(batch_id, batch_df.where("is_late"))
            super().write_batch(batch_df, batch_id)


class DeduplicatedSlotCounts(BatchAggregationJob):
    """Counts visit messages per slot, deduplicating redeliveries with no time limit.

    Each batch stores bitmasks of the offsets it consumed. A redelivery sets a bit that is already set, so writes
    need no lookup, and 64 messages take one row instead of 64 rows of state.
    """

    schema = "slot_start timestamp_ntz, topic string, partition_id bigint, offset_block bigint, offset_mask bigint"
    keys = ("slot_start", "topic", "partition_id", "offset_block")

    def prepare(self, source: DataFrame) -> DataFrame:
        return filter_valid(parse_visits(extract_payload(source))).select(
            "slot_start", "topic", "partition_id", "msg_offset"
        )

    def tally(self, batch_df: DataFrame) -> DataFrame:
        return build_offset_masks(batch_df, ["slot_start"])

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(F.bit_or("offset_mask").alias("offset_mask"))

    def report(self, batch_id: BatchName = "*") -> DataFrame:
        """Count visits per batch and slot, attributing each visit to the first batch that delivered it."""
        batch_masks = self.summary.history(batch_id)
        masks = self.summary.history_around(batch_id).join(
            batch_masks, list(self.keys), "left_semi"
        )
        window = Window.partitionBy(*self.keys).orderBy(F.col("batch").cast("bigint"))
        seen_mask = F.zeroifnull(
            F.bit_or("offset_mask").over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )
        )
        new_masks = masks.withColumn(
            "offset_mask", F.col("offset_mask").bitwiseAND(F.bitwise_not(seen_mask))
        )
        is_requested_batch = F.lit(batch_id == "*") | (F.col("batch") == str(batch_id))
        first_seen = new_masks.where(is_requested_batch & (F.col("offset_mask") != 0))
        return first_seen.groupBy("batch", "slot_start").agg(
            count_messages_in_masks().alias("visits")
        )

    def result(self) -> DataFrame:
        return (
            super()
            .result()
            .groupBy("slot_start")
            .agg(count_messages_in_masks().alias("visits"))
        )


class PublishedSlotCounts(StreamJob):
    """Counts each batch of access messages per slot and publishes the counts as `(slot,count)` messages.

    Heartbeats are counted under `HEARTBEAT_KEY` and invalid visit payloads under `MALFORMED_KEY`. Other
    messages without a payload go to `quarantine`. `target` defaults to a file-backed topic in place of a broker.
    """

    interval_seconds = 5

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        target: FolderTopic | None = None,
        topic: str = COUNTS_TOPIC,
    ):
        super().__init__(spark, folder)
        self.target = target or FolderTopic(spark, f"{self.folder}/published")
        self.topic = topic
        self.quarantine = Quarantine(
            spark, f"{self.folder}/quarantine", REJECTED_MESSAGE_SCHEMA
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        reason = F.col("reason")
        fallback_key = F.when(reason == "short", HEARTBEAT_KEY).when(
            F.col("line_text").isNotNull(), MALFORMED_KEY
        )
        keyed = parse_visits(extract_payload(source)).withColumn(
            "guard_key", F.when(reason.isNotNull(), fallback_key)
        )
        classified = keyed.withColumn(
            "reason", F.when(F.col("guard_key").isNull(), reason)
        )
        return self.quarantine.mark(classified, "guard_key", "slot_start")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        slot = F.when(F.col("guard_key").isNull(), F.col("slot_start")).alias(
            "slot_start"
        )
        with self.quarantine.screen(batch_id, batch_df) as valid_df:
            counts = valid_df.groupBy("guard_key", slot).count()
            messages = counts.select(
                F.lit(self.topic).alias("topic"),
                F.lit(COUNTS_KEY).alias("key"),
                format_pair(F.coalesce("guard_key", _slot_label()), "count").alias(
                    "value"
                ),
            )
            self.target.publish(batch_id, messages)

    def report(self, batch_id: BatchName = "*") -> DataFrame:
        return self._published(batch_id).select("batch", "slot_key", "records")

    def result(self) -> DataFrame:
        """Return the totals a downstream consumer would compute from the published messages."""
        totals = (
            self._published()
            .groupBy("slot_key", "topic", "key")
            .agg(F.sum("records").alias("records"))
        )
        return totals.select(
            "slot_key",
            "records",
            F.col("topic").alias("out_topic"),
            F.col("key").alias("out_key"),
            format_pair("slot_key", "records").alias("out_value"),
        )

    def _published(self, batch_id: BatchName = "*") -> DataFrame:
        slot_key, record_count = (
            F.regexp_extract("value", r"\A\((.*),(\d+)\)\z", group) for group in (1, 2)
        )
        return self.target.published.history(batch_id).withColumns(
            {"slot_key": slot_key, "records": record_count.cast("bigint")}
        )
