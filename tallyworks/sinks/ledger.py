"""Consumer offset tracking and offset-based message deduplication."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.deliveries import PARTITION_KEY, offset_block
from tallyworks.sinks.batch_tables import BatchTable
from tallyworks.sources.messages import POSITION_COLUMNS, POSITION_SCHEMA
from tallyworks.workspace import cached, materialize

LEDGER_SCHEMA = (
    "group_name string, batch_no bigint, topic string, partition_id bigint, from_offset bigint, "
    "until_offset bigint, deliveries bigint"
)
# Maximum number of earlier batches to read individually. Above this, reading the table's segments is cheaper.
FEW_BATCHES_THRESHOLD = 32


def compute_offset_ranges(deliveries: DataFrame, **aggregates: Column) -> DataFrame:
    """Compute each partition's offset range (end exclusive), `deliveries` count and any extra `aggregates`."""
    return deliveries.groupBy(*PARTITION_KEY).agg(
        F.min("msg_offset").alias("from_offset"),
        (F.max("msg_offset") + 1).alias("until_offset"),
        F.count("*").alias("deliveries"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )


class Ledger(BatchTable):
    """A log of a consumer group's consumed offset ranges, with one row per batch and partition read.

    `aggregates` are extra integer aggregates over the messages, computed in the same pass as the ranges.
    """

    def __init__(
        self, spark: SparkSession, path: str, group: str, **aggregates: Column
    ):
        super().__init__(
            spark,
            path,
            ", ".join([LEDGER_SCHEMA, *(f"{name} bigint" for name in aggregates)]),
        )
        self.group, self.totals = group, aggregates

    def record(self, batch_id: int, deliveries: DataFrame) -> None:
        """Idempotently commit the offset ranges of a batch."""
        batch_metadata = {"group_name": F.lit(self.group), "batch_no": F.lit(batch_id)}
        self.append(
            batch_id,
            compute_offset_ranges(deliveries, **self.totals).withColumns(
                batch_metadata
            ),
        )

    def bounds(self, batch_id: int) -> DataFrame:
        """Return the first and last offsets that a batch consumed from each partition."""
        offsets = F.array("from_offset", F.col("until_offset") - 1)
        return self.read_batches([batch_id]).select(
            *PARTITION_KEY, F.explode(offsets).alias("msg_offset")
        )

    def commits(self) -> DataFrame:
        """Return the ledger in the schema expected by offset reports and resuming consumers."""
        return self.read().withColumn("commit_id", F.col("batch_no"))

    def overlapping(self, deliveries: DataFrame) -> DataFrame:
        """Return the `batch_no` of each batch whose offset range may contain any of `deliveries`.

        Offsets are compared in blocks, so a late duplicate matches its original batch rather than every batch since.
        """
        min_offsets = compute_offset_ranges(deliveries).select(
            *PARTITION_KEY, F.col("from_offset").alias("lowest")
        )
        ranges = (
            self.read()
            .join(min_offsets, list(PARTITION_KEY))
            .where(F.col("lowest") < F.col("until_offset"))
        )
        ranges = materialize(
            ranges.select(*PARTITION_KEY, "batch_no", "from_offset", "until_offset"),
            "ranges",
        )
        if ranges.isEmpty():
            return ranges.select("batch_no").limit(0)
        end_offsets = ranges.groupBy(*PARTITION_KEY).agg(
            F.max("until_offset").alias("end")
        )
        blocks = deliveries.groupBy(*PARTITION_KEY, offset_block())
        blocks = blocks.agg(
            F.min("msg_offset").alias("first"), F.max("msg_offset").alias("last")
        )
        late_blocks = blocks.join(end_offsets, list(PARTITION_KEY)).where(
            F.col("first") < F.col("end")
        )
        overlaps = (F.col("from_offset") <= F.col("last")) & (
            F.col("first") < F.col("until_offset")
        )
        return (
            ranges.join(late_blocks, list(PARTITION_KEY))
            .where(overlaps)
            .select("batch_no")
            .distinct()
        )


class MessageTable(BatchTable):
    """A table that stores each message exactly once, deduplicating within and across batches.

    No per-message state is kept. A batch is compared only with earlier batches whose offset ranges in the ledger
    overlap its own. There are none as long as offsets arrive in order.
    """

    def __init__(
        self, spark: SparkSession, path: str, payload_schema: str, ledger: Ledger
    ):
        super().__init__(spark, path, f"{POSITION_SCHEMA}, {payload_schema}")
        self.ledger = ledger

    def take(self, batch_id: int, deliveries: DataFrame) -> DataFrame:
        """Deduplicate and store a batch, commit its offset ranges, and return the new messages."""
        messages = deliveries.distinct()
        if self.ledger.is_empty():
            self.append(batch_id, messages)
        elif not self.holds(batch_id):
            with cached(messages):
                deduplicated_df = messages
                if (existing_df := self._holding(messages)) is not None:
                    # Semi-join first so that a small batch can be matched without shuffling the earlier batches.
                    duplicates_df = existing_df.join(
                        messages, list(POSITION_COLUMNS), "left_semi"
                    )
                    deduplicated_df = messages.join(
                        duplicates_df, list(POSITION_COLUMNS), "left_anti"
                    )
                self.append(batch_id, deduplicated_df)
        new_messages = self.read_batches([batch_id])
        self.ledger.record(batch_id, new_messages)
        return new_messages

    def _holding(self, messages: DataFrame) -> DataFrame | None:
        """Return a superset of the stored duplicates of `messages`, or None if no offset ranges overlap."""
        batch_ids = [
            row.batch_no
            for row in self.ledger.overlapping(messages)
            .limit(FEW_BATCHES_THRESHOLD + 1)
            .collect()
        ]
        if not batch_ids:
            return None
        return (
            self.read()
            if len(batch_ids) > FEW_BATCHES_THRESHOLD
            else self.read_batches(batch_ids)
        )
