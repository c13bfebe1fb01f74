"""Sinks that publish messages to a topic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.sinks.batch_tables import BatchName, BatchTable

_MESSAGE_COLUMNS = ("topic", "key", "value")


class FolderTopic:
    """File-based substitute for a broker that writes each batch of `topic`, `key`, `value` rows exactly once.

    `headers` lists the DDL definitions of additional columns published with each message.
    """

    def __init__(self, spark: SparkSession, path: str, headers: Sequence[str] = ()):
        self.published = BatchTable(
            spark,
            path,
            ", ".join([*(f"{name} string" for name in _MESSAGE_COLUMNS), *headers]),
        )

    def publish(self, batch_id: BatchName, messages_df: DataFrame) -> None:
        """Publish a batch, skipping it if it has already been published."""
        self.published.append(batch_id, messages_df)


class KafkaTopic(FolderTopic):
    """Kafka sink that uses the folder as a log of published batches. Requires the Spark Kafka connector.

    Delivery is at-least-once: a batch that fails before it is logged is resent. Every message has a `batch`
    header that consumers can use to detect duplicates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        servers: str,
        headers: Sequence[str] = (),
        acks: str = "1",
    ):
        super().__init__(spark, path, headers)
        self._options = {"kafka.bootstrap.servers": servers, "kafka.acks": acks}

    def publish(self, batch_id: BatchName, messages_df: DataFrame) -> None:
        if self.published.holds(batch_id):
            return
        extra_headers = {
            name: F.col(name).cast("string")
            for name in messages_df.columns
            if name not in _MESSAGE_COLUMNS
        }
        headers = [
            F.struct(F.lit(name).alias("key"), value.cast("binary").alias("value"))
            for name, value in {"batch": F.lit(str(batch_id)), **extra_headers}.items()
        ]
        self._send(
            messages_df.select(*_MESSAGE_COLUMNS, F.array(*headers).alias("headers"))
        )
        super().publish(batch_id, messages_df)

    def _send(self, records_df: DataFrame) -> None:
        records_df.write.format("kafka").options(**self._options).save()
