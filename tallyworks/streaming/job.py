"""Base class for streaming jobs, providing the job folder, checkpointing and run modes."""

import itertools
import threading
import time
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyworks import filesystem
from tallyworks.sinks.batch_tables import BatchName
from tallyworks.sinks.console import print_batch
from tallyworks.workspace import scratch_scope

_NAME_MARKER = "_NAME."

# Unless the session overrides these defaults, store state in RocksDB rather than on the heap, upload only the
# state changelog for each batch, and let Spark coalesce a small cached batch into few output files.
_STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and its own tables in `folder`.

    When restarted with the same folder, the job resumes from its checkpoint. Spark may then replay the last
    micro-batch, which the tables detect and skip.
    """

    interval_seconds = 10

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    @cached_property
    def name(self) -> str:
        """Unique job name, persisted in the job folder, that identifies this job's batches in a shared table."""
        markers = filesystem.glob(self.spark, f"{self.folder}/{_NAME_MARKER}*")
        if markers:
            return markers[0].rpartition(_NAME_MARKER)[2]
        name = f"{type(self).__name__}_{uuid.uuid4().hex[:12]}"
        filesystem.touch(self.spark, f"{self.folder}/{_NAME_MARKER}{name}")
        return name

    @abstractmethod
    def prepare(self, source: DataFrame) -> DataFrame:
        """Build the stream for `write_batch`. Filters here are pushed down to the source, and state is checkpointed."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the output of one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def report(self, batch_id: BatchName = "*") -> DataFrame:
        """Return the per-batch results for one batch or all batches, identified by the `batch` column."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the cumulative result of all batches processed so far."""

    def start(
        self,
        source: DataFrame,
        interval_seconds: int | None = None,
        *,
        console: bool = False,
    ) -> StreamingQuery:
        """Run one micro-batch per trigger interval until stopped. With `console`, preview each batch's results."""
        trigger = {
            "processingTime": f"{interval_seconds or self.interval_seconds} seconds"
        }
        return self._launch(source, trigger, console)

    def catch_up(
        self,
        source: DataFrame,
        *,
        max_batches: int | None = None,
        console: bool = False,
    ) -> Self:
        """Process all currently available data, or at most `max_batches` micro-batches, then stop."""
        batch_counter = itertools.count(1)

        def stop_at_limit() -> None:
            if next(batch_counter) == max_batches:
                self._stop_from_batch()

        self._launch(
            source, {"availableNow": True}, console, stop_at_limit
        ).awaitTermination()
        return self

    def _launch(
        self,
        source: DataFrame,
        trigger: dict,
        console: bool,
        after_batch: Callable[[], None] = lambda: None,
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.write_batch(batch_df, batch_id)
            if console:
                print_batch(
                    f"{type(self).__name__}, batch {batch_id}", self.report(batch_id)
                )
            after_batch()

        writer = (
            self.prepare(source)
            .writeStream.queryName(self.name)
            .outputMode("update")
            .foreachBatch(process_batch)
        )
        with _stream_defaults(source.sparkSession):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/checkpoint"
            )

    def _stop_from_batch(self) -> None:
        """Stop the query from within a batch. Uses another thread because `stop` blocks on the running batch."""
        query = next(
            query for query in self.spark.streams.active if query.name == self.name
        )
        threading.Thread(target=query.stop).start()
        while query.isActive:
            time.sleep(0.005)


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the streaming defaults for any unset config keys.

    A query copies the session config when it starts, so the defaults are only needed within this block.
    """
    with _START_LOCK, ExitStack() as stack:
        for key, value in _STREAM_DEFAULTS.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
                stack.callback(spark.conf.unset, key)
        yield
