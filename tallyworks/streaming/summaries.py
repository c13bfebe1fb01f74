"""Base classes for streaming jobs that maintain a summary table."""

from abc import abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.ranking import get_latest_per_key
from tallyworks.sinks.batch_tables import BatchName, SummaryTable
from tallyworks.sinks.quarantine import Quarantine
from tallyworks.streaming.job import StreamJob


class SummaryJob(StreamJob):
    """A job that outputs a `summary` table with one row per combination of `keys`."""

    schema: ClassVar[str]
    keys: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.summary = SummaryTable(
            spark, f"{self.folder}/summary", self.schema, self.merge
        )

    @abstractmethod
    def merge(self, df: DataFrame) -> DataFrame:
        """Merge the rows written by multiple batches into one row per key."""

    def present(self, df: DataFrame) -> DataFrame:
        """Derive output columns from stored columns, such as a mean from a total and a count."""
        return df

    def report(self, batch_id: BatchName = "*") -> DataFrame:
        return self.present(self.summary.history(batch_id))

    def result(self) -> DataFrame:
        return self.present(self.summary.read())


class BatchAggregationJob(SummaryJob):
    """Stores a partial aggregate for each batch and sums them on read, so Spark holds no streaming state."""

    @abstractmethod
    def tally(self, batch_df: DataFrame) -> DataFrame:
        """Aggregate the valid rows of one batch into rows matching `schema`."""

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(
            *(F.sum(name).alias(name) for name in df.columns if name not in self.keys)
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.summary.append(batch_id, self.tally(batch_df))


class ValidatedAggregationJob(BatchAggregationJob):
    """Aggregates valid rows and quarantines rejected ones. Input rows must first be marked by `quarantine`."""

    quarantine_schema: ClassVar[str]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.quarantine = Quarantine(
            spark, f"{self.folder}/quarantine", self.quarantine_schema
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with self.quarantine.screen(batch_id, batch_df) as valid_df:
            super().write_batch(valid_df, batch_id)


class StatefulAggregationJob(SummaryJob):
    """Maintains a running aggregate in Spark's state store and writes the rows updated by each batch.

    `version` names a column that increases with every update, identifying the latest stored row for each key.
    """

    version: ClassVar[str]

    def merge(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, self.keys, [self.version])

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.summary.append(batch_id, batch_df):
            # Spark commits the state of a replayed batch only when all its rows have been read.
            batch_df.write.format("noop").mode("append").save()
