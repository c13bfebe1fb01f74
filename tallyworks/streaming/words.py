"""Word counts over streams of lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.text import split_fields
from tallyworks.functions.times import HOUR, epoch_seconds, floor_time
from tallyworks.operators.pruning import build_value_range_filter
from tallyworks.operators.ranking import get_top_n_per_group
from tallyworks.plans.words.frequent import extract_words
from tallyworks.sinks.batch_tables import BatchName
from tallyworks.streaming.summaries import BatchAggregationJob


class WordCounts(BatchAggregationJob):
    """Counts delimiter-separated words. Empty tokens are counted, except trailing ones."""

    interval_seconds = 20
    schema = "word string, occurrences bigint"
    keys = ("word",)

    def __init__(self, spark: SparkSession, folder: str, delimiter: str):
        super().__init__(spark, folder)
        self.delimiter = delimiter

    def prepare(self, source: DataFrame) -> DataFrame:
        return source.select("line_text")

    def tally(self, batch_df: DataFrame) -> DataFrame:
        words = batch_df.select(
            F.explode(split_fields(F.col("line_text"), self.delimiter)).alias("word")
        )
        return words.groupBy("word").agg(F.count("*").alias("occurrences"))


class TopWordsPerHour(BatchAggregationJob):
    """Tracks the most frequent words per hour. All counts are stored, since late data can change any word's rank."""

    interval_seconds = 20
    schema = "hour_start timestamp_ntz, word string, occurrences bigint"
    keys = ("hour_start", "word")

    def __init__(self, spark: SparkSession, folder: str, top: int = 10):
        super().__init__(spark, folder)
        self.top = top

    def prepare(self, source: DataFrame) -> DataFrame:
        return source.select(
            floor_time(F.col("received_at"), HOUR).alias("hour_start"),
            "file_name",
            "line_text",
        )

    def tally(self, batch_df: DataFrame) -> DataFrame:
        return (
            extract_words(batch_df)
            .groupBy(*self.keys)
            .agg(F.count("*").alias("occurrences"))
        )

    def report(self, batch_id: BatchName = "*") -> DataFrame:
        """Return the current top words for each hour updated by a batch."""
        updated_hours = (
            self.summary.history(batch_id).select("batch", "hour_start").distinct()
        )
        counts = self.summary.partials().where(
            build_value_range_filter(
                updated_hours, epoch_seconds(F.col("hour_start")), 0
            )
        )
        return self._leaders(self.merge(counts)).join(updated_hours, "hour_start")

    def result(self) -> DataFrame:
        return self._leaders(super().result())

    def _leaders(self, counts: DataFrame) -> DataFrame:
        top_words = get_top_n_per_group(
            counts, ["hour_start"], [F.desc("occurrences"), "word"], self.top
        )
        return top_words.select("hour_start", "place", "word", "occurrences")
