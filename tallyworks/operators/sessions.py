"""Sessionization of each key's events by inactivity gap.

Before any shuffle, events are pre-aggregated into one *span* per key and time bucket, where a bucket is as long as
the gap. A bucket cannot contain two sessions, and even a hot key has at most one span per bucket: 48 per day
for a 30-minute gap.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.times import MINUTE, floor_time, seconds_between

SESSION_GAP_SECONDS = 30 * MINUTE


def to_spans(
    events: DataFrame, key: str, time_col: str, gap_seconds: int, *aggregates: Column
) -> DataFrame:
    """Group events into spans with `started_at`, `ended_at` and the given aggregates, each within one session."""
    return (
        events.groupBy(key, floor_time(F.col(time_col), gap_seconds).alias("_stretch"))
        .agg(
            F.min(time_col).alias("started_at"),
            F.max(time_col).alias("ended_at"),
            *aggregates
        )
        .drop("_stretch")
    )


def with_session_start(spans: DataFrame, key: str, gap_seconds: int) -> DataFrame:
    """Add `session_start`, shared by spans that overlap or are at most `gap_seconds` apart."""
    window = Window.partitionBy(key).orderBy("started_at", "ended_at")
    max_prev_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.coalesce(
        seconds_between(max_prev_end, F.col("started_at")) > gap_seconds, F.lit(True)
    )
    with_starts = spans.withColumn(
        "session_start", F.when(is_new_session, F.col("started_at"))
    )
    return with_starts.withColumn("session_start", F.max("session_start").over(window))


def merge_spans(
    spans: DataFrame, key: str, gap_seconds: int, *aggregates: Column
) -> DataFrame:
    """Merge spans that overlap or are at most `gap_seconds` apart.

    The results are also spans, so stored sessions can be merged incrementally with the spans of later events.
    """
    return (
        with_session_start(spans, key, gap_seconds)
        .groupBy(key, "session_start")
        .agg(F.max("ended_at").alias("ended_at"), *aggregates)
        .withColumnRenamed("session_start", "started_at")
    )
