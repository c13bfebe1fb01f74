"""Streaming latency metrics from the web log topic. Redelivered messages are not deduplicated."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.numbers import integer_mean
from tallyworks.functions.times import SLOT, add_seconds, epoch_seconds, floor_time
from tallyworks.operators.pruning import build_value_range_filter
from tallyworks.operators.ranking import get_latest_per_key
from tallyworks.operators.validation import filter_valid
from tallyworks.plans.weblog.latency import compute_latency_totals, mean_ms
from tallyworks.sinks.batch_tables import BatchTable
from tallyworks.sinks.quarantine import REJECTED_MESSAGE_SCHEMA
from tallyworks.sources.layouts import parse_latencies, parse_requests
from tallyworks.sources.messages import extract_payload
from tallyworks.streaming.summaries import (
    ValidatedAggregationJob,
    SummaryJob,
    BatchAggregationJob,
)

SLOTS_PER_WINDOW = 3


def _with_mean(totals: DataFrame) -> DataFrame:
    return totals.select("*", mean_ms()).drop("total_ms")


class _LatencyAggregationJob(BatchAggregationJob):
    """Stores hit counts and latency totals, which are additive across batches, and reports the integer mean."""

    interval_seconds = 5

    def tally(self, batch_df: DataFrame) -> DataFrame:
        return compute_latency_totals(batch_df, *self.keys)

    def present(self, df: DataFrame) -> DataFrame:
        return _with_mean(df)


class UrlLatency(_LatencyAggregationJob, ValidatedAggregationJob):
    """Maintains the hit count and integer mean latency per URL."""

    schema = "url string, hits bigint, total_ms bigint"
    keys = ("url",)
    quarantine_schema = REJECTED_MESSAGE_SCHEMA

    def prepare(self, source: DataFrame) -> DataFrame:
        return self.quarantine.mark(
            parse_latencies(extract_payload(source)), "url", "latency_ms"
        )


class UrlLatencyPerInterval(_LatencyAggregationJob):
    """Maintains hits and mean latency per URL and arrival interval, based on `appended_at`, not batch boundaries."""

    schema = f"interval_start timestamp_ntz, {UrlLatency.schema}"
    keys = ("interval_start", "url")

    def prepare(self, source: DataFrame) -> DataFrame:
        interval = floor_time(F.col("appended_at"), self.interval_seconds)
        return filter_valid(parse_latencies(extract_payload(source))).select(
            interval.alias("interval_start"), "url", "latency_ms"
        )


class SlowUrlAlerts(SummaryJob):
    """Maintains an alert for each URL and 15-minute sliding window whose mean latency reaches a threshold.

    Each batch stores hits and latency totals per slot and URL, and recomputes only the affected windows. Alerts are
    reported as `raised`, `updated`, or `withdrawn` (when late requests bring the mean back below the threshold).
    Spark holds no streaming state, and late requests are never dropped.
    """

    schema = "change string, window_start timestamp_ntz, url string, hits bigint, total_ms bigint"
    keys = ("window_start", "url")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold_ms: int = 500,
        min_hits: int = 3,
    ):
        super().__init__(spark, folder)
        self.threshold_ms = threshold_ms
        self.min_hits = max(1, min_hits)
        schema = f"slot_start timestamp_ntz, second bigint, {UrlLatency.schema}"
        self.tallies = BatchTable(
            spark, f"{self.folder}/tallies", schema, searched_by="second"
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        slot = floor_time(F.col("requested_at"), SLOT).alias("slot_start")
        return filter_valid(parse_requests(extract_payload(source))).select(
            slot, "url", "latency_ms"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        slot_totals = compute_latency_totals(batch_df, "slot_start", "url")
        self.tallies.append(
            batch_id,
            slot_totals.withColumn("second", epoch_seconds(F.col("slot_start"))),
        )
        batch_totals = self.tallies.read_batches([batch_id])
        totals_in_range = self.tallies.history().where(
            build_value_range_filter(
                batch_totals, F.col("second"), (SLOTS_PER_WINDOW - 1) * SLOT
            )
        )
        window_starts = F.array(
            *(
                add_seconds(F.col("slot_start"), -i * SLOT)
                for i in range(SLOTS_PER_WINDOW)
            )
        )
        is_previous = F.col("batch") != str(batch_id)
        metrics = ("hits", "total_ms")
        windows = (
            totals_in_range.join(
                batch_totals.select("url").distinct(), "url", "left_semi"
            )
            .withColumn("window_start", F.explode(window_starts))
            .groupBy(*self.keys)
            .agg(
                *(F.sum(name).alias(name) for name in metrics),
                *(
                    F.sum(F.when(is_previous, F.col(name)).otherwise(0)).alias(
                        f"earlier_{name}"
                    )
                    for name in metrics
                ),
            )
        )
        is_alert = self._is_alert("hits", "total_ms")
        was_alert = self._is_alert("earlier_hits", "earlier_total_ms")
        change_type = (
            F.when(~was_alert, "raised")
            .when(is_alert, "updated")
            .otherwise("withdrawn")
        )
        changed_alerts = windows.where(
            (F.col("hits") > F.col("earlier_hits")) & (is_alert | was_alert)
        )
        self.summary.append(batch_id, changed_alerts.withColumn("change", change_type))

    def merge(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, self.keys, ["hits"])

    def present(self, df: DataFrame) -> DataFrame:
        return _with_mean(df)

    def result(self) -> DataFrame:
        return super().result().where(F.col("change") != "withdrawn").drop("change")

    def _is_alert(self, hits_col: str, total_ms_col: str) -> Column:
        is_slow = (
            integer_mean(F.col(total_ms_col), F.col(hits_col)) >= self.threshold_ms
        )
        return F.when(F.col(hits_col) >= self.min_hits, is_slow).otherwise(False)
