"""Latency prediction from URL, response size and hour of day.

The model is additive in log latency: a per-URL intercept (`level`), an hour-of-day effect, and a slope on
the deviation of log size from the URL's mean. It is fitted from a single aggregation of the requests, and the
intercepts stay in a distributed table so that it scales to any number of URLs.
"""

import sys
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.operators.skew import join_lookup
from tallyworks.workspace import materialize

# Lower latencies are measurement errors with an undefined logarithm, so they are clamped to this value.
MIN_LATENCY_MS = 1
# Pseudo-count that shrinks each URL's intercept toward the global mean. It is divided by the URL's request count.
PRIOR_REQUESTS = 0.5


def _log_size() -> Column:
    return F.when(F.col("size_bytes") >= 0, F.log1p("size_bytes"))


@dataclass(frozen=True)
class LatencyModel:
    """Fitted log-latency model.

    `urls` holds each known URL's intercept (`level`) and mean log size (`usual_size`). Unseen URLs fall back to
    `typical_level`.
    """

    urls: DataFrame
    typical_level: float
    size_slope: float
    hour_effects: list[float]

    def predict(self, requests: DataFrame) -> DataFrame:
        """Add a `predicted_ms` column. The requests' observed latencies are not used."""
        log_latency = (
            F.coalesce("level", F.lit(self.typical_level))
            + F.lit(self.hour_effects)[F.hour("requested_at")]
            + self.size_slope * F.zeroifnull(_log_size() - F.col("usual_size"))
        )
        predicted = F.least(F.exp(log_latency), F.lit(sys.float_info.max))
        enriched = join_lookup(
            requests, self.urls, ["url"], spread="line_no", how="left"
        )
        return enriched.select(*requests.columns, predicted.alias("predicted_ms"))


def fit_latency_model(requests: DataFrame) -> LatencyModel | None:
    """Fit a latency model to `requests`, or return None if the input is empty."""
    moments = materialize(_moments_per_url_and_hour(requests), "latency-moments")
    hits = F.col("hits")
    mean_log_latency = F.col("level")
    mean_log_size = F.col("size")
    hourly_stats = (
        moments.groupBy("hour")
        .agg(
            F.sum("hits").alias("hits"),
            F.sum(hits * (mean_log_latency - F.col("url_level"))).alias("level_excess"),
            F.sum(hits * F.zeroifnull(mean_log_size - F.col("usual_size"))).alias(
                "size_excess"
            ),
            F.sum("covariation").alias("covariation"),
            F.sum("variation").alias("variation"),
            F.sum("url_share").alias("urls"),
            F.sum(F.col("url_share") * mean_log_latency).alias("url_levels"),
        )
        .collect()
    )
    if not hourly_stats:
        return None

    # A ridge penalty of 1 keeps the slope near zero when sizes have little variance.
    slope = sum(row.covariation for row in hourly_stats) / (
        1 + sum(row.variation for row in hourly_stats)
    )
    global_intercept = sum(row.url_levels for row in hourly_stats) / sum(
        row.urls for row in hourly_stats
    )
    hour_effects = [0.0] * 24
    for row in hourly_stats:
        hour_effects[row.hour] = (row.level_excess - slope * row.size_excess) / row.hits

    prior_weight = PRIOR_REQUESTS / F.sum(hits)
    weighted_sum = (
        F.sum(hits * (mean_log_latency - F.lit(hour_effects)[F.col("hour")]))
        + prior_weight * global_intercept
    )
    url_params = moments.groupBy("url").agg(
        (weighted_sum / (F.sum(hits) + prior_weight)).alias("level"),
        F.max("usual_size").alias("usual_size"),
    )
    return LatencyModel(
        materialize(url_params, "latency-model"), global_intercept, slope, hour_effects
    )


def _moments_per_url_and_hour(requests: DataFrame) -> DataFrame:
    """Compute means and co-moments of log latency and log size per URL and hour, along with URL-level means."""
    log_features = requests.select(
        "url",
        F.hour("requested_at").alias("hour"),
        F.log(F.greatest("latency_ms", F.lit(MIN_LATENCY_MS))).alias("log_latency"),
        _log_size().alias("log_size"),
    )
    valid_size_count = F.count("log_size")
    moments = log_features.groupBy("url", "hour").agg(
        F.count("*").alias("hits"),
        F.avg("log_latency").alias("level"),
        valid_size_count.alias("sized"),
        F.avg("log_size").alias("size"),
        F.zeroifnull(valid_size_count * F.covar_pop("log_latency", "log_size")).alias(
            "covariation"
        ),
        F.zeroifnull(valid_size_count * F.var_pop("log_size")).alias("variation"),
    )
    url_window = Window.partitionBy("url")

    def weighted_url_mean(value_col: str, weight_col: str) -> Column:
        return F.try_divide(
            F.sum(F.col(value_col) * F.col(weight_col)).over(url_window),
            F.sum(weight_col).over(url_window),
        )

    return moments.withColumns(
        {
            "url_share": F.col("hits") / F.sum("hits").over(url_window),
            "url_level": weighted_url_mean("level", "hits"),
            "usual_size": weighted_url_mean("size", "sized"),
        }
    )


def backtest(requests: DataFrame, test_start_date: date) -> DataFrame:
    """Train on requests before `test_start_date` and score the rest. Predict 0 if there is no training data."""
    # Fitting and scoring both scan the requests, so materialize typed columns to avoid parsing raw lines twice.
    columns = ("line_no", "log_date", "requested_at", "url", "size_bytes", "latency_ms")
    requests = materialize(requests.select(*columns), "requests")
    is_test = F.col("log_date") >= test_start_date
    model = fit_latency_model(requests.where(~is_test))
    test_requests = requests.where(is_test)
    scored = (
        model.predict(test_requests)
        if model
        else test_requests.withColumn("predicted_ms", F.lit(0.0))
    )
    return scored.select("line_no", "latency_ms", "predicted_ms")
