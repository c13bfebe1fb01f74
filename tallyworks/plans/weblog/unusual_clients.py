"""Anomaly detection for crawlers and other clients with unusual browsing behavior.

Each client is scored on three features: `volume`, `sustained_pace` and `rare_pages`. The last two are averages,
so they are independent of request volume. Feature baselines and the score threshold are estimated from the log
itself using quantiles, which are robust to a few extreme clients.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.skew import with_group_totals
from tallyworks.workspace import materialize

# Standard deviation floors for log and ratio features, so tiny differences stay insignificant at near-zero variance.
MIN_LOG_SPREAD, MIN_SHARE_SPREAD = 0.25, 0.05
# Minimum anomaly threshold, equivalent to two standard deviations in each of two features.
MIN_THRESHOLD = 4.0
# Number of top scores excluded in a small log so that they do not inflate the threshold.
MIN_TAIL_CLIENTS = 3
# Quantiles at -1, 0 and +1 standard deviations of a normal distribution.
_QUANTILES = [0.16, 0.5, 0.84]


class _ClientFeature(NamedTuple):
    """A per-client `value` averaged over `observations`. `noise` is the aggregate for per-observation variance."""

    value: Column
    observations: Column
    noise: Column
    min_spread: float

    def norm(self) -> Column:
        quantiles = F.percentile_approx(self.value, _QUANTILES).alias("quantiles")
        median_observations = F.percentile_approx(self.observations, 0.5).alias(
            "observations"
        )
        return F.struct(
            quantiles, median_observations, F.zeroifnull(self.noise).alias("noise")
        )

    def excess(
        self,
        quantiles: list[float] | None,
        median_observations: int | None,
        noise: float,
    ) -> Column:
        """Return a non-negative robust z-score, shrunk for small samples and zero for a single observation."""
        low, median, high = quantiles or (0.0, 0.0, 0.0)
        between_variance = max(
            ((high - low) / 2) ** 2 - noise / (median_observations or 1),
            self.min_spread**2,
        )
        stddev = F.sqrt(
            between_variance + F.try_divide(F.lit(noise), self.observations)
        )
        shrinkage = F.try_divide(self.observations - 1, self.observations)
        return F.greatest(shrinkage * (self.value - median) / stddev, F.lit(0.0))


def build_client_profiles(requests: DataFrame) -> DataFrame:
    """Compute `requests`, `active_minutes`, `peak_per_minute`, distinct `pages` and `page_reach` per client.

    A page's reach is the logarithm of the number of clients that requested it. `page_reach` is the mean reach over
    the client's requests, and `reach_variance` is the variance over the client's distinct pages.
    """
    clicks = materialize(requests.select("client", "requested_at", "url"), "clicks")
    rate_stats = (
        clicks.groupBy("client", "requested_at")
        .count()
        .groupBy("client")
        .agg(
            F.sum("count").alias("requests"),
            F.count("*").alias("active_minutes"),
            F.max("count").alias("peak_per_minute"),
        )
    )
    page_counts = clicks.groupBy("client", "url").count().withColumn("one", F.lit(1))
    reach = F.log("clients")
    mean_reach = F.sum(F.col("count") * reach) / F.sum("count")
    reach_stats = (
        with_group_totals(page_counts, ["url"], "client", clients=(F.sum, "one"))
        .groupBy("client")
        .agg(
            F.count("*").alias("pages"),
            mean_reach.alias("page_reach"),
            F.variance(reach).alias("reach_variance"),
        )
    )
    return rate_stats.join(reach_stats, "client")


def score_clients(
    requests: DataFrame, expected_false_positives: float = 0.02
) -> DataFrame:
    """Return each client's profile, anomaly `score`, top feature (`main_trait`) and `unusual` flag.

    The score is the client's highest feature z-score, multiplied by the second highest if that exceeds 1: a human
    may browse quickly or visit rare pages, but seldom does both. The threshold is extrapolated from the tail of the
    scores so that, on average, `expected_false_positives` normal clients exceed it across the whole log.
    """
    profiles = materialize(build_client_profiles(requests), "client-profiles")
    follow_ups = F.col("requests") - 1
    burst_ratio = F.try_divide(F.col("requests") - F.col("active_minutes"), follow_ups)
    features = {
        "volume": _ClientFeature(
            F.log("requests"), F.col("requests"), F.lit(0.0), MIN_LOG_SPREAD
        ),
        "sustained_pace": _ClientFeature(
            burst_ratio,
            follow_ups,
            F.avg(burst_ratio) * (1 - F.avg(burst_ratio)),
            MIN_SHARE_SPREAD,
        ),
        "rare_pages": _ClientFeature(
            -F.col("page_reach"),
            F.col("pages"),
            F.avg("reach_variance"),
            MIN_LOG_SPREAD,
        ),
    }
    baselines = profiles.agg(
        *(feature.norm().alias(name) for name, feature in features.items())
    ).first()
    z_scores = [
        F.struct(
            feature.excess(*baselines[name]).alias("excess"), F.lit(name).alias("trait")
        )
        for name, feature in features.items()
    ]
    top_feature = F.col("ranked")[0]
    second_feature = F.col("ranked")[1]
    scored_df = profiles.withColumn(
        "ranked", F.sort_array(F.array(*z_scores), asc=False)
    )
    scored_df = scored_df.withColumn(
        "score",
        top_feature["excess"] * F.greatest(second_feature["excess"], F.lit(1.0)),
    )
    return scored_df.select(
        "client",
        "requests",
        "pages",
        "peak_per_minute",
        "score",
        F.when(F.col("score") > 0, top_feature["trait"]).alias("main_trait"),
        (
            F.col("score") >= _estimate_threshold(scored_df, expected_false_positives)
        ).alias("unusual"),
    )


def _estimate_threshold(scored_df: DataFrame, expected_false_positives: float) -> float:
    """Estimate the anomaly threshold by fitting an exponential tail to the median and 90th percentile scores."""
    num_clients = scored_df.count()
    if num_clients <= 2 * MIN_TAIL_CLIENTS:
        return MIN_THRESHOLD
    tail_share = max(0.1, MIN_TAIL_CLIENTS / num_clients)
    median, upper = scored_df.agg(
        F.percentile_approx("score", [0.5, 1 - tail_share])
    ).first()[0]
    return max(
        MIN_THRESHOLD,
        upper
        + (upper - median)
        * math.log(
            num_clients * tail_share / expected_false_positives, 0.5 / tail_share
        ),
    )
