"""Hit counts and latency per URL, day and site section. Means are truncated toward zero."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.numbers import integer_mean
from tallyworks.functions.text import url_section
from tallyworks.functions.times import HOUR, floor_time
from tallyworks.operators.quantiles import exact_percentiles
from tallyworks.operators.ranking import get_top_n_per_group

PERCENTILES = {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99}


def compute_latency_totals(requests: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate `hits` and `total_ms` per key. Unlike means, these are additive across batches."""
    return requests.groupBy(*keys).agg(
        F.count("*").alias("hits"), F.sum("latency_ms").alias("total_ms")
    )


def mean_ms() -> Column:
    """Return the integer mean latency column for the output of `compute_latency_totals`."""
    return integer_mean("total_ms", "hits").alias("mean_ms")


def compute_mean_latency(requests: DataFrame, *keys: str) -> DataFrame:
    """Compute the record count and both the integer and exact mean latency per key."""
    exact_mean = (F.col("total_ms") / F.col("hits")).alias("exact_mean_ms")
    return compute_latency_totals(requests, *keys).select(
        *keys, F.col("hits").alias("records"), mean_ms(), exact_mean
    )


def compute_url_percentiles(requests: DataFrame) -> DataFrame:
    """Compute the exact min, p50, p95, p99 and max latency per URL."""
    return exact_percentiles(
        requests,
        ["url"],
        "latency_ms",
        {"min_ms": 0, **PERCENTILES, "max_ms": 100},
        "hits",
    )


def estimate_hourly_percentiles(
    requests: DataFrame, accuracy: int = 2_000
) -> DataFrame:
    """Estimate hourly p50, p95 and p99 latency with a bounded-size sketch. Rank error is at most `1 / accuracy`."""
    quantiles = [percent / 100 for percent in PERCENTILES.values()]
    hourly_stats = requests.groupBy(
        floor_time(F.col("requested_at"), HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("hits"),
        F.percentile_approx("latency_ms", quantiles, accuracy).alias("estimates"),
    )
    estimates = [
        F.col("estimates")[index].alias(name) for index, name in enumerate(PERCENTILES)
    ]
    return hourly_stats.select("hour_start", "hits", *estimates)


def find_slowest_urls_per_day(
    requests: DataFrame, top_n: int = 10, min_hits: int = 5
) -> DataFrame:
    """Return each day's `top_n` URLs by mean latency, among those with at least `min_hits` requests."""
    daily_means = (
        compute_latency_totals(requests, "log_date", "url")
        .where(F.col("hits") >= min_hits)
        .select("log_date", "url", "hits", mean_ms())
    )
    slowest = get_top_n_per_group(
        daily_means, ["log_date"], [F.desc("mean_ms"), "url"], top_n
    )
    return slowest.select("log_date", "place", "url", "hits", "mean_ms")


def detect_regressions(
    requests: DataFrame, factor: float = 2, min_hits: int = 5
) -> DataFrame:
    """Find days when a URL's median latency is at least `factor` times the previous day's, which must be positive."""
    medians = exact_percentiles(
        requests, ["url", "log_date"], "latency_ms", {"median_ms": 50}, "hits"
    )
    url_window = Window.partitionBy("url").orderBy("log_date")
    previous_median = F.col("previous_median_ms").cast("bigint")
    return (
        medians.where(F.col("hits") >= min_hits)
        .withColumns(
            {
                f"previous_{name}": F.lag(name).over(url_window)
                for name in ("log_date", "hits", "median_ms")
            }
        )
        .where(F.datediff("log_date", "previous_log_date") == 1)
        .where((previous_median > 0) & (F.col("median_ms") >= previous_median * factor))
        .drop("previous_log_date")
    )


def section_rollup(requests: DataFrame) -> DataFrame:
    """Aggregate hits, distinct clients, bytes and latency by day and site section, with subtotals and a grand total."""
    # Pre-aggregate per client so the cube does not expand every individual request.
    per_client = requests.groupBy(
        "log_date", url_section(F.col("url")).alias("section"), "client"
    ).agg(
        F.count("*").alias("hits"),
        F.sum("latency_ms").alias("total_ms"),
        F.sum("size_bytes").alias("size_bytes"),
    )
    levels = F.lit(["date_section", "date", "section", "all"])
    return (
        per_client.cube("log_date", "section")
        .agg(
            levels[F.grouping_id()].alias("level"),
            F.sum("hits").alias("hits"),
            F.count_distinct("client").alias("clients"),
            F.zeroifnull(F.sum("size_bytes")).alias("size_bytes"),
            F.sum("total_ms").alias("total_ms"),
        )
        .where(F.col("hits") > 0)
        .select(
            "level", "log_date", "section", "hits", "clients", "size_bytes", mean_ms()
        )
    )
