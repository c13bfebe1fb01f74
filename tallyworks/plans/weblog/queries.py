"""Web log queries over a directory of stored tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.deliveries import count_lines_and_messages
from tallyworks.operators.validation import filter_valid
from tallyworks.plans.weblog import (
    funnels,
    latency,
    navigation,
    prediction,
    reports,
    unusual_clients,
)
from tallyworks.plans.weblog.daily_stats import DailyUrlStats
from tallyworks.sources.layouts import parse_urls
from tallyworks.sources.messages import WEBLOG_TOPIC, filter_by_topic, extract_payload
from tallyworks.sources.records import read_requests
from tallyworks.sources.tables import read_table, table_path
from tallyworks.sources.text_files import NUMBERED, restore_text_files
from tallyworks.workspace import new_output_path

SHOPPING_PATH = (navigation.HOME_PAGE, "/search", "/cart/")


def url_mean_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the text report of integer mean latency per URL."""
    log_path = restore_text_files(
        read_table(spark, data_dir, "weblog_lines"), "weblog_lines"
    )
    report = reports.report_mean_latency(
        spark, log_path, new_output_path(spark, "mean-latency"), file_format=NUMBERED
    )
    return report.select("url", "mean_ms", "report_line")


def url_halving_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the text report of exponentially weighted latency per URL, grouping malformed lines under `NAN`."""
    log_path = table_path(data_dir, "weblog_lines")
    return reports.report_halved_latency(
        spark, log_path, new_output_path(spark, "halved-latency"), file_format="parquet"
    )


def url_guarded_mean_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unweighted mean latency per URL, grouping malformed lines under `NAN`."""
    log_path = table_path(data_dir, "weblog_lines")
    output = new_output_path(spark, "guarded-latency")
    return reports.report_mean_latency(
        spark, log_path, output, guarded=True, file_format="parquet"
    ).drop("report_line")


def url_hits_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per URL across the archived log and the web log topic, deduplicating redelivered messages."""
    lines = read_table(spark, data_dir, "weblog_lines")
    messages = extract_payload(
        filter_by_topic(read_table(spark, data_dir, "broker_messages"), WEBLOG_TOPIC)
    )
    hits = count_lines_and_messages(
        filter_valid(parse_urls(lines)),
        filter_valid(parse_urls(messages)),
        "url",
        "file_hits",
        "topic_hits",
    )
    return hits.withColumn("hits", F.col("file_hits") + F.col("topic_hits"))


def url_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median and tail latencies per URL."""
    return latency.compute_url_percentiles(read_requests(spark, data_dir))


def approx_hourly_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate site-wide median and tail latencies per hour."""
    return latency.estimate_hourly_percentiles(read_requests(spark, data_dir))


def slowest_urls_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten slowest URLs for each day."""
    return latency.find_slowest_urls_per_day(read_requests(spark, data_dir))


def url_latency_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find URLs whose median latency at least doubled day over day."""
    return latency.detect_regressions(read_requests(spark, data_dir))


def section_day_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic and latency by day and site section, with subtotals."""
    return latency.section_rollup(read_requests(spark, data_dir))


def url_daily_stats_merge(
    spark: SparkSession, data_dir: str, loads: int = 3, table: str | None = None
) -> DataFrame:
    """Merge the archive into the daily latency table in incremental loads and return the result.

    If `table` is the path of an existing table, resume from its last load.
    """
    stats = DailyUrlStats(spark, table or new_output_path(spark, "daily-url-stats"))
    return stats.catch_up(read_table(spark, data_dir, "weblog_lines"), loads).read()


def client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each client's requests with a 30-minute inactivity timeout."""
    return navigation.build_sessions(read_requests(spark, data_dir))


def session_funnel(
    spark: SparkSession, data_dir: str, path: Sequence[str] = SHOPPING_PATH
) -> DataFrame:
    """Count the sessions per day that reach each funnel step in `path`."""
    return funnels.build_funnel(read_requests(spark, data_dir), path)


def url_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count direct transitions from one URL to another."""
    return navigation.SiteGraph(read_requests(spark, data_dir)).transitions()


def url_importance_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score URLs by inbound navigation flow to prioritize pages for optimization."""
    return navigation.SiteGraph(read_requests(spark, data_dir)).importance()


def url_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each URL's click depth from the home page using observed transitions."""
    return navigation.SiteGraph(read_requests(spark, data_dir)).click_depth()


def latency_prediction(
    spark: SparkSession, data_dir: str, first_day: date = date(2025, 10, 3)
) -> DataFrame:
    """Return the predicted and actual latency of each request from `first_day` onward."""
    return prediction.backtest(read_requests(spark, data_dir), first_day)


def unusual_client_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each client and flag crawlers and other outliers."""
    return unusual_clients.score_clients(read_requests(spark, data_dir))
