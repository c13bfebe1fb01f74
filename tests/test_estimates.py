"""Test that sketches stay within their error bounds and models beat simple baselines on holdout data."""

import math
import statistics
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyworks.catalog import QUERIES
from tallyworks.operators.clustering import k_means
from tallyworks.operators.validation import filter_valid
from tallyworks.plain_sql import load_statement
from tallyworks.plans.visits.audience import DailyDeviceSketches
from tallyworks.plans.visits.rhythms import forecast_day
from tallyworks.plans.weblog.prediction import backtest
from tallyworks.plans.weblog.unusual_clients import score_clients
from tallyworks.plans.words.frequent import find_frequent_words
from tallyworks.sources.layouts import parse_requests, parse_visits
from tallyworks.sources.records import read_requests, read_visits
from tests.support import NOON, frame, create_lines_df, to_sorted_rows, run_sql

HOLDOUT_DATE = date(2025, 10, 3)


@pytest.fixture(params=["medium_tables", "awkward", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query_exact_rows(data_dir: str, query_name: str, *columns: str) -> list[tuple]:
    return to_sorted_rows(run_sql(data_dir, load_statement(query_name)).select(columns))


def test_hourly_latency_quantiles_are_within_rank_error(spark, data_dir):
    latencies = defaultdict(list)
    for requested_at, latency in query_exact_rows(
        data_dir, "weblog_typed_load", "requested_at", "latency_ms"
    ):
        latencies[requested_at.replace(minute=0)].append(latency)
    result = to_sorted_rows(QUERIES["approx_hourly_latency_quantiles"](spark, data_dir))
    assert {hour: hits for hour, hits, *_ in result} == {
        hour: len(values) for hour, values in latencies.items()
    }
    for hour, hits, *estimates in result:
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            assert estimate in latencies[hour]
            assert (
                sum(value < estimate for value in latencies[hour])
                <= (quantile + 0.002) * hits
            )
            assert (
                sum(value <= estimate for value in latencies[hour])
                >= (quantile - 0.002) * hits
            )


def assert_frequency_estimates(estimates: dict, exact_counts: Counter) -> None:
    total = exact_counts.total()
    assert {
        word for word, count in exact_counts.items() if count >= 0.005 * total
    } <= set(estimates)
    for word, estimate in estimates.items():
        assert exact_counts[word] >= 0.004 * total
        assert abs(estimate - exact_counts[word]) <= 0.001 * total


def test_frequent_words_across_both_feeds(either_session, data_dir):
    lines = to_sorted_rows(
        run_sql(data_dir, "SELECT file_name, line_text FROM word_lines")
    )
    counts = Counter(
        word
        for name, text in lines
        for word in text.split("," if name is None else " ")
        if word
    )
    assert_frequency_estimates(
        dict(
            to_sorted_rows(QUERIES["approx_frequent_words"](either_session, data_dir))
        ),
        counts,
    )


def test_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark):
    counts = Counter({"hot": 30_000, "just in": 500, "just out": 399})
    counts.update(f"rare {i}" for i in range(100_000 - counts.total()))
    words = Random(1).sample(list(counts.elements()), counts.total())
    assert_frequency_estimates(
        dict(
            to_sorted_rows(
                find_frequent_words(
                    frame(spark, [(word,) for word in words], "word string")
                )
            )
        ),
        counts,
    )


def test_rolling_device_estimates_are_within_tolerance(spark, data_dir):
    devices = defaultdict(set)
    for province, ts, device in query_exact_rows(
        data_dir, "access_typed_load", "province", "visited_at", "open_id"
    ):
        if device:
            devices[province, ts.date()].add(device)
    result = to_sorted_rows(QUERIES["approx_rolling_visitors"](spark, data_dir))
    assert [row[:2] for row in result] == sorted(devices)
    for province, day, *estimates in result:
        daily_devices = [
            devices[province, day - timedelta(days_ago)] for days_ago in range(3)
        ]
        assert estimates == pytest.approx(
            [len(daily_devices[0]), len(set().union(*daily_devices))], rel=0.05, abs=2
        )


def test_device_sketches_merge_across_loads_and_days(spark, tmp_path):
    def create_visits_df(start_id, end_id, day):
        columns = {
            "open_id": F.col("id").cast("string"),
            "province": F.lit("North"),
            "visited_at": F.lit(day),
        }
        return spark.range(start_id, end_id).withColumns(columns)

    sketches = DailyDeviceSketches(spark, str(tmp_path))
    sketches.add("first", create_visits_df(0, 100_000, date(2025, 10, 1)))
    sketches.add(
        "second",
        create_visits_df(50_000, 150_000, date(2025, 10, 1)).union(
            create_visits_df(0, 200_000, date(2025, 10, 3))
        ),
    )
    estimates = [
        count for row in to_sorted_rows(sketches.estimates(days=3)) for count in row[2:]
    ]
    assert estimates == pytest.approx([150_000, 150_000, 200_000, 200_000], rel=0.05)


def test_streaming_user_estimates_are_within_tolerance(spark, data_dir):
    expected = query_exact_rows(
        data_dir, "city_slot_distinct_users", "slot_start", "city", "actions", "users"
    )
    result = to_sorted_rows(QUERIES["stream_approx_city_slot_users"](spark, data_dir))
    assert [row[:3] for row in result] == [row[:3] for row in expected]
    assert [row[3] for row in result] == pytest.approx(
        [row[3] for row in expected], rel=0.05, abs=1
    )


def test_each_city_is_assigned_to_nearest_centroid(spark, data_dir):
    hourly_visits = defaultdict(Counter)
    for province, city, ts in query_exact_rows(
        data_dir, "access_typed_load", "province", "city", "visited_at"
    ):
        hourly_visits[province, city][ts.hour] += 1
    result = to_sorted_rows(QUERIES["city_rhythm_clusters"](spark, data_dir))
    assert [row[:3] for row in result] == [
        (*key, counts.total())
        for key, counts in sorted(hourly_visits.items())
        if counts.total() >= 20
    ]

    clusters = defaultdict(list)
    for province, city, visits, cluster in result:
        clusters[cluster].append(
            [hourly_visits[province, city][hour] / visits for hour in range(24)]
        )
    assert sorted(clusters) == ([0, 1, 2] if result else [])
    centroids = {
        cluster: list(map(statistics.fmean, zip(*profiles)))
        for cluster, profiles in clusters.items()
    }
    for cluster, profiles in clusters.items():
        for profile in profiles:
            min_distance = min(
                math.dist(profile, centroid) for centroid in centroids.values()
            )
            assert math.dist(profile, centroids[cluster]) <= min_distance + 0.001


def test_k_means_caps_clusters_at_distinct_point_count(spark):
    points_df = frame(
        spark, [([0.0, 1.0],)] * 5 + [([1.0, 0.0],)], "point array<double>"
    )
    assert Counter(row.cluster for row in k_means(points_df, "point", 3).collect()) == {
        0: 5,
        1: 1,
    }


def test_latency_predictions_beat_training_median_baseline(spark, medium_tables):
    requests = query_exact_rows(
        medium_tables, "weblog_typed_load", "line_no", "latency_ms", "log_date"
    )
    training_median = statistics.median(
        latency for _, latency, day in requests if day < HOLDOUT_DATE
    )
    predictions = to_sorted_rows(QUERIES["latency_prediction"](spark, medium_tables))
    assert [row[:2] for row in predictions] == [
        row[:2] for row in requests if row[2] >= HOLDOUT_DATE
    ]
    median_abs_error = statistics.median(
        abs(latency - predicted) for _, latency, predicted in predictions
    )
    assert median_abs_error <= 0.7 * statistics.median(
        abs(latency - training_median) for _, latency, _ in predictions
    )


def test_predictions_are_finite_and_have_no_target_leakage(either_session, awkward):
    requests_df = read_requests(either_session, awkward)
    masked_latency = F.when(
        F.col("log_date") < HOLDOUT_DATE, F.col("latency_ms")
    ).otherwise(0)
    predictions, masked_predictions = (
        dict(to_sorted_rows(backtest(df, HOLDOUT_DATE).drop("latency_ms")))
        for df in (requests_df, requests_df.withColumn("latency_ms", masked_latency))
    )
    assert predictions and all(
        0 <= predicted < math.inf for predicted in predictions.values()
    )
    assert masked_predictions == pytest.approx(predictions)


def test_predicts_high_latency_for_consistently_slow_url(spark):
    latencies = [("/export", 120_000), ("/a", 100), ("/b", 200)] * 10
    lines_df = create_lines_df(
        spark,
        [
            f"2025-10-0{day} 9:00 - c {url} {ms}ms - 1"
            for day in (2, 3)
            for url, ms in latencies
        ],
    )
    for _, latency, predicted in to_sorted_rows(
        backtest(filter_valid(parse_requests(lines_df)), HOLDOUT_DATE)
    ):
        assert predicted == pytest.approx(latency, rel=0.05)


def test_predicts_zero_without_training_data(spark, awkward):
    assert {
        row.predicted_ms
        for row in backtest(read_requests(spark, awkward), date(1900, 1, 1)).collect()
    } == {0}


@pytest.mark.parametrize(
    ("tables", "allowed"), [("medium_tables", 1.0), ("large_tables", 0.7)]
)
def test_forecast_beats_constant_baseline(spark, request, tables, allowed):
    data_dir = request.getfixturevalue(tables)
    visit_dates = [
        ts.date()
        for (ts,) in query_exact_rows(data_dir, "access_typed_load", "visited_at")
    ]
    baseline = sum(
        HOLDOUT_DATE - timedelta(6) <= day < HOLDOUT_DATE for day in visit_dates
    ) / (6 * 288)
    slots = to_sorted_rows(QUERIES["slot_traffic_forecast"](spark, data_dir))
    assert [slot for slot, *_ in slots] == [
        datetime(2025, 10, 3) + timedelta(minutes=5 * n) for n in range(288)
    ]
    assert sum(visits for _, visits, _ in slots) == visit_dates.count(HOLDOUT_DATE)
    squared_error = sum((visits - forecast) ** 2 for _, visits, forecast in slots)
    assert squared_error < allowed * sum(
        (visits - baseline) ** 2 for _, visits, _ in slots
    )


def test_forecast_uses_old_history_and_is_robust_to_outlier_timestamps(spark):
    timestamps = [
        f"2025/9/{day} {hour}:{minute}"
        for day in (1, 2)
        for hour in range(24)
        for minute in range(0, 60, 5)
    ]
    visits_df = filter_valid(
        parse_visits(
            create_lines_df(
                spark,
                [f"d,u,{ts},p,c,ip,1" for ts in [*timestamps * 2, "1970/1/1 0:00"]],
            )
        )
    )
    assert [
        forecast
        for *_, forecast in to_sorted_rows(forecast_day(visits_df, HOLDOUT_DATE))
    ] == pytest.approx([2] * 288, rel=1e-3)


def test_forecast_does_not_use_holdout_data(spark, data_dir):
    visits_df = read_visits(spark, data_dir)
    with_holdout, without_holdout = (
        [forecast for *_, forecast in to_sorted_rows(forecast_day(df, HOLDOUT_DATE))]
        for df in (visits_df, visits_df.where(F.col("visited_at") < HOLDOUT_DATE))
    )
    assert len(with_holdout) == 288 and min(with_holdout) >= 0
    assert without_holdout == pytest.approx(with_holdout)


def test_flags_crawler_and_request_flood_as_anomalies(either_session):
    # Synthetic traffic.
    rng = Random(2)
    normal_rows = [
        (
            f"reader {i}",
            NOON + timedelta(minutes=rng.randrange(30)),
            f"/page/{rng.randrange(20)}",
        )
        for i in range(200)
        for _ in range(rng.randint(2, 12))
    ]
    crawler_rows = [
        ("crawler", NOON + timedelta(minutes=i), f"/archive/{i}") for i in range(60)
    ]
    flood_rows = [("flood", NOON, "/page/1")] * 400
    rows = [*normal_rows, *crawler_rows, *flood_rows, ("stray", NOON, "/old-link")]
    scored_df = score_clients(
        frame(
            either_session,
            rows,
            "client string, requested_at timestamp_ntz, url string",
        )
    )
    assert scored_df.count() == 203
    assert dict(
        to_sorted_rows(scored_df.where("unusual").select("client", "main_trait"))
    ) == {
        "crawler": "rare_pages",
        "flood": "sustained_pace",
    }


def test_flags_low_volume_scrapers_in_long_tail_traffic(spark):
    # Synthetic traffic: users slowly browsing a long-tailed catalogue, plus scrapers making 12 to 30 requests each.
    rng = Random(7)
    pages = [f"/item/{i}" for i in range(3000)]
    cumulative_weights = list(
        accumulate(1 / rank**1.2 for rank in range(1, len(pages) + 1))
    )
    rows = []
    for client in range(1000):
        is_scraper = client < 10
        num_requests = (
            12 + 2 * client if is_scraper else 1 + int(rng.expovariate(1 / 15))
        )
        arrival_seconds = accumulate(
            rng.expovariate(1 / (8 if is_scraper else 120)) for _ in range(num_requests)
        )
        urls = rng.choices(
            pages,
            cum_weights=None if is_scraper else cumulative_weights,
            k=num_requests,
        )
        rows += [
            (str(client), NOON + timedelta(minutes=secs // 60), url)
            for secs, url in zip(arrival_seconds, urls)
        ]
    scored_df = score_clients(
        frame(spark, rows, "client string, requested_at timestamp_ntz, url string")
    )
    flagged_counts = Counter(
        int(row.client) < 10 for row in scored_df.where("unusual").collect()
    )
    assert flagged_counts[True] == 10 and flagged_counts[False] <= 2


@pytest.mark.parametrize(
    "tables", ["small_tables", "medium_tables", "large_tables", "awkward", "empty"]
)
def test_scores_all_clients_and_flags_exactly_the_crawlers(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    request_counts = Counter(
        client
        for (client,) in query_exact_rows(data_dir, "weblog_typed_load", "client")
    )
    clients = QUERIES["unusual_client_detection"](spark, data_dir).collect()
    assert {row.client: row.requests for row in clients} == request_counts
    # Crawlers in the sample logs use these IP ranges. In the `awkward` fixture, a guest client floods the site.
    crawlers = {
        client
        for client in request_counts
        if client.startswith(("192.0.2.", "198.51.", "guest"))
    }
    assert {row.client for row in clients if row.unusual} == crawlers
