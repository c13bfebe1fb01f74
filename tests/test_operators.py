"""Test the general-purpose operators against brute-force implementations on skewed data."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from functools import reduce
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyworks.operators import ordered
from tallyworks.operators.deliveries import count_messages
from tallyworks.operators.followers import count_following_events
from tallyworks.operators.halving import HIGHEST, LOWEST, halving_average
from tallyworks.operators.log_totals import add_totals_before_offset
from tallyworks.operators.quantiles import exact_percentiles
from tallyworks.operators.ranking import rank_sorted_files
from tallyworks.operators.sessions import merge_spans, to_spans
from tallyworks.operators.skew import join_lookup, with_group_totals
from tallyworks.sources.messages import POSITION_SCHEMA
from tests.support import NOON, frame, to_sorted_rows


def generate_skewed_keys(rng: Random, num_rows: int) -> list[str]:
    return [
        rng.choice(["hot", "hot", "", f"k{rng.randrange(40)}"]) for _ in range(num_rows)
    ]


def group_by_key(rows) -> dict:
    groups = defaultdict(list)
    for key, *rest in sorted(rows):
        groups[key].append(rest[-1])
    return groups


def test_ordered_scans_cross_chunk_boundaries_of_hot_key(either_session):
    rng = Random(1)
    rows = [
        (
            key,
            rng.randrange(3),
            row_id,
            None if 100 < row_id < 300 or row_id % 3 else rng.randrange(-9, 9),
        )
        for row_id, key in enumerate(generate_skewed_keys(rng, 500))
    ]
    scans = {
        "previous": ordered.previous_non_null("value"),
        "following": ordered.next_non_null("value"),
        "before": ordered.sum_before("value"),
        "after": ordered.sum_after("value"),
        "last_minute": ordered.previous_non_null("minute", rising=True),
        "next_minute": ordered.next_non_null("minute", rising=True),
    }
    df = frame(either_session, rows, "key string, minute int, number int, value int")

    def build_expected_row(row):
        preceding = sorted(
            (other for other in rows if other[0] == row[0] and other[:3] < row[:3]),
            reverse=True,
        )
        following = sorted(
            other for other in rows if other[0] == row[0] and other[:3] > row[:3]
        )
        values = [
            [other[3] for other in window if other[3] is not None]
            for window in (preceding, following)
        ]
        minutes = [
            window[0][1] if window else None for window in (preceding, following)
        ]
        return (
            *row,
            *(window[0] if window else None for window in values),
            *map(sum, values),
            *minutes,
        )

    result_df = (
        ordered.prepare_ordered_scan(df, ["key"], ["minute", "number"])
        .add(**scans)
        .rows()
    )
    assert to_sorted_rows(result_df) == sorted(map(build_expected_row, rows))


def test_hot_key_is_split_despite_ties_in_first_sort_column(strained):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("key")
    df = strained.range(12_000).select(key, F.lit(0).alias("minute"), "id")
    chunk_sizes_df = (
        ordered.prepare_ordered_scan(df, ["key"], ["minute", "id"])
        .pieces.groupBy("key", "_piece")
        .count()
    )
    assert chunk_sizes_df.agg(F.max("count")).first()[0] < 1_600


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_lookup_matches_standard_join(either_session, how):
    rows = list(enumerate([*generate_skewed_keys(Random(2), 300), *[None] * 50]))
    lookup_rows = [
        ("hot", "a"),
        ("hot", "b"),
        ("k1", "c"),
        ("unused", "d"),
        (None, "e"),
    ]
    left_df = frame(either_session, rows, "number int, key string")
    right_df = frame(either_session, lookup_rows, "key string, name string")
    assert to_sorted_rows(
        join_lookup(left_df, right_df, ["key"], "number", how)
    ) == to_sorted_rows(left_df.join(right_df, "key", how))


def test_join_lookup_distributes_hot_key_across_partitions_without_broadcast(strained):
    df = strained.range(3_000).withColumn("key", F.least("id", F.lit(5)))
    joined_df = join_lookup(df, strained.range(10).toDF("key"), ["key"], spread="id")
    assert (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 2_200
    )


def test_with_group_totals_adds_aggregates_to_each_row(either_session):
    rows = [
        (key, number) for number, key in enumerate(generate_skewed_keys(Random(3), 200))
    ]
    df = frame(either_session, rows, "key string, number int")
    result_df = with_group_totals(
        df, ["key"], "number", total=(F.sum, "number"), lowest=(F.min, "number")
    )
    groups = group_by_key(rows)
    assert to_sorted_rows(result_df) == sorted(
        (key, number, sum(groups[key]), min(groups[key])) for key, number in rows
    )


@pytest.mark.parametrize("gap", [1, 7, 1_500, 2**29, 2**45])
def test_halving_average_matches_sequential_reduce(spark, gap):
    rng = Random(gap)
    series = {
        "single": [-5],
        "worked example": [10, 20, 40],
        "stays below": [6] + [7] * 300,
        "stays above": [-6] + [-7] * 300,
        "slow decay": [HIGHEST] + [0] * 30,
        "extremes": rng.choices([LOWEST, HIGHEST], k=300),
        **{
            f"around zero {length}": rng.choices(range(-3, 4), k=length)
            for length in (31, 32, 33, 64, 300)
        },
    }
    rows = [
        (key, (index - 100) * gap, value)
        for key, values in series.items()
        for index, value in enumerate(values)
    ]
    df = frame(
        spark, rng.sample(rows, len(rows)), "key string, place bigint, value int"
    )
    expected = {
        key: reduce(lambda acc, x: math.trunc((acc + x) / 2), values)
        for key, values in series.items()
    }
    assert expected["worked example"] == 27
    assert (
        dict(to_sorted_rows(halving_average(df, ["key"], "place", "value", "average")))
        == expected
    )


def test_exact_percentiles_use_nearest_rank_method(either_session):
    rng = Random(4)
    values = [
        LOWEST,
        HIGHEST,
        0,
        0,
        0,
        *range(-50, 50),
        *rng.sample(range(LOWEST, HIGHEST), 100),
    ]
    rows = [(key, rng.choice(values)) for key in generate_skewed_keys(rng, 700)]
    percentiles = {"lowest": 0, "p1": 1, "p50": 50, "p99": 99, "highest": 100}
    result_df = exact_percentiles(
        frame(either_session, rows, "key string, value int"),
        ["key"],
        "value",
        percentiles,
        "n",
    )
    assert to_sorted_rows(result_df) == [
        (
            key,
            len(group),
            *(
                group[max(math.ceil(p * len(group) / 100), 1) - 1]
                for p in percentiles.values()
            ),
        )
        for key, group in group_by_key(rows).items()
    ]


def test_equal_keys_share_a_rank_across_files(spark, tmp_path):
    files = [["", "a", "b"], ["b", "b"], ["b"], ["b", "c", "c"], ["d"]]
    for names in files:
        frame(spark, [(name,) for name in names], "name string").coalesce(1).write.mode(
            "append"
        ).parquet(str(tmp_path))
    names = sum(files, [])
    ranked_df = rank_sorted_files(spark.read.parquet(str(tmp_path)), "name", "rank")
    assert to_sorted_rows(ranked_df) == [
        (name, names.index(name) + 1) for name in names
    ]


def test_session_continues_when_gap_equals_timeout(spark):
    timestamps = [
        NOON + timedelta(minutes=minutes) for minutes in (0, 0, 30, 59, 90, 120)
    ]
    events_df = frame(
        spark, [("u", ts) for ts in timestamps], "user string, time timestamp_ntz"
    )
    spans_df = to_spans(events_df, "user", "time", 1_800, F.count("*").alias("n"))
    sessions_df = merge_spans(spans_df, "user", 1_800, F.sum("n").alias("n"))
    assert to_sorted_rows(sessions_df) == [
        ("u", timestamps[0], timestamps[3], 4),
        ("u", timestamps[4], timestamps[5], 2),
    ]


def test_count_messages_deduplicates_redeliveries(spark):
    offsets = [-65, -1, 0, 1, 63, 64, 127, 2**32, 2**63 - 1]
    messages = [
        (topic, partition, offset, offset % 2)
        for topic in "ab"
        for partition in (0, 1)
        for offset in offsets
    ]
    deliveries_df = frame(spark, messages * 3, f"{POSITION_SCHEMA}, key int")
    assert dict(to_sorted_rows(count_messages(deliveries_df, ["key"], "n"))) == Counter(
        key for *_, key in messages
    )


def test_totals_before_offset_handle_offset_gaps_and_block_boundaries(either_session):
    log = {
        -64: "a",
        -1: "",
        0: None,
        62: "上海",
        63: "bc",
        64: "d",
        700: "e" * 70_000,
        2**63 - 1: "g",
    }
    query_offsets = [-200, -64, -1, 0, 1, 63, 63, 64, 65, 300, 700, 701, 2**63 - 1]

    def build_expected_row(row_id, offset):
        preceding = [msg_offset for msg_offset in log if msg_offset < offset]
        total_bytes = sum(
            len((log[msg_offset] or "").encode()) for msg_offset in preceding
        )
        return (
            "t",
            0,
            offset,
            row_id,
            len(preceding),
            total_bytes,
            max(preceding, default=None),
            min(set(log) - set(preceding)),
        )

    deliveries = [("t", 0, *entry) for entry in log.items()] * 2
    query_rows = [
        ("t", 0, offset, row_id) for row_id, offset in enumerate(query_offsets)
    ] + [("t", 1, 5, 0)]
    totals_df = add_totals_before_offset(
        frame(either_session, query_rows, f"{POSITION_SCHEMA}, number int"),
        frame(either_session, deliveries, f"{POSITION_SCHEMA}, msg_value string"),
        spread="number",
    )
    assert to_sorted_rows(totals_df) == [
        *(build_expected_row(*query) for query in enumerate(query_offsets)),
        ("t", 1, 5, 0, 0, 0, None, None),
    ]


@pytest.mark.parametrize("minutes", [0, 5])
def test_count_following_events_uses_inclusive_bounds(either_session, minutes):
    rng = Random(5)

    def generate_events(num_rows):
        start = datetime(1969, 12, 31, 23, 40)
        return [
            (key, start + timedelta(minutes=rng.randrange(40)))
            for key in generate_skewed_keys(rng, num_rows)
        ]

    anchors = [(row_id, *row) for row_id, row in enumerate(generate_events(400))]
    events = generate_events(120)

    def build_expected_row(row_id, key, anchor_ts):
        matches = [
            ts
            for event_key, ts in events
            if event_key == key
            and anchor_ts <= ts <= anchor_ts + timedelta(minutes=minutes)
        ]
        return row_id, key, anchor_ts, len(matches), min(matches, default=None)

    counts_df = count_following_events(
        frame(either_session, anchors, "number int, key string, time timestamp_ntz"),
        frame(either_session, events, "key string, time timestamp_ntz"),
        "key",
        "time",
        minutes,
        spread="number",
    )
    assert to_sorted_rows(counts_df) == [
        build_expected_row(*anchor) for anchor in anchors
    ]
