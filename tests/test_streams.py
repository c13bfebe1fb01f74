"""Tests for streaming jobs across micro-batches, restarts and replays."""

import os
import signal
from datetime import timedelta
from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql import functions as F

from tallyworks.catalog import QUERIES
from tallyworks.plans.cells.blog import open_blog_table
from tallyworks.plans.cells.users import CITY
from tallyworks.sinks import batch_tables
from tallyworks.sinks.cell_table import CellTable
from tallyworks.sinks.commit_log import CommitLog, read_commits
from tallyworks.sources.messages import POSITION_SCHEMA
from tallyworks.sources.streams import stream_folder_lines, record, replay_in_batches
from tallyworks.sources.tables import SCHEMAS, read_table, stream_table
from tallyworks.streaming import blog, cities, topics, users, visits, weblog, words
from tallyworks.streaming.live import run_until_stopped
from tests import awkward_tables
from tests.support import (
    NOON,
    append_table_file,
    frame,
    make_kafka_message,
    to_sorted_rows,
    side_by_side,
    write_text,
)

ACCESS_LINES = ("access_lines", "true")
MESSAGES = ("broker_messages", "true")
ACCESS, WEBLOG, ACTIONS = (
    ("broker_messages", f"topic = '{topic}'")
    for topic in ("access", "weblog", "actions")
)

# Statement name -> ((source table, filter condition), job class, *argument names).
JOBS = {
    "stream_line_slot_counts": (ACCESS_LINES, visits.SlotCounts),
    "stream_slot_counts_per_interval": (ACCESS_LINES, visits.SlotCountsPerInterval),
    "stream_late_visit_split": (ACCESS_LINES, visits.LateVisitSplit),
    "stream_slot_counts_to_topic": (ACCESS, visits.PublishedSlotCounts),
    "stream_deduplicated_slot_counts": (ACCESS, visits.DeduplicatedSlotCounts),
    "stream_url_mean_latency": (WEBLOG, weblog.UrlLatency),
    "stream_url_mean_per_interval": (WEBLOG, weblog.UrlLatencyPerInterval),
    "stream_slow_url_alerts": (WEBLOG, weblog.SlowUrlAlerts),
    "stream_comma_word_count": (
        ("word_lines", "file_name IS NULL"),
        words.WordCounts,
        "comma",
    ),
    "stream_top_words_per_hour": (("word_lines", "true"), words.TopWordsPerHour),
    "stream_city_slot_upsert": (
        ACTIONS,
        cities.CitySlotTotals,
        "user_cells",
        "time_city",
    ),
    "stream_city_slot_last_interval_wins": (
        ACTIONS,
        cities.CitySlotLatest,
        "user_cells",
        "time_city",
    ),
    "city_slot_distinct_users": (ACTIONS, cities.CitySlotUsers, "user_cells"),
    "stream_user_running_state": (ACTIONS, users.UserTotals),
    "stream_user_sessions": (ACTIONS, users.UserSessions),
    "stream_visit_action_join": (MESSAGES, users.VisitFollowUps),
    "stream_blog_upsert": (("blog_mutations", "true"), blog.CellUpserts, "blog"),
    "stream_topic_router": (MESSAGES, topics.TopicRouter),
    "stream_offset_ledger": (MESSAGES, topics.OffsetLedger, "group"),
    "stream_resume_from_commits": (
        MESSAGES,
        topics.ResumedConsumer,
        "group",
        "topic",
        "commits",
        "log",
    ),
}


def fail_after_batch_write(job):
    """Patch the job to fail after writing its next batch, before Spark commits the batch to the checkpoint."""
    original_write = job.write_batch

    def write_and_fail(batch_df, batch_id):
        original_write(batch_df, batch_id)
        raise RuntimeError("staged crash")

    job.write_batch = write_and_fail
    return job


def run_with_restarts(spark, data_dir: str, work_dir: Path, name: str):
    """Run a job on its source table in three out-of-order chunks, restarting for each and injecting one failure."""
    (table, condition), job_class, *argument_names = JOBS[name]
    load_table = partial(read_table, spark, data_dir)
    argument_factories = {
        "comma": lambda: ",",
        "group": lambda: "archiver",
        "topic": lambda: "actions",
        "commits": lambda: load_table("offset_commits"),
        "log": lambda: load_table("broker_messages"),
        "user_cells": lambda: partial(load_table, "user_city_cells"),
        "time_city": lambda: CellTable(spark, f"{work_dir}/time_city"),
        "blog": lambda: open_blog_table(
            spark, f"{work_dir}/blog", load_table("blog_cells")
        ),
    }

    def make_job():
        return job_class(
            spark,
            f"{work_dir}/job",
            *(argument_factories[argument]() for argument in argument_names),
        )

    rows = awkward_tables.build_tables()[table]
    append_table_file(work_dir, table, rows[0::3])
    source_df = stream_table(spark, str(work_dir), table).where(condition)
    make_job().catch_up(source_df)
    append_table_file(work_dir, table, rows[1::3])
    with pytest.raises(StreamingQueryException, match="staged crash"):
        fail_after_batch_write(make_job()).catch_up(source_df)
    append_table_file(work_dir, table, rows[2::3])
    job = make_job().catch_up(source_df)
    return job.result().toArrow(), job.report().select("batch").distinct().count()


@pytest.fixture(scope="module", params=["spark", "strained"])
def restarted(request, awkward, tmp_path_factory):
    session = request.getfixturevalue(request.param)
    work_dir = tmp_path_factory.mktemp("restarts")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(batch_tables, "BATCHES_PER_SEGMENT", 2)
        with side_by_side(
            request,
            lambda name: run_with_restarts(session, awkward, work_dir / name, name),
        ) as futures:
            yield futures


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends rows to a source table and runs a job on them as one micro-batch."""

    def run_batch(job, rows, table="broker_messages", **options):
        append_table_file(tmp_path, table, rows)
        return job.catch_up(stream_table(spark, str(tmp_path), table), **options)

    return run_batch


@pytest.fixture
def folder(tmp_path) -> str:
    return f"{tmp_path}/job"


def test_file_stream_counts_old_and_new_files_once_and_reports_each_batch(
    spark, tmp_path, folder
):
    write_text(tmp_path / "inbox" / "a.txt", ["to be  or", "   ", ""])
    source_df = stream_folder_lines(spark, str(tmp_path / "inbox"))
    words.WordCounts(spark, folder, " ").catch_up(source_df)
    os.utime(
        write_text(tmp_path / "inbox" / "written-long-ago.txt", ["to be "]),
        (10**9, 10**9),
    )
    job = words.WordCounts(spark, folder, " ").catch_up(source_df)
    assert dict(to_sorted_rows(job.result())) == {"": 2, "be": 2, "or": 1, "to": 2}
    assert to_sorted_rows(job.report(1)) == [("be", 1, "1"), ("to", 1, "1")]


def test_recorded_stream_resumes_across_reconnects(spark, tmp_path, folder):
    for connection_id, text in enumerate(["a,b", "b"]):
        write_text(tmp_path / str(connection_id) / "lines.txt", [text])
        recorder, recorded_df = record(
            stream_folder_lines(spark, f"{tmp_path}/{connection_id}"), f"{folder}/heard"
        )
        recorder.processAllAvailable()
        recorder.stop()
        job = words.WordCounts(spark, folder, ",").catch_up(recorded_df)
    assert to_sorted_rows(job.report()) == [("a", 1, "0"), ("b", 1, "0"), ("b", 1, "1")]


def test_console_output_is_truncated_after_ten_rows(spark, deliver, folder, capsys):
    line = (1, NOON, None, ",".join("abcdefghijk"))
    deliver(words.WordCounts(spark, folder, ","), [line], "word_lines", console=True)
    expected = [
        "--- WordCounts, batch 0 ---",
        *(f"({word},1)" for word in "abcdefghij"),
        "...",
    ]
    assert capsys.readouterr().out.splitlines() == expected


def test_live_console_returns_printed_rows_and_stops_streams(
    spark, small_tables, capsys
):
    result_rows = QUERIES["stream_live_console"](spark, small_tables).collect()
    printed_lines = capsys.readouterr().out.splitlines()
    assert {row.job for row in result_rows} == {
        "SlotCounts",
        "WordCounts",
        "UrlLatency",
    }
    assert len(result_rows) == 30 and all(
        row.result in printed_lines for row in result_rows
    )
    assert spark.streams.active == []


def test_live_run_stops_gracefully_on_signal_and_raises_on_failure(
    spark, tmp_path, folder
):
    write_text(tmp_path / "inbox" / "a.txt", ["word"])
    source_df = stream_folder_lines(spark, str(tmp_path / "inbox"))
    with pytest.raises(StreamingQueryException, match="staged crash"):
        run_until_stopped(
            {fail_after_batch_write(words.WordCounts(spark, folder, " ")): source_df}
        )

    interrupted_job = words.WordCounts(spark, folder, " ")
    interrupted_job.write_batch = lambda batch_df, batch_id: signal.raise_signal(
        signal.SIGINT
    )
    run_until_stopped({interrupted_job: source_df})
    assert spark.streams.active == []


def test_late_visits_are_written_to_side_table(spark, deliver, folder):
    arrivals = enumerate(
        NOON + timedelta(seconds=seconds) for seconds in (-60, 899, 900)
    )
    rows = [
        (line_no, arrival_time, f"d,u{line_no},2025/10/1 12:04,p,c,ip,1")
        for line_no, arrival_time in arrivals
    ]
    job = deliver(visits.LateVisitSplit(spark, folder), rows, "access_lines")
    assert to_sorted_rows(job.result()) == [(NOON, 2, 1)]
    assert to_sorted_rows(job.late_visits.read()) == [(NOON, *rows[2][1:])]


def test_publishes_per_batch_counts_and_quarantines_invalid_json(
    spark, deliver, folder
):
    # The malformed messages are synthetic test data.
    visit = "d,u,2018/5/4 19:04,p,c,ip,1"
    malformed = [
        ("access", 0, 2, None, "{}", NOON),
        ("access", 0, 3, None, "not an envelope", NOON),
    ]
    job = visits.PublishedSlotCounts(spark, folder)
    deliver(
        job,
        [
            make_kafka_message("access", 0, visit),
            make_kafka_message("access", 1, "a,b"),
            *malformed,
        ],
    )
    deliver(job, [make_kafka_message("access", 4, visit)] * 2)
    assert to_sorted_rows(job.target.published.history()) == [
        ("cunchu", "key", "(1,1)", "0"),
        ("cunchu", "key", "(2018/05/04 19:00,1)", "0"),
        ("cunchu", "key", "(2018/05/04 19:00,2)", "1"),
        ("cunchu", "key", "(NAN,1)", "0"),
    ]
    assert to_sorted_rows(job.quarantine.read()) == [
        ("access", 0, 3, "not an envelope", "bad_json")
    ]


def test_late_low_latency_requests_withdraw_alert(spark, deliver, folder):
    def make_requests(latency, offsets):
        return [
            make_kafka_message("weblog", offset, f"2025-10-01 12:00 - c /a {latency}ms")
            for offset in offsets
        ]

    job = deliver(weblog.SlowUrlAlerts(spark, folder), make_requests(500, range(3)))
    assert to_sorted_rows(job.result()) == [
        (NOON - timedelta(minutes=minutes), "/a", 3, 500) for minutes in (10, 5, 0)
    ]
    assert to_sorted_rows(deliver(job, make_requests(499, [3])).result()) == []


def test_alerts_report_changes_and_accept_any_event_time(spark, deliver, folder):
    def make_request(url, event_time, latency=900):
        return make_kafka_message("weblog", 0, f"{event_time} - c {url} {latency}ms")

    def get_changes(batch_id):
        return set(to_sorted_rows(job.report(batch_id).select("url", "change")))

    now = "2025-10-01 12:00"
    job = weblog.SlowUrlAlerts(spark, folder, min_hits=1)
    future_request = make_request("/ahead", "2037-01-01 12:00")
    deliver(
        job,
        [
            make_request("/a", now),
            make_request("/b", now),
            make_request("/fast", now, 200),
            future_request,
        ],
    )
    deliver(
        job,
        [
            make_request("/a", now),
            make_request("/b", now, 1),
            make_request("/straggler", "2025-09-01 11:00"),
        ],
    )
    assert get_changes(0) == {("/a", "raised"), ("/b", "raised"), ("/ahead", "raised")}
    assert get_changes(1) == {
        ("/a", "updated"),
        ("/b", "withdrawn"),
        ("/straggler", "raised"),
    }
    assert not (Path(folder) / "checkpoint" / "state").exists()


def test_console_shows_cumulative_top_words(spark, deliver, folder, capsys):
    job = deliver(
        words.TopWordsPerHour(spark, folder, top=2),
        [(1, NOON, None, "z,z,z,a,b,c")],
        "word_lines",
    )
    deliver(job, [(2, NOON, None, "c")], "word_lines", console=True)
    assert capsys.readouterr().out.splitlines()[1:] == [
        f"({NOON},1,z,3)",
        f"({NOON},2,c,2)",
    ]


def test_redelivered_visits_are_deduplicated(spark, deliver, folder, monkeypatch):
    monkeypatch.setattr(batch_tables, "BATCHES_PER_SEGMENT", 2)
    job = visits.DeduplicatedSlotCounts(spark, folder)
    for offsets in ([0, 1], [1], [0, 2]):
        deliver(
            job,
            [
                make_kafka_message("access", offset, "d,u,2025/10/1 12:04,p,c,ip,1")
                for offset in offsets
            ],
        )
    assert [to_sorted_rows(job.report(batch_id)) for batch_id in range(3)] == [
        [("0", NOON, 2)],
        [],
        [("2", NOON, 1)],
    ]


def test_invalid_records_are_quarantined_with_reject_reason(spark, deliver, tmp_path):
    # The malformed records are synthetic test data.
    slots_job = deliver(
        visits.SlotCounts(spark, f"{tmp_path}/slots"),
        [(1, NOON, "d,u,never")],
        "access_lines",
    )
    assert to_sorted_rows(slots_job.quarantine.read()) == [
        (NOON, "d,u,never", "bad_time")
    ]

    malformed = [
        make_kafka_message("t", 0, "d t - c /a slow,r,never"),
        ("t", 0, 1, None, None, NOON),
    ]
    latency_job = deliver(weblog.UrlLatency(spark, f"{tmp_path}/latency"), malformed)
    load_empty_users = partial(frame, spark, [], SCHEMAS["user_city_cells"])
    totals_job = cities.CitySlotTotals(
        spark, f"{tmp_path}/totals", load_empty_users, CellTable(spark, f"{tmp_path}/a")
    )
    deliver(totals_job, [])
    for job, reason in [(latency_job, "bad_number"), (totals_job, "bad_time")]:
        assert to_sorted_rows(job.quarantine.read()) == [
            ("t", 0, 0, malformed[0][4], reason),
            ("t", 0, 1, None, "no_value"),
        ]

    invalid_mutation = (1, "put", "row", "other", "q", "value", NOON)
    posts_table = CellTable(spark, f"{tmp_path}/b").create_if_absent(["post"])
    upsert_job = deliver(
        blog.CellUpserts(spark, f"{tmp_path}/upserts", posts_table),
        [invalid_mutation],
        "blog_mutations",
    )
    assert to_sorted_rows(upsert_job.quarantine.read()) == [
        (*invalid_mutation, "unknown_family")
    ]


def test_router_writes_typed_records_and_dead_letters(spark, deliver, folder):
    action = "u,r,2025-10-1 12:00"
    request = "2025-10-01 12:00 - c /a 5ms - 9"
    visit = "d,u,2025/10/1 12:00,p,c,ip,1"
    valid = [
        make_kafka_message("actions", 0, action),
        make_kafka_message("weblog", 1, request),
        make_kafka_message("access", 2, visit),
    ]
    invalid = [
        make_kafka_message("access", 3, action),
        make_kafka_message("other", 4, action),
    ]
    job = deliver(topics.TopicRouter(spark, folder), valid + invalid)
    assert {
        topic: to_sorted_rows(table.read()) for topic, table in job.records.items()
    } == {
        "actions": [("actions", 0, 0, "u", "r", NOON, NOON)],
        "weblog": [("weblog", 0, 1, NOON.date(), NOON, "c", "/a", 5, 9)],
        "access": [("access", 0, 2, "d", "u", NOON, NOON, "p", "c", "ip", 1)],
    }
    expected_dead_letters = [
        ("access", 0, 3, invalid[0][4], "malformed"),
        ("other", 0, 4, invalid[1][4], "unknown_topic"),
    ]
    assert to_sorted_rows(job.dead_letters.read()) == expected_dead_letters


def test_router_counts_malformed_and_duplicate_messages_without_scanning_output_tables(
    spark, deliver, folder
):
    # The malformed messages are synthetic test data.
    action = make_kafka_message("actions", 0, "u,r,2025-10-1 12:00")
    malformed = [
        ("access", None, None, None, None, NOON),
        ("weblog", 0, 1, None, "", NOON),
        (None, *action[1:]),
    ]
    job = topics.TopicRouter(spark, folder)
    for batch in ([], [action, action, *malformed], [action]):
        deliver(job, batch)
    dead_letter_counts = [
        (None, "malformed", 1),
        ("access", "no_payload", 1),
        ("weblog", "short", 1),
    ]
    assert (
        to_sorted_rows(job.dead_letters.read().groupBy("topic", "outcome").count())
        == dead_letter_counts
    )
    assert to_sorted_rows(job.result()) == [
        *dead_letter_counts[:2],
        ("actions", "ok", 3),
        dead_letter_counts[2],
    ]
    assert job.records["actions"].read().count() == 3
    assert [to_sorted_rows(job.report(batch_id)) for batch_id in (0, 2)] == [
        [],
        [("2", "actions", "ok", 1)],
    ]
    routed_files = {
        file
        for table in (job.dead_letters, *job.records.values())
        for file in table.read().inputFiles()
    }
    assert routed_files.isdisjoint(
        [*job.result().inputFiles(), *job.report(1).inputFiles()]
    )


def test_router_result_includes_batches_written_without_counts(spark, deliver, folder):
    action = make_kafka_message("actions", 0, "u,r,2025-10-1 12:00")
    job_without_counts = topics.TopicRouter(spark, folder)
    job_without_counts.counts = Mock()
    deliver(job_without_counts, [action])
    assert to_sorted_rows(
        deliver(topics.TopicRouter(spark, folder), [action]).result()
    ) == [("actions", "ok", 2)]


def test_city_lookup_is_rebuilt_only_when_user_table_changes(strained, tmp_path):
    lookup = cities.CityLookup(
        partial(read_table, strained, str(tmp_path), "user_city_cells")
    )
    append_table_file(tmp_path, "user_city_cells", [("u", *CITY, "Oslo", NOON)])
    assert lookup.cities() is lookup.cities()
    append_table_file(
        tmp_path, "user_city_cells", [("u", *CITY, "Bergen", NOON + timedelta(1))]
    )
    assert to_sorted_rows(lookup.cities()) == [("u", "Bergen")]


def test_late_action_merges_two_sessions(spark, deliver, folder):
    def make_action(offset, event_time):
        return make_kafka_message("actions", offset, f"u,r,2025-10-1 {event_time}")

    job = deliver(
        users.UserSessions(spark, folder),
        [make_action(0, "12:00"), make_action(1, "13:00")],
    )
    assert job.result().count() == 2
    assert to_sorted_rows(deliver(job, [make_action(2, "12:30")]).result()) == [
        ("u", NOON, NOON + timedelta(hours=1), 3)
    ]


def test_emits_only_updated_users(spark, deliver, folder):
    first_batch = [
        make_kafka_message("actions", 0, "a,w,2025-10-1 12:00"),
        make_kafka_message("actions", 1, "b,r,2025-10-1 12:00"),
    ]
    job = deliver(
        deliver(users.UserTotals(spark, folder), first_batch),
        [make_kafka_message("actions", 2, "a,d,2025-10-1 11:00")],
    )
    assert to_sorted_rows(job.report(1)) == [
        ("a", 2, 1, NOON - timedelta(hours=1), NOON, "w", "1")
    ]


def test_user_city_update_applies_from_next_batch(spark, deliver, tmp_path, folder):
    load_user_cells = partial(read_table, spark, str(tmp_path), "user_city_cells")
    job = cities.CitySlotTotals(
        spark, folder, load_user_cells, CellTable(spark, f"{tmp_path}/time_city")
    )
    for offset, city in enumerate(["Oslo", "Bergen"]):
        append_table_file(
            tmp_path, "user_city_cells", [("u", *CITY, city, NOON + timedelta(offset))]
        )
        deliver(job, [make_kafka_message("actions", offset, "u,r,2025-10-1 9:07")])
    counts = dict(to_sorted_rows(job.result().select("row_key", "cell_value")))
    assert counts == {"2025-10-01 9:05 Oslo": "1", "2025-10-01 9:05 Bergen": "1"}


def test_shared_table_scopes_batch_ids_by_normalized_job_path(spark, deliver, tmp_path):
    def make_job(name):
        load_empty_users = partial(frame, spark, [], SCHEMAS["user_city_cells"])
        return cities.CitySlotTotals(
            spark,
            f"{tmp_path}/{name}",
            load_empty_users,
            CellTable(spark, f"{tmp_path}/time_city"),
        )

    with pytest.raises(StreamingQueryException, match="staged crash"):
        deliver(
            fail_after_batch_write(make_job("first")),
            [make_kafka_message("actions", 0, "u,r,2025-10-1 9:07")],
        )
    assert to_sorted_rows(
        deliver(make_job("./first"), []).result().select("cell_value")
    ) == [("1",)]
    assert to_sorted_rows(
        deliver(make_job("second"), []).result().select("cell_value")
    ) == [("2",)]


def test_visits_and_actions_join_across_batches_and_hours_in_either_order(
    spark, deliver, folder
):
    job = users.VisitFollowUps(spark, folder)
    deliver(job, [make_kafka_message("actions", 0, "u,r,2025-10-1 12:03")])
    deliver(job, [make_kafka_message("access", 0, "d,u,2025/10/1 11:58,p,c,ip,1")])
    deliver(
        job,
        [
            make_kafka_message("actions", 1, "u,r,2025-10-1 12:00"),
            make_kafka_message("actions", 2, "u,r,2025-10-1 12:04"),
        ],
    )
    assert to_sorted_rows(job.result()) == [
        (0, 0, "u", NOON - timedelta(minutes=2), 2, NOON)
    ]


def test_offset_ledger_resumes_after_stop_and_commits_no_offsets_for_empty_batch(
    spark, tmp_path, folder
):
    for offsets in ([1, 3, 3], [], [4, 9]):
        append_table_file(
            tmp_path,
            "broker_messages",
            [make_kafka_message("t", offset, "") for offset in offsets],
        )
    source_df = stream_table(spark, str(tmp_path), "broker_messages", files_per_batch=1)
    stopped_job = topics.OffsetLedger(spark, folder, "group").catch_up(
        source_df, max_batches=1
    )
    assert stopped_job.ledger.holds(0) and not stopped_job.ledger.holds(1)
    ledger = topics.OffsetLedger(spark, folder, "group").catch_up(source_df).ledger
    assert to_sorted_rows(ledger.read().drop("batch_no")) == [
        ("group", "t", 0, 1, 4, 3),
        ("group", "t", 0, 4, 10, 2),
    ]


@pytest.mark.parametrize(
    ("resume_at", "start"), [("from_offset", 1), ("until_offset", 4)]
)
def test_consumer_resumes_at_start_or_end_of_last_batch(
    spark, deliver, folder, resume_at, start
):
    messages = [
        *(make_kafka_message("t", offset, "") for offset in range(6)),
        make_kafka_message("t", 0, "", partition=1),
    ]
    commits = [
        (1, "g", "t", 0, 0, 5, 6, NOON),
        (2, "g", "t", 0, None, 1, 4, NOON),
        (3, "other", "t", 1, 0, 9, 9, NOON),
    ]
    input_dfs = frame(spark, commits, SCHEMAS["offset_commits"]), frame(
        spark, messages, SCHEMAS["broker_messages"]
    )
    job = deliver(
        topics.ResumedConsumer(spark, folder, "g", "t", *input_dfs, resume_at),
        messages * 2,
    )
    assert job.start_offsets() == {"t": {0: start, 1: None}}
    assert to_sorted_rows(job.result().select("partition_id", "msg_offset")) == [
        *((0, offset) for offset in range(start, 6)),
        (1, 0),
    ]
    committed_df = job.ledger.commits().where(F.col("partition_id") == 0)
    assert to_sorted_rows(
        committed_df.select("group_name", "commit_id", "from_offset", "until_offset")
    ) == [("g", 0, start, 6)]


@pytest.mark.parametrize(
    ("resume_at", "first"), [("from_offset", 4), ("until_offset", 6)]
)
def test_consumer_resumes_from_ledger_of_another_job(
    spark, deliver, tmp_path, monkeypatch, resume_at, first
):
    monkeypatch.setattr(batch_tables, "BATCHES_PER_SEGMENT", 2)
    previous_job = topics.OffsetLedger(spark, f"{tmp_path}/earlier", "g")
    for start in (0, 2, 4):
        deliver(
            previous_job,
            [
                make_kafka_message("t", start, ""),
                make_kafka_message("t", start + 1, ""),
            ],
        )
    commits_df = read_commits(spark, previous_job.folder)
    resumed_job = topics.ResumedConsumer(
        spark, f"{tmp_path}/later", "g", "t", commits_df, resume_at=resume_at
    )
    assert to_sorted_rows(
        deliver(resumed_job, [make_kafka_message("t", 6, "")])
        .result()
        .select("msg_offset")
    ) == [*zip(range(first, 7))]


def test_consumer_rejects_null_commit_id(spark, folder):
    commits_df = frame(
        spark, [(None, "g", "t", 0, 0, 1, 2, NOON)], SCHEMAS["offset_commits"]
    )
    with pytest.raises(PySparkException, match="no commit_id"):
        topics.ResumedConsumer(spark, folder, "g", "t", commits_df)


def test_new_consumer_replays_only_last_batch_per_topic_and_commits_new_offsets(
    spark, deliver, tmp_path
):
    commit_log = CommitLog(spark, f"{tmp_path}/commits")
    commit_log.commit(
        "elsewhere", 0, "other", frame(spark, [("a", 0, 77)], POSITION_SCHEMA)
    )
    first_job = topics.GroupConsumer(
        spark, f"{tmp_path}/first", "g", ["a", "b"], commit_log
    )
    deliver(
        first_job,
        [
            make_kafka_message("a", 0, ""),
            make_kafka_message("a", 0, "", partition=1),
            make_kafka_message("b", 0, ""),
            make_kafka_message("c", 0, ""),
        ],
    )
    deliver(first_job, [make_kafka_message("a", 1, "")])
    commit_log.compact()
    second_job = topics.GroupConsumer(
        spark, f"{tmp_path}/second", "g", ["a", "b"], commit_log, "from_offset"
    )
    deliver(second_job, [make_kafka_message("a", 5, "", partition=2)])
    assert to_sorted_rows(second_job.result().drop("msg_value")) == [
        ("a", 0, 1),
        ("a", 2, 5),
        ("b", 0, 0),
    ]
    assert to_sorted_rows(
        commit_log.read().select(
            "group_name", "topic", "partition_id", "from_offset", "until_offset"
        )
    ) == [
        ("g", "a", 0, 1, 2),
        ("g", "a", 1, 1, 1),
        ("g", "a", 2, 5, 6),
        ("g", "b", 0, 0, 1),
        ("other", "a", 0, 77, 78),
    ]


def test_group_consumer_commits_and_reports_without_rescanning_messages(
    spark, deliver, tmp_path, folder
):
    commit_log = Mock(wraps=CommitLog(spark, f"{tmp_path}/commits"))
    job = deliver(
        topics.GroupConsumer(spark, folder, "g", None, commit_log),
        [make_kafka_message("t", offset, "") for offset in (3, 4, 8)],
    )
    assert to_sorted_rows(commit_log.read().select("from_offset", "until_offset")) == [
        (3, 9)
    ]
    for df in (commit_log.commit.call_args.args[-1], job.report(0), job.report()):
        assert df.inputFiles() == job.ledger.read().inputFiles()


def test_group_consumer_counts_messages_with_null_fields_and_deduplicates(
    spark, deliver, tmp_path, folder
):
    # The incomplete messages are synthetic test data.
    edge_cases = [
        ("t", 0, 1, "é"),
        ("t", 0, 1, "abc"),
        ("t", 0, 4, None),
        ("t", 1, None, None),
        (None, None, 7, ""),
    ]
    commit_log = CommitLog(spark, f"{tmp_path}/commits")
    job = topics.GroupConsumer(spark, folder, "g", None, commit_log)
    for batch in (edge_cases * 2, [], [("t", 0, 4, None), ("t", 0, 6, "x")]):
        deliver(job, [(*position, None, value, NOON) for *position, value in batch])
    assert to_sorted_rows(job.report()) == [
        ("0", None, None, 7, 7, 1, 0),
        ("0", "t", 0, 1, 4, 3, 5),
        ("0", "t", 1, None, None, 1, 0),
        ("2", "t", 0, 6, 6, 1, 1),
    ]
    committed_df = commit_log.read().select(
        "topic", "partition_id", "from_offset", "until_offset"
    )
    assert to_sorted_rows(committed_df) == [
        (None, None, 7, 8),
        ("t", 0, 6, 7),
        ("t", 1, None, None),
    ]


@pytest.mark.parametrize("files", [1, 30])
def test_replay_uses_multiple_batches_regardless_of_file_count(
    spark, tmp_path, folder, files
):
    for file_index in range(files):
        append_table_file(
            tmp_path,
            "broker_messages",
            [
                make_kafka_message("t", offset, "")
                for offset in range(file_index, 60, files)
            ],
        )
    source_df = replay_in_batches(
        read_table(spark, str(tmp_path), "broker_messages"), batches=3
    )
    job = topics.OffsetLedger(spark, folder, "g").catch_up(source_df)
    assert (
        to_sorted_rows(job.result()) == [("t", 0, 0, 60, 60)]
        and 3 <= job.report().count() <= 5
    )
