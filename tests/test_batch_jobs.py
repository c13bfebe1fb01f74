"""Test batch job output, quarantining and reruns. All input lines, including malformed ones, are synthetic."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyworks.catalog import QUERIES
from tallyworks.operators.cells import CELL_KEY
from tallyworks.operators.validation import BadLineError, filter_valid
from tallyworks.plans.actions import time_city
from tallyworks.plans.cells import blog, users
from tallyworks.plans.loads.typed import TypedLoad, load_valid_visit_batches
from tallyworks.plans.staff import jobs
from tallyworks.plans.weblog import reports
from tallyworks.plans.weblog.daily_stats import DailyUrlStats
from tallyworks.plans.weblog.funnels import build_funnel
from tallyworks.sinks.batch_tables import BatchTable
from tallyworks.sinks.cell_table import CellTable
from tallyworks.sources.layouts import parse_requests, parse_visits
from tallyworks.sources.tables import CELL_SCHEMA, MESSAGE_SCHEMA, SCHEMAS, read_table
from tests.support import (
    NOON,
    append_table_file,
    frame,
    create_lines_df,
    make_kafka_message,
    read_text,
    to_sorted_rows,
    write_text,
)

EMPLOYEES = [
    "1,Tom,M,10",
    "2,May,F,10",
    "3,Bob,M,20",
    "4,Ann,F,30",
    "5,Max,M,99",
    "6,Cut",
]
DEPARTMENTS = ["10,Dev,A St", "20,Ops,B St", "30,Mkt,C St", "40"]
WEB_LOG = [
    "2025-10-01 12:39 - c /a 10ms - 1",
    "2025-10-01 12:40 - c /a 20ms - 1",
    "short line",
    "2025-10-01 12:41 - c b 5ms - 1",
    "2025-10-02 12:42 - c /a 40ms - 1",
    "2025-10-01 12:43 - c /a slow - 1",
]


@pytest.fixture
def staff_files(tmp_path) -> list[str]:
    return [
        write_text(tmp_path / "emp.txt", EMPLOYEES),
        write_text(tmp_path / "dept.txt", DEPARTMENTS),
    ]


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


def read_quarantine_reasons(output_dir) -> dict[str, str]:
    return dict(
        to_sorted_rows(
            pq.read_table(output_dir / "quarantine", columns=["line_text", "reason"])
        )
    )


def test_staff_export_writes_avro_and_is_queryable_by_name(spark, staff_files, output):
    exported_df = jobs.export_staff(spark, *staff_files, str(output))
    addresses = to_sorted_rows(exported_df.select("ename", "daddr"))
    assert addresses == [
        ("Ann", "C St"),
        ("Bob", "B St"),
        ("May", "A St"),
        ("Tom", "A St"),
    ]
    assert {
        part_file.read_bytes()[:4] for part_file in output.glob("staff/part-*")
    } == {b"Obj\x01"}
    assert read_quarantine_reasons(output) == {
        "6,Cut": "field_count",
        "40": "field_count",
    }
    assert to_sorted_rows(
        spark.sql("SELECT ename FROM emp_dept WHERE dname = 'Ops'")
    ) == [("Bob",)]

    with pytest.raises(FileExistsError):
        jobs.export_staff(spark, *staff_files, str(output))
    assert (
        jobs.export_staff(spark, *staff_files, str(output), replace=True).count() == 4
    )


def test_male_headcount_is_printed_and_written_as_tsv(
    spark, staff_files, output, capsys
):
    assert to_sorted_rows(
        jobs.report_male_headcount(spark, *staff_files, str(output))
    ) == [("Dev", 1), ("Ops", 1)]
    assert read_text(output / "headcount_tsv") == ["Dev\t1", "Ops\t1"]
    assert "|  Ops|     1|" in capsys.readouterr().out


def test_matching_headcount_includes_substring_matches_in_names(
    spark, staff_files, output
):
    counts_df = jobs.report_matching_headcount(spark, *staff_files, str(output))
    assert to_sorted_rows(counts_df) == [("Dev", 2), ("Mkt", 1), ("Ops", 1)]


def test_sort_people_orders_globally_and_splits_skewed_key_across_files(
    strained, tmp_path, output
):
    people = [
        f"{first_name}|Lee|30"
        for first_name in ("𠀀", "ｚ", "ann", "Al", "", *["Ann"] * 60)
    ]
    jobs.sort_people(
        strained,
        write_text(tmp_path / "people.txt", [*people, "Bo|Ng|old", "Bo|Ng"]),
        str(output),
    )
    names_per_file = [
        pq.read_table(part_file)["name"].to_pylist()
        for part_file in sorted(output.glob("people/part-*"))
    ]
    assert sum(names_per_file, []) == sorted(
        f"Lee {person.split('|')[0]}" for person in people
    )
    assert sum("Lee Ann" in names for names in names_per_file) > 1
    assert read_quarantine_reasons(output) == {
        "Bo|Ng|old": "bad_number",
        "Bo|Ng": "field_count",
    }


def test_mean_latency_report_averages_per_url_and_quarantines_invalid_lines(
    spark, tmp_path, output
):
    reports.report_mean_latency(
        spark, write_text(tmp_path / "web.log", WEB_LOG * 2), str(output)
    )
    assert read_text(output / "report") == ["(/a,23)", "(b,5)"]
    assert read_quarantine_reasons(output) == {
        WEB_LOG[2]: "field_count",
        WEB_LOG[5]: "bad_number",
    }
    assert pq.read_table(output / "quarantine").num_rows == 4


def test_halved_latency_report_follows_input_file_order(spark, tmp_path, output):
    write_text(tmp_path / "logs" / "1.log", WEB_LOG[:1])
    write_text(tmp_path / "logs" / "2.log", WEB_LOG[1:])
    reports.report_halved_latency(spark, str(tmp_path / "logs"), str(output))
    assert read_text(output / "report") == ["(/a,27)", "(NAN,1)"]
    assert read_quarantine_reasons(output) == {WEB_LOG[5]: "bad_number"}


@pytest.mark.parametrize(
    ("table", "open_load"),
    [("weblog_lines", TypedLoad.of_requests), ("access_lines", TypedLoad.of_visits)],
)
def test_overlapping_loads_store_every_line_once(
    spark, awkward, tmp_path, table, open_load
):
    source_df = read_table(spark, awkward, table)
    loader = open_load(spark, str(tmp_path))
    for predicate in ("line_no < 200", "line_no > 300", "false", "true", "true"):
        loader.load(source_df.where(predicate))
    stored_df = (
        loader.records().select("line_no").union(loader.quarantine().select("line_no"))
    )
    assert to_sorted_rows(stored_df) == to_sorted_rows(source_df.select("line_no"))
    assert (
        loader.quarantine().join(source_df, ["line_no", "line_text"]).count()
        == loader.quarantine().count()
        > 0
    )


def test_strict_load_rejects_entire_interval_with_invalid_line(
    either_session, tmp_path
):
    visit_line = "d,u,2025/10/1 9:07,p,c,ip,1"
    lines_by_second = {0: visit_line, 9: "junk", 10: visit_line, 19: visit_line}
    rows = [
        (line_no, NOON.replace(second=second), lines_by_second[second])
        for line_no, second in enumerate(lines_by_second, start=1)
    ]
    source_df = frame(either_session, rows, SCHEMAS["access_lines"])
    table = BatchTable(either_session, str(tmp_path), SCHEMAS["access_lines"])
    batch_status_df = load_valid_visit_batches(source_df, table)
    assert to_sorted_rows(batch_status_df.drop("interval_start")) == [
        (2, 0, None, True),
        (2, 1, 2, False),
    ]
    assert to_sorted_rows(table.read().select("line_no")) == [(3,), (4,)]


def test_daily_stats_merge_late_data_and_skip_completed_loads_without_reading(
    spark, tmp_path
):
    assert DailyUrlStats(spark, str(tmp_path)).merge_load(
        "first", create_lines_df(spark, [WEB_LOG[0], WEB_LOG[4]])
    )
    restarted_stats = DailyUrlStats(spark, str(tmp_path))
    unreadable_df = spark.range(1).select(
        F.raise_error(F.lit("read again")).cast("string").alias("line_text")
    )
    assert not restarted_stats.merge_load("first", unreadable_df)
    assert restarted_stats.merge_load("second", create_lines_df(spark, [WEB_LOG[1]]))
    assert to_sorted_rows(restarted_stats.read()) == [
        (date(2025, 10, 1), "/a", 2, 30, 20, 15),
        (date(2025, 10, 2), "/a", 1, 40, 40, 40),
    ]


def test_merge_mutations_is_idempotent(spark, tmp_path):
    title_column = blog.COLUMNS["title_english"]
    cells_df = frame(
        spark,
        [("1", *title_column, "first", NOON), ("2", *title_column, "second", NOON)],
        CELL_SCHEMA,
    )
    mutations = [
        (4, "put", "1", *title_column, "last"),
        (3, "delete", "1", *title_column, None),
        (5, "delete", "2", *title_column, None),
        (6, "put", "", *title_column, "x"),
        (7, "put", "1", "other", "q", "x"),
        (8, "put", "1", "author", None, "x"),
        (9, "PUT", "1", *title_column, "x"),
        (10, "put", "1", *title_column, None),
    ]
    mutations_df = frame(
        spark,
        [(*mutation, None) for mutation in mutations * 2],
        SCHEMAS["blog_mutations"],
    )
    for _ in range(2):
        table = blog.open_blog_table(spark, f"{tmp_path}/blog", cells_df)
        blog.merge_mutations(table, mutations_df, f"{tmp_path}/quarantine")
        assert to_sorted_rows(table.scan().select("row_key", "cell_value")) == [
            ("1", "last")
        ]
    quarantined_rows = to_sorted_rows(
        BatchTable(
            spark, f"{tmp_path}/quarantine", "mutation_id bigint, reason string"
        ).read()
    )
    assert quarantined_rows == list(
        enumerate(
            ["no_row_key", "unknown_family", "no_qualifier", "unknown_op", "no_value"],
            6,
        )
    )


def test_backfill_replaces_existing_table_and_is_idempotent(spark, tmp_path):
    table = CellTable(spark, f"{tmp_path}/time_city").create_if_absent(["old"])
    table.put("old", frame(spark, [("stale", "old", "q", "1", NOON)], CELL_SCHEMA))
    actions = [
        "u1,w,2018-5-17 09:00",
        "u1,r,2018-5-17 09:04",
        "u9,w,2018-5-17 09:01",
        "u1,w",
    ]
    messages_df = frame(
        spark,
        [
            make_kafka_message("actions", *offset_and_payload)
            for offset_and_payload in enumerate(actions)
        ]
        * 2,
        MESSAGE_SCHEMA,
    )
    user_cells_df = frame(spark, [("u1", *users.CITY, "Oslo", NOON)], CELL_SCHEMA)
    for _ in range(2):
        time_city.recreate_and_backfill(
            table, messages_df, user_cells_df, f"{tmp_path}/quarantine"
        )
        counts = dict(to_sorted_rows(table.scan().select("row_key", "cell_value")))
        assert counts == {"2018-05-17 9:00 Oslo": "2", "2018-05-17 9:00 null": "1"}
    assert table.families() == ["info"]
    quarantine = BatchTable(
        spark, f"{tmp_path}/quarantine", "msg_offset bigint, reason string"
    )
    assert to_sorted_rows(quarantine.read()) == [(3, "field_count")]


def test_merge_visited_cities_upserts_only_city_cells_and_is_idempotent(
    spark, tmp_path
):
    initial_timestamp = datetime(2025, 9, 1)
    cells = [
        ("mover", *users.CITY, "Oslo", initial_timestamp),
        ("mover", "billing", "city", "Oslo", initial_timestamp),
    ]
    table = users.load_user_table(
        CellTable(spark, str(tmp_path)), frame(spark, cells, CELL_SCHEMA)
    )
    lines_df = create_lines_df(
        spark, [f"d,{user},2025/10/1 9:07,p,Bergen,ip,1" for user in ("mover", "new")]
    )
    visits_df = filter_valid(parse_visits(lines_df))

    def run_merge():
        return dict(
            to_sorted_rows(
                users.merge_visited_cities(table, visits_df).select(
                    "row_key", "outcome"
                )
            )
        )

    assert run_merge() == {"mover": "updated", "new": "inserted"}
    assert run_merge() == {"mover": "kept", "new": "kept"}
    assert to_sorted_rows(table.scan().select(*CELL_KEY, "cell_value")) == [
        ("mover", "billing", "city", "Oslo"),
        ("mover", *users.CITY, "Bergen"),
        ("new", *users.CITY, "Bergen"),
    ]


@pytest.mark.parametrize("stored", ["Oslo", None])
def test_visited_city_overrides_manual_put_or_delete(spark, tmp_path, stored):
    table = CellTable(spark, str(tmp_path)).create_if_absent(users.FAMILIES)
    manual_edit_df = frame(
        spark, [("u", *users.CITY, stored, datetime(2025, 9, 1))], CELL_SCHEMA
    )
    table.put("by-hand", manual_edit_df.withColumn("revision", F.lit(1)))
    users.merge_visited_cities(
        table,
        filter_valid(
            parse_visits(create_lines_df(spark, ["d,u,2025/10/1 9:07,p,Bergen,ip,1"]))
        ),
    )
    assert to_sorted_rows(table.scan().select("cell_value")) == [("Bergen",)]


def test_distinct_files_and_appended_lines_are_loaded_exactly_once(spark, tmp_path):
    loader = TypedLoad.of_requests(spark, f"{tmp_path}/table")
    for filename in ("a.log", "b.log"):
        loader.load_files(write_text(tmp_path / "logs" / filename, WEB_LOG[:1] * 3))
    assert loader.records().count() == 6
    write_text(tmp_path / "logs" / "a.log", WEB_LOG[:1] * 3 + ["cut"])
    write_text(tmp_path / "logs" / "b.log", WEB_LOG[1:2])
    assert loader.load_files(f"{tmp_path}/logs").records().count() == 7
    assert to_sorted_rows(loader.quarantine()) == [
        (f"file:{tmp_path}/logs/a.log", 4, "field_count", "cut")
    ]


def test_daily_stats_resume_after_interruption_when_source_has_grown(spark, tmp_path):
    append_table_file(tmp_path, "weblog_lines", enumerate(WEB_LOG[:1] * 12))
    DailyUrlStats(spark, f"{tmp_path}/stats").merge_load(
        "lines-0-2", create_lines_df(spark, WEB_LOG[:1] * 3)
    )
    for _ in range(2):
        stats_df = QUERIES["url_daily_stats_merge"](
            spark, str(tmp_path), table=f"{tmp_path}/stats"
        )
        assert to_sorted_rows(stats_df.select("hits")) == [(12,)]


def test_strict_job_reports_first_invalid_line_and_preserves_existing_output(
    spark, staff_files, tmp_path, output
):
    jobs.export_staff(spark, *staff_files, str(output))
    paths_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(
        BadLineError, match=r"emp.txt, line 6: field_count: '6,Cut' \(2 unusable"
    ):
        jobs.export_staff(spark, *staff_files, str(output), strict=True, replace=True)
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_funnel_requires_ordered_steps_within_one_session(spark):
    clicks_by_client = {
        "through": ["9:00 /a", "9:00 /b", "9:30 /other", "10:00 /a"],
        "backwards": ["9:00 /b", "9:00 /a"],
        "paused": ["9:00 /a", "9:31 /b"],
    }
    clicks = [
        (client, *click.split())
        for client, client_clicks in clicks_by_client.items()
        for click in client_clicks
    ]
    log_df = create_lines_df(
        spark,
        [f"2025-10-01 {time} - {client} {url} 1ms" for client, time, url in clicks],
    )
    funnel_df = build_funnel(
        filter_valid(parse_requests(log_df)), ["/a", "/b", "/a", "/c", "/d"]
    ).drop("session_date", "url")
    assert to_sorted_rows(funnel_df) == [
        (1, 3, 3 / 4),
        (2, 1, 1 / 3),
        (3, 1, 1),
        (4, 0, 0),
        (5, 0, None),
    ]
