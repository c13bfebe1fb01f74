"""Test the CLI in-process, using the shared test SparkSession."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallyworks import cli
from tallyworks.catalog import QUERIES
from tallyworks.plain_sql import load_statement
from tallyworks.sources import streams
from tallyworks.sources.tables import stream_table
from tests.support import (
    append_table_file,
    assert_same_rows,
    make_kafka_message,
    read_text,
    to_sorted_rows,
    run_sql,
    write_text,
)


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_command(*args) -> str:
        cli.main(list(map(str, args)))
        return capsys.readouterr().out

    return run_command


def test_query_writes_result_and_rejects_existing_output(
    run, small_tables, tmp_path, capsys
):
    command = ("query", "blog_wide_rows", small_tables, "--output", tmp_path / "posts")
    run(*command)
    assert_same_rows(
        pq.read_table(tmp_path / "posts"),
        run_sql(small_tables, load_statement("blog_wide_rows")),
    )
    with pytest.raises(SystemExit, match="1"):
        run(*command)
    assert "already exists" in capsys.readouterr().err


def test_file_jobs_accept_paths_and_options(run, tmp_path):
    run(
        "mean-latency",
        write_text(tmp_path / "web.log", ["d t - c /a 7ms", "cut"]),
        tmp_path / "means",
        "--guarded",
    )
    assert read_text(tmp_path / "means" / "report") == ["(/a,7)", "(NAN,1)"]

    staff_paths = write_text(tmp_path / "emp", ["1,Ann,F,10", "2,Bo,M,10"]), write_text(
        tmp_path / "dept", ["10,Dev,x"]
    )
    run("matching-headcount", *staff_paths, tmp_path / "counts", "--text", "Dev")
    assert pq.read_table(tmp_path / "counts" / "headcount").to_pylist() == [
        {"name": "Dev", "count": 2}
    ]


def test_file_jobs_support_show_and_strict_options(run, tmp_path, capsys):
    people_path = write_text(
        tmp_path / "people", [*(f"{i}|Lee|30" for i in range(40, 10, -1)), "cut"]
    )
    stdout = run("sort-people", people_path, tmp_path / "all", "--show", "all")
    assert stdout.splitlines() == [
        "name\tage",
        *(f"Lee {i}\t30" for i in range(11, 41)),
    ]
    assert (
        run("sort-people", people_path, tmp_path / "some", "--show").count("Lee") == 20
    )
    with pytest.raises(SystemExit, match="1"):
        run("sort-people", people_path, tmp_path / "none", "--strict")
    assert (
        "people, line 31: field_count" in capsys.readouterr().err
        and not (tmp_path / "none").exists()
    )


def test_publish_lines_writes_messages_to_directory(run, tmp_path):
    run(
        "publish-lines",
        write_text(tmp_path / "web.log", ["d t - c /a"]),
        "weblog",
        tmp_path / "topic",
    )
    (part_file,) = (tmp_path / "topic").rglob("part-*")
    assert to_sorted_rows(pq.ParquetFile(part_file).read()) == [
        ("weblog", "c", '{"payload":"d t - c /a"}', 1)
    ]


def test_cell_table_crud_commands(run, tmp_path):
    cell_args = (tmp_path, "002", "post", "title")
    run("cells", "create", tmp_path, "post", "author")
    run("cells", "put", *cell_args, "first")
    run("cells", "delete", *cell_args)
    assert "first" not in run("cells", "get", *cell_args)
    run("cells", "put", *cell_args, "another")
    assert "another" in run("cells", "scan", tmp_path, "--column", "post", "title")
    assert "another" in run("cells", "scan", tmp_path, "--family", "post")
    assert "another" not in run("cells", "scan", tmp_path, "--family", "author")
    run("cells", "drop", tmp_path)
    with pytest.raises(SystemExit, match="1"):
        run("cells", "scan", tmp_path)


def test_streaming_job_reads_watched_directory(run, tmp_path):
    write_text(tmp_path / "inbox" / "a.txt", ["to be or not to be"])
    command = (
        "stream",
        "word-counts",
        tmp_path / "job",
        "--watch",
        tmp_path / "inbox",
        "--delimiter",
        " ",
        "--once",
    )
    assert "(to,2)" in run(*command).splitlines()
    assert run(*command) == ""
    stdout = run("stream", "word-counts", tmp_path / "job", "--result", "all")
    assert stdout.splitlines() == [
        "word\toccurrences",
        "be\t2",
        "not\t1",
        "or\t1",
        "to\t2",
    ]


def test_streaming_job_terminates_on_socket_failure(spark, run, tmp_path, monkeypatch):
    # Stub the socket source with a stream that fails on its first row.
    error_col = (
        F.raise_error(F.concat(F.lit("connection refused at "), "value"))
        .cast("string")
        .alias("line_text")
    )
    monkeypatch.setattr(
        streams,
        "socket_lines",
        lambda *_: spark.readStream.format("rate").load().select(error_col),
    )
    with pytest.raises(StreamingQueryException, match="connection refused"):
        run(
            "stream",
            "word-counts",
            tmp_path / "job",
            "--socket",
            "feed.example.org",
            9999,
        )
    assert spark.streams.active == []


def test_streaming_jobs_read_stored_topics(run, small_tables, tmp_path):
    source_args = ("--tables", small_tables, "--once")
    users_path, commits_path = (
        f"{small_tables}/{table_name}.parquet"
        for table_name in ("user_city_cells", "offset_commits")
    )
    assert "(2025-" in run(
        "stream",
        "city-totals",
        tmp_path / "cities",
        users_path,
        tmp_path / "time_city",
        *source_args,
    )
    assert "(weblog,0," in run(
        "stream",
        "resume",
        tmp_path / "resumed",
        "new",
        commits_path,
        "--topic",
        "weblog",
        *source_args,
    )


def test_consumer_group_resumes_from_committed_offsets_and_specifies_all_partitions(
    run, tmp_path, monkeypatch
):
    append_table_file(tmp_path, "broker_messages", [make_kafka_message("t", 4, "")])
    consumer_args = ("g", tmp_path / "ledger", "--topics", "t", "--once")
    assert "(t,0,4,4,1," in run(
        "stream", "consume", tmp_path / "first", *consumer_args, "--tables", tmp_path
    )

    # Stub the Kafka source with the stored table.
    def fake_kafka_messages(spark, servers, topics, starting_offsets):
        assert starting_offsets == {"t": {0: 5, 1: None}}
        return stream_table(spark, str(tmp_path), "broker_messages")

    monkeypatch.setattr(streams, "kafka_messages", fake_kafka_messages)
    stdout = run(
        "stream",
        "consume",
        tmp_path / "second",
        *consumer_args,
        "--kafka",
        "broker:9092",
        "--partitions",
        2,
    )
    assert stdout == "--- GroupConsumer, batch 0 ---\n"


def test_readme_lists_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in QUERIES if f"`{name}`" not in readme] == []
