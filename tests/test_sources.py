"""Tests for line parsers, text file sources and the Kafka record schema."""

import json
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyworks.operators.validation import fail_on_invalid
from tallyworks.sources import layouts
from tallyworks.sources.streams import (
    stream_folder_lines,
    from_kafka_records,
    build_kafka_options,
    socket_lines,
)
from tallyworks.sources.tables import MESSAGE_SCHEMA
from tallyworks.sources.text_files import NUMBERED, read_lines, restore_text_files
from tests.support import frame, create_lines_df, to_sorted_rows, write_text

# Both the valid and the malformed lines are synthetic test data.
EXPECTED_REJECT_REASONS = {
    layouts.parse_employees: {
        "1,Ann,F,10,extra": None,
        ",,,10": None,
        "1,Ann,F,": "field_count",
        "": "field_count",
    },
    layouts.parse_people: {
        "||-5": None,
        "Ann|Lee": "field_count",
        "Ann|Lee|3.0": "bad_number",
    },
    layouts.parse_requests: {
        "2025-10-01 9:07:12 - c /a 5": None,
        "junk 9:07 - c a": "field_count",
        "junk 9:07 - c a xms": "bad_time",
        "2025-10-01 9:07 - c a xms": "bad_url",
        "2025-10-01 9:07 - c /a ms": "bad_number",
    },
    layouts.parse_visits: {
        ",,2025/10/1 9:07,,,,x,,": None,
        "d,u,2025/10/1 9:07,p,c,ip,": "field_count",
        "d,u,2025/10/1 9:07,p,c,ip,1,2": "field_count",
        "d,u,2025-10-1 9:07,p,c,ip,1": "bad_time",
    },
    layouts.parse_actions: {
        ",,2025-10-1 9:07": None,
        "u,r": "field_count",
        "u,r,2025/10/1 9:07": "bad_time",
    },
}


@pytest.mark.parametrize("parse", EXPECTED_REJECT_REASONS)
def test_parser_reports_first_matching_reject_reason(spark, parse):
    expected = EXPECTED_REJECT_REASONS[parse]
    assert (
        dict(
            to_sorted_rows(
                parse(create_lines_df(spark, expected)).select("line_text", "reason")
            )
        )
        == expected
    )


def test_fail_on_invalid_includes_malformed_line_in_error(spark):
    assert (
        fail_on_invalid(
            layouts.parse_departments(create_lines_df(spark, ["10,Dev,A St"]))
        ).count()
        == 1
    )
    with pytest.raises(PySparkException, match="field_count: 20,Ops"):
        fail_on_invalid(
            layouts.parse_departments(create_lines_df(spark, ["10,Dev,A St", "20,Ops"]))
        ).count()


def test_lines_are_numbered_in_order_across_files_and_splits(spark, tmp_path):
    lines = [f"line {number}" for number in range(400)]
    for file_name, file_lines in {
        "a.log": lines[:20],
        "b.log": lines[20:300],
        "c.log": lines[300:],
    }.items():
        write_text(tmp_path / file_name, file_lines)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    numbered_df = read_lines(session, str(tmp_path), numbering="overall").select(
        "line_no", "line_text"
    )
    assert to_sorted_rows(numbered_df) == list(enumerate(lines, start=1))
    second_file_df = read_lines(session, str(tmp_path), numbering="per_file").where(
        F.col("source").endswith("b.log")
    )
    assert to_sorted_rows(second_file_df.drop("source")) == list(
        enumerate(lines[20:300], start=1)
    )


def test_archived_lines_round_trip_through_text_files(spark):
    lines = [
        "\N{BYTE ORDER MARK}",
        "",
        " padded ",
        "tab\there",
        '"quoted",\\',
        "上海",
        "twice",
        "twice",
        "x" * 200_000,
    ]
    lines += ["inner\rand last\r", ":1:"]
    restored_df = read_lines(
        spark, restore_text_files(create_lines_df(spark, lines), "archive"), NUMBERED
    )
    assert to_sorted_rows(restored_df) == [
        ("archive", *line) for line in enumerate(lines)
    ]


def test_socket_and_folder_sources_have_same_schema(spark, tmp_path):
    assert (
        socket_lines(spark, "feed.example.org", 9999).dtypes
        == stream_folder_lines(spark, str(tmp_path)).dtypes
    )


def test_kafka_options_use_earliest_or_explicit_offsets():
    assert (
        build_kafka_options("broker:9092", ["a", "b"])["startingOffsets"] == "earliest"
    )
    options = build_kafka_options(
        "broker:9092", ["a"], {"a": {0: 0, 1: None}}, until={"a": {0: None, 1: 2**33}}
    )
    assert json.loads(options["startingOffsets"]) == {"a": {"0": 0, "1": -2}}
    assert json.loads(options["endingOffsets"]) == {"a": {"0": -1, "1": 2**33}}


def test_kafka_records_are_converted_to_message_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint"
    records_df = frame(spark, [(None, "上海".encode(), "a", 3, 2**33)], schema)
    messages_df = from_kafka_records(
        records_df.withColumn("timestamp", F.lit("2025-10-01 09:07").cast("timestamp"))
    )
    assert messages_df.dtypes == frame(spark, [], MESSAGE_SCHEMA).dtypes
    assert to_sorted_rows(messages_df) == [
        ("a", 3, 2**33, None, "上海", datetime(2025, 10, 1, 9, 7))
    ]
