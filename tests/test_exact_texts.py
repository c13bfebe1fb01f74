"""Test that jobs preserve carriage returns, byte order marks and long numbers. All input lines are synthetic."""

import json

import pytest

from tallyworks.catalog import QUERIES
from tests.support import NOON, to_sorted_rows, side_by_side, write_tables

BOM = "\N{BYTE ORDER MARK}"
NUMBERS = ["12345678901234567890.123", "1e999", "1.50", "-0", '[1.0,{"2":"3.0"},-2E+3]']
EDGE_CASE_LINES = [
    "",
    ",,",
    "a,",
    'd,"\\u",\x00\x1f\t\r\N{LINE SEPARATOR}𠀀',
    f"{BOM}d,u",
    "null",
    "1.50",
]
TABLES = {
    "emp_lines": [(5, f"{BOM}1,Ann,F,10"), (7, "2,Bo\rb,M,10"), (9, "3,Cy,M,10\r")],
    "dept_lines": [(1, "10,Dev,A St\r")],
    "people_lines": [(4, f"{BOM}Al|Lee|3"), (-8, "Bo|Ng|3\r")],
    "weblog_lines": [(1, "d t - c /a\rb 5ms"), (2, "d t - c /a 7\r")],
    "access_lines": [
        (line_no, NOON, text) for line_no, text in enumerate(EDGE_CASE_LINES)
    ],
    "word_lines": [(1, NOON, "a.txt", f"{BOM}a\rb c\r")],
    "broker_messages": [
        ("access", 0, offset, None, f'{{"payload":{text}}}', NOON)
        for offset, text in enumerate(NUMBERS)
    ],
}
EXPECTED = {
    "stream_folder_word_count": [("c\r", 1), (f"{BOM}a\rb", 1)],
    "emp_dept_export": [
        ("2", "Bo\rb", "M", "Dev", "A St\r"),
        (f"{BOM}1", "Ann", "F", "Dev", "A St\r"),
    ],
    "male_headcount_by_dept": [("Dev", 1)],
    "letter_m_headcount_by_dept": [("Dev", 1)],
    "people_sorted_by_name": [(f"Lee {BOM}Al", 3, 1)],
    "url_mean_latency_report": [("/a\rb", 5, "(/a\rb,5)")],
    "envelope_decode": [
        ("access", 0, offset, "ok", text) for offset, text in enumerate(NUMBERS)
    ],
    "access_feed_reconciliation": sorted(
        (text, int(text in EDGE_CASE_LINES), int(text in NUMBERS))
        for text in {*EDGE_CASE_LINES} ^ {*NUMBERS}
    ),
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("exact"), TABLES)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    with side_by_side(
        request, lambda name: to_sorted_rows(QUERIES[name](spark, data_dir))
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    assert results[name].result() == EXPECTED[name]


def test_republished_lines_round_trip(spark, data_dir):
    published = to_sorted_rows(QUERIES["log_archive_to_topics"](spark, data_dir))
    input_lines = [*EDGE_CASE_LINES, *(text for _, text in TABLES["weblog_lines"])]
    assert (
        [json.loads(value)["payload"] for *_, value, _ in published]
        == [row[-1] for row in published]
        == input_lines
    )
    assert [key for _, _, key, *_ in published] == [
        None,
        None,
        None,
        '"\\u"',
        "u",
        None,
        None,
        "c",
        "c",
    ]
    assert [row[:2] for row in published[-3:]] == [
        ("access", 6),
        ("weblog", 1),
        ("weblog", 2),
    ]
