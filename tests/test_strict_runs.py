"""Tests for input scan counts and malformed line handling in strict file jobs. All lines are synthetic test data."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyworks.operators.validation import BadLineError, validate_inputs
from tallyworks.plans import file_jobs
from tallyworks.plans.loads.strict_runs import evaluate_strict_runs
from tallyworks.plans.weblog import reports
from tallyworks.sources.layouts import parse_guarded_latencies, parse_people
from tallyworks.sources.tables import LINE_SCHEMA
from tallyworks.sources.text_files import read_lines
from tests.support import frame, read_text, to_sorted_rows, write_text

TABLES = {
    "emp_lines": [
        (1, "1,Tom,M,10"),
        (1, "1,Tom,M,10"),
        (2, "2,Eve,F,10"),
        (7, ""),
        (8, ",,"),
    ],
    "dept_lines": [(1, "10,Dev,A St"), (2, "20"), (2, "20")],
    "people_lines": [],
    "weblog_lines": [
        (-5, "d t - c /a 10ms"),
        (3, None),
        (4, "d t - c /a slow"),
        (2**40, "d t - c /a 30ms"),
    ],
}


@pytest.fixture
def lines_read(spark, monkeypatch):
    """Return accumulators counting the lines that file jobs read, keyed by input path in order of first use."""
    accumulators = defaultdict(lambda: spark.sparkContext.accumulator(0))

    def read_and_count(session, path, *args):
        accumulator = accumulators[path]

        def count_line():
            accumulator.add(1)
            return True

        return read_lines(session, path, *args).where(
            F.udf(count_line, "boolean").asNondeterministic()()
        )

    for module in (file_jobs, reports):
        monkeypatch.setattr(module, "read_lines", read_and_count)
    return accumulators


def test_strict_runs_scan_each_input_once_for_validation_and_once_per_job(
    spark, tmp_path, lines_read
):
    tables = {name: frame(spark, rows, LINE_SCHEMA) for name, rows in TABLES.items()}
    emp_failure = ("raw", False, 4, "emp_lines", 7, "", 0)
    passed = (True, 0, None, None, None)
    assert to_sorted_rows(evaluate_strict_runs(spark, tables, str(tmp_path))) == [
        ("emp_dept_export", "cleaned", *passed, 3),
        ("emp_dept_export", *emp_failure),
        ("letter_m_headcount_by_dept", "cleaned", *passed, 1),
        ("letter_m_headcount_by_dept", *emp_failure),
        ("male_headcount_by_dept", "cleaned", *passed, 1),
        ("male_headcount_by_dept", *emp_failure),
        ("people_sorted_by_name", "cleaned", *passed, 0),
        ("people_sorted_by_name", "raw", *passed, 0),
        ("url_halving_latency_report", "cleaned", *passed, 1),
        (
            "url_halving_latency_report",
            "raw",
            False,
            1,
            "weblog_lines",
            4,
            "d t - c /a slow",
            0,
        ),
        ("url_mean_latency_report", "cleaned", *passed, 1),
        ("url_mean_latency_report", "raw", False, 2, "weblog_lines", 3, "", 0),
    ]
    assert read_text(tmp_path / "url_halving_latency_report/cleaned/report") == [
        "(/a,20)"
    ]
    quarantine = pq.read_table(tmp_path / "emp_dept_export/cleaned/quarantine")
    assert (quarantine.column_names, quarantine.num_rows) == (
        ["source", "line_no", "reason", "line_text"],
        0,
    )

    raw_emp_count, _, cleaned_emp_count, *_, halving_log_count = (
        accumulator.value for accumulator in lines_read.values()
    )
    assert (raw_emp_count, cleaned_emp_count, halving_log_count) == (
        5,
        3 * (1 + 3),
        2 * (1 + 1),
    )


@pytest.mark.parametrize(
    ("numbers", "span"), [([], (0, 0)), ([None], (0, 0)), ([9, None, -2, 9], (-2, 9))]
)
def test_validation_span_handles_missing_and_duplicate_line_numbers(
    spark, numbers, span
):
    lines_df = frame(
        spark,
        [("log", line_no, "d t - c /a 5ms") for line_no in numbers],
        f"source string, {LINE_SCHEMA}",
    )
    assert validate_inputs(parse_guarded_latencies(lines_df), with_span=True) == span


def test_each_strict_run_revalidates_input_file(spark, tmp_path):
    people_path = write_text(tmp_path / "people.txt", ["Al|Lee|30"])
    file_jobs.FileJob(spark, strict=True).check((people_path, parse_people))
    write_text(tmp_path / "people.txt", ["Al|Lee|30", "cut"])
    with pytest.raises(BadLineError, match="line 2: field_count"):
        file_jobs.FileJob(spark, strict=True).check((people_path, parse_people))
