"""Strict-mode trial runs that report which file jobs fail on current input and what they write once it is cleaned."""

from collections.abc import Mapping
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.operators.validation import BadLineError, filter_valid
from tallyworks.plans.file_jobs import Parser
from tallyworks.plans.staff import jobs
from tallyworks.plans.weblog import reports
from tallyworks.sources import layouts
from tallyworks.sources.text_files import NUMBERED, restore_text_files

_STAFF_PARSERS = {
    "emp_lines": layouts.parse_employees,
    "dept_lines": layouts.parse_departments,
}
# Maps each job name to its function and inputs. Each input maps to the parser that validates its lines.
FILE_JOBS = {
    "emp_dept_export": (jobs.export_staff, _STAFF_PARSERS),
    "male_headcount_by_dept": (jobs.report_male_headcount, _STAFF_PARSERS),
    "letter_m_headcount_by_dept": (jobs.report_matching_headcount, _STAFF_PARSERS),
    "people_sorted_by_name": (jobs.sort_people, {"people_lines": layouts.parse_people}),
    "url_mean_latency_report": (
        reports.report_mean_latency,
        {"weblog_lines": layouts.parse_latencies},
    ),
    "url_halving_latency_report": (
        reports.report_halved_latency,
        {"weblog_lines": layouts.parse_guarded_latencies},
    ),
}

_OUTCOME_SCHEMA = (
    "job string, attempt string, succeeded boolean, bad_lines bigint, bad_source string, bad_line_no bigint, "
    "bad_line_text string, rows_written bigint"
)


def evaluate_strict_runs(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> DataFrame:
    """Run every file job in strict mode on both `raw` and `cleaned` input, and return each outcome.

    Successful runs write to `<output_dir>/<job>/<attempt>`.
    """

    @cache
    def prepare_input(source: str, parser: Parser | None) -> str:
        return restore_text_files(
            filter_valid(parser(tables[source])) if parser else tables[source], source
        )

    options = {"file_format": NUMBERED, "strict": True, "show": 0, "verdicts": {}}
    outcomes = []
    for job_name, (run_job, inputs) in FILE_JOBS.items():
        for attempt in ("raw", "cleaned"):
            paths = [
                prepare_input(source, parse if attempt == "cleaned" else None)
                for source, parse in inputs.items()
            ]
            try:
                result = run_job(
                    spark, *paths, f"{output_dir}/{job_name}/{attempt}", **options
                )
                outcome = (True, 0, None, None, None, result.count())
            except BadLineError as error:
                outcome = (
                    False,
                    error.bad_lines,
                    error.source,
                    error.line_no,
                    error.line_text,
                    0,
                )
            outcomes.append(_create_outcome_df(spark, job_name, attempt, *outcome))
    return reduce(DataFrame.union, outcomes)


def _create_outcome_df(spark: SparkSession, *values) -> DataFrame:
    value_field_pairs = zip(values, StructType.fromDDL(_OUTCOME_SCHEMA), strict=True)
    columns = [
        F.lit(value).cast(field.dataType).alias(field.name)
        for value, field in value_field_pairs
    ]
    return spark.range(1, numPartitions=1).select(*columns)
