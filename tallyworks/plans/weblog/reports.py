"""Jobs that read web log files and write latency reports as text.

Each job writes one `(url,milliseconds)` line per URL to `<output>/report` and invalid lines to
`<output>/quarantine`. Extra options are passed to `FileJob`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.text import format_pair
from tallyworks.operators.halving import halving_average
from tallyworks.operators.validation import (
    line_range_aggregates,
    split_valid_and_errors,
    with_error_details,
)
from tallyworks.plans.file_jobs import FileJob
from tallyworks.plans.weblog.latency import compute_mean_latency
from tallyworks.sinks.console import show_rows
from tallyworks.sinks.quarantine import write_quarantine
from tallyworks.sources.layouts import parse_guarded_latencies, parse_latencies
from tallyworks.sources.text_files import LINE_COLUMNS, TEXT, read_lines
from tallyworks.workspace import materialize


def report_mean_latency(
    spark: SparkSession, log_path: str, output: str, *, guarded: bool = False, **options
) -> DataFrame:
    """Report the integer mean latency per URL. If `guarded` is set, group malformed lines under `NAN`."""
    job = FileJob(spark, **options)
    with job.output(output) as folder:
        (parsed_df,) = job.read(
            (log_path, parse_guarded_latencies if guarded else parse_latencies)
        )
        report = _write_report(
            compute_mean_latency(
                with_error_details(parsed_df, *LINE_COLUMNS), "url", "evidence"
            ),
            "mean_ms",
            folder,
        )
    return show_rows(report, job.show, "url")


def report_halved_latency(
    spark: SparkSession, log_path: str, output: str, **options
) -> DataFrame:
    """Report exponentially weighted latency per URL: each line has the same weight as all earlier ones combined."""
    job = FileJob(spark, **options)
    with job.output(output) as folder:
        # Plain text is validated with per-file line numbers, so that range does not apply to global line numbers.
        validated_range = job.check(
            (log_path, parse_guarded_latencies), with_span=job.file_format != TEXT
        )
        lines = read_lines(spark, log_path, job.file_format, "overall")
        line_range = validated_range or lines.agg(*line_range_aggregates()).first()
        parsed_df = with_error_details(parse_guarded_latencies(lines), *LINE_COLUMNS)
        averages_df = halving_average(
            parsed_df,
            ["url", "evidence"],
            "line_no",
            "latency_ms",
            "halved_ms",
            span=line_range,
        )
        report = _write_report(averages_df, "halved_ms", folder)
    return show_rows(report, job.show, "url")


def _write_report(aggregated_df: DataFrame, column: str, folder: str) -> DataFrame:
    valid_df, errors_df = split_valid_and_errors(
        materialize(aggregated_df, "latencies")
    )
    write_quarantine(f"{folder}/quarantine", errors_df)
    report = valid_df.withColumn("report_line", format_pair("url", column))
    report.select("report_line").write.text(f"{folder}/report")
    return report
