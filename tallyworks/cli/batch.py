"""CLI commands for batch jobs on text files and stored tables."""

import argparse

from pyspark.sql import SparkSession

from tallyworks.catalog import QUERIES
from tallyworks.cli.commands import add_command, add_rows_option, summary
from tallyworks.plans.staff import jobs as staff
from tallyworks.plans.topics import republish
from tallyworks.plans.weblog import reports
from tallyworks.sinks.folders import output_folder
from tallyworks.sources.text_files import FILE_FORMATS, TEXT, read_lines


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None, replace: bool
) -> None:
    """Run a query on a directory of stored tables. Show the first rows, or write the full result as Parquet."""
    if output is None:
        QUERIES[name](spark, data_dir).show(truncate=False)
        return
    with output_folder(spark, output, replace) as output_dir:
        QUERIES[name](spark, data_dir).write.parquet(output_dir)


def publish_lines(
    spark: SparkSession,
    path: str,
    topic: str,
    target: str,
    file_format: str,
    kafka: str | None,
) -> None:
    """Publish archived lines as topic messages to a directory, optionally forwarding them to Kafka."""
    lines_df = read_lines(spark, path, file_format, "overall")
    republish.publish_lines(
        lines_df, topic, republish.open_target(spark, target, kafka)
    )


def _add_replace_option(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    parser.add_argument(
        "--replace",
        action="store_true",
        help="set an existing output aside instead of failing",
    )
    return parser


def _add_format_option(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    parser.add_argument(
        "--format",
        dest="file_format",
        choices=FILE_FORMATS,
        default=TEXT,
        help="of the input",
    )
    return parser


def add_commands(subparsers) -> None:
    """Add `query`, `publish-lines` and one command per file job."""

    def add_file_job(name, handler, *positionals):
        parser = _add_format_option(
            _add_replace_option(add_command(subparsers, name, handler, *positionals))
        )
        parser.add_argument(
            "--strict",
            action="store_true",
            help="fail on an unusable line, and write nothing",
        )
        add_rows_option(parser, "--show", "the result", default=argparse.SUPPRESS)
        return parser

    publish_parser = _add_format_option(
        add_command(subparsers, "publish-lines", publish_lines, "path")
    )
    publish_parser.add_argument("topic", choices=republish.KEY_FIELDS)
    publish_parser.add_argument("target")
    publish_parser.add_argument(
        "--kafka", metavar="SERVERS", help="also send the messages to these brokers"
    )

    query_parser = _add_replace_option(add_command(subparsers, "query", run_query))
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument("--output", help="the folder to write the result to")
    query_parser.epilog = "queries:\n" + "\n".join(
        f"  {name}\n      {summary(query)}" for name, query in QUERIES.items()
    )

    staff_paths = ("employee_path", "department_path", "output")
    add_file_job("export-staff", staff.export_staff, *staff_paths)
    add_file_job("male-headcount", staff.report_male_headcount, *staff_paths)
    matching_parser = add_file_job(
        "matching-headcount", staff.report_matching_headcount, *staff_paths
    )
    matching_parser.add_argument(
        "--text", default="M", help="the text to search for (default: M)"
    )
    add_file_job("sort-people", staff.sort_people, "people_path", "output")

    latency_parser = add_file_job(
        "mean-latency", reports.report_mean_latency, "log_path", "output"
    )
    latency_parser.add_argument(
        "--guarded", action="store_true", help="count malformed lines under NAN"
    )
    add_file_job("halved-latency", reports.report_halved_latency, "log_path", "output")
