"""CLI commands that run a streaming job against a socket, a watched directory, Kafka or a stored table."""

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyworks import filesystem
from tallyworks.cli.commands import add_rows_option, summary
from tallyworks.sinks.cell_table import CellTable
from tallyworks.sinks.commit_log import CommitLog, read_commits
from tallyworks.sinks.console import show_rows
from tallyworks.sinks.topics import KafkaTopic
from tallyworks.sources import streams
from tallyworks.sources.messages import (
    ACCESS_TOPIC,
    ACTIONS_TOPIC,
    TOPIC_LAYOUTS,
    WEBLOG_TOPIC,
)
from tallyworks.sources.tables import CELL_SCHEMA, SCHEMAS, stream_table
from tallyworks.streaming import blog, cities, topics, users, visits, weblog, words
from tallyworks.streaming.job import StreamJob
from tallyworks.streaming.live import run_until_stopped

Options = argparse.Namespace
# Builds the job constructor arguments that follow the Spark session and the job directory.
JobArguments = Callable[[SparkSession, Options], Sequence]

_MESSAGES_TABLE = "broker_messages"


def _run_job(
    spark: SparkSession, job_type: type[StreamJob], job_arguments: JobArguments, **given
) -> None:
    options = Options(**given)
    if options.result is not None and not filesystem.exists(spark, options.folder):
        raise FileNotFoundError(f"no job has run in {options.folder}")
    job = job_type(spark, options.folder, *job_arguments(spark, options))
    if options.result is not None:
        result_df = job.result()
        show_rows(result_df, options.result, *result_df.columns)
    elif options.socket:
        _run_on_socket(spark, job, options)
    else:
        _run_on_source(job, _open_source(spark, job, options), options)


def _run_on_source(
    job: StreamJob,
    source: DataFrame,
    options: Options,
    *upstream_queries: StreamingQuery,
) -> None:
    if options.once:
        job.catch_up(source, console=True)
    else:
        run_until_stopped({job: source}, options.interval, upstream_queries)


def _run_on_socket(spark: SparkSession, job: StreamJob, options: Options) -> None:
    host, port = options.socket
    ingest_query, lines_df = streams.record(
        streams.socket_lines(spark, host, int(port)), f"{job.folder}/heard"
    )
    try:
        _run_on_source(job, lines_df, options, ingest_query)
    finally:
        ingest_query.stop()


def _open_source(spark: SparkSession, job: StreamJob, options: Options) -> DataFrame:
    if options.watch:
        return streams.stream_folder_lines(spark, options.watch)
    if options.kafka:
        starting_offsets = (
            job.start_offsets() if isinstance(job, topics.ResumedConsumer) else None
        )
        return streams.kafka_messages(
            spark, options.kafka, options.topics, starting_offsets
        )
    stream_df = stream_table(spark, options.tables, options.table)
    return (
        stream_df.where(F.col("topic").isin(*options.topics))
        if options.topics
        else stream_df
    )


def _user_cells(spark: SparkSession, options: Options) -> Sequence:
    """Build the user cell reader argument: scan the cell table if it exists, else read cell versions from Parquet."""
    table = CellTable(spark, options.users)
    return [
        (
            table.scan
            if table.exists()
            else lambda: spark.read.schema(CELL_SCHEMA).parquet(options.users)
        )
    ]


def _city_table_args(spark: SparkSession, options: Options) -> Sequence:
    return [*_user_cells(spark, options), CellTable(spark, options.time_city)]


def _publish_args(spark: SparkSession, options: Options) -> Sequence:
    sink = (
        KafkaTopic(spark, f"{options.folder}/published", options.to_kafka)
        if options.to_kafka
        else None
    )
    return [sink, options.to_topic]


def _alert_args(_: SparkSession, options: Options) -> Sequence:
    return [options.threshold_ms, options.min_hits]


def _get_topic_partitions(spark: SparkSession, options: Options) -> DataFrame | None:
    """List the Kafka topic partitions from `--partitions`, since reading the topics would miss empty partitions."""
    if not options.kafka:
        return None
    if len(options.partitions) != len(options.topics):
        raise SystemExit(
            "tallyworks: with --kafka, --partitions must give the number of partitions of each topic"
        )
    rows = [
        (topic, partition_id)
        for topic, count in zip(options.topics, options.partitions)
        for partition_id in range(count)
    ]
    return spark.createDataFrame(rows, "topic string, partition_id bigint")


def _resume_args(spark: SparkSession, options: Options) -> Sequence:
    commits = read_commits(spark, options.commits)
    return [
        options.group,
        options.topics,
        commits,
        _get_topic_partitions(spark, options),
        options.resume_at,
    ]


def _consumer_group_args(spark: SparkSession, options: Options) -> Sequence:
    commit_log = CommitLog(spark, options.ledger)
    return [
        options.group,
        options.topics,
        commit_log,
        options.resume_at,
        _get_topic_partitions(spark, options),
    ]


def _add_job_parser(
    jobs,
    name: str,
    job_type: type[StreamJob],
    *positionals: str,
    table: str = _MESSAGES_TABLE,
    subscribed: Sequence[str] = (),
    arguments: JobArguments = lambda spark, options: (),
) -> argparse.ArgumentParser:
    """Register a job subcommand with options for the sources compatible with `table`."""
    parser = jobs.add_parser(
        name, help=summary(job_type), description=summary(job_type)
    )
    parser.set_defaults(
        run=_run_job, job_type=job_type, job_arguments=arguments, table=table
    )
    parser.set_defaults(topics=subscribed, socket=None, watch=None, kafka=None)
    parser.add_argument(
        "folder",
        help="where the job keeps its checkpoint and tables; name it again to resume",
    )
    for positional in positionals:
        parser.add_argument(positional)

    source = parser.add_mutually_exclusive_group(required=True)
    add_rows_option(source, "--result", "the result so far instead of running")
    source.add_argument(
        "--tables", metavar="DATA_DIR", help=f"follow the stored table {table}"
    )
    if table == _MESSAGES_TABLE:
        source.add_argument(
            "--kafka", metavar="SERVERS", help="read from these brokers"
        )
    elif "line_text" in SCHEMAS[table]:
        source.add_argument(
            "--socket",
            nargs=2,
            metavar=("HOST", "PORT"),
            help="read lines from a socket",
        )
        source.add_argument(
            "--watch",
            metavar="FOLDER",
            help="read the text files that are or arrive in a folder",
        )
    if len(subscribed) == 1:
        parser.add_argument(
            "--topic",
            dest="topics",
            nargs=1,
            metavar="TOPIC",
            help=f"default: {subscribed[0]}",
        )

    parser.add_argument(
        "--interval",
        type=int,
        help=f"seconds between batches (default: {job_type.interval_seconds})",
    )
    parser.add_argument(
        "--once",
        action="store_true",
        help="work off what the source holds now, then stop",
    )
    return parser


def add_commands(subparsers) -> None:
    """Register the `stream` command with one subcommand per streaming job."""
    parser = subparsers.add_parser(
        "stream", help="Run a stream job, printing the first results of each batch."
    )
    add_job = partial(
        _add_job_parser, parser.add_subparsers(required=True, metavar="JOB")
    )
    _add_line_jobs(add_job)
    _add_record_jobs(add_job)
    _add_consumer_jobs(add_job)
    add_job(
        "cell-upserts",
        blog.CellUpserts,
        "cell_table",
        table="blog_mutations",
        arguments=lambda spark, options: [CellTable(spark, options.cell_table)],
    )


def _add_line_jobs(add_job: Callable[..., argparse.ArgumentParser]) -> None:
    add_job("slot-counts", visits.SlotCounts, table="access_lines")
    add_job(
        "slot-counts-per-interval", visits.SlotCountsPerInterval, table="access_lines"
    )
    add_job("late-visits", visits.LateVisitSplit, table="access_lines")
    add_job("top-words", words.TopWordsPerHour, table="word_lines")
    counts_parser = add_job(
        "word-counts",
        words.WordCounts,
        table="word_lines",
        arguments=lambda _, options: [options.delimiter],
    )
    counts_parser.add_argument(
        "--delimiter",
        default=",",
        help="the character between words (default: a comma)",
    )


def _add_record_jobs(add_job: Callable[..., argparse.ArgumentParser]) -> None:
    add_visit_job = partial(add_job, subscribed=[ACCESS_TOPIC])
    add_visit_job("deduplicated-slot-counts", visits.DeduplicatedSlotCounts)
    publish_parser = add_visit_job(
        "publish-slot-counts", visits.PublishedSlotCounts, arguments=_publish_args
    )
    publish_parser.add_argument(
        "--to-kafka",
        metavar="SERVERS",
        help="publish to these brokers, not only to the job's folder",
    )
    publish_parser.add_argument(
        "--to-topic", default=visits.COUNTS_TOPIC, help="default: %(default)s"
    )

    add_weblog_job = partial(add_job, subscribed=[WEBLOG_TOPIC])
    add_weblog_job("url-latency", weblog.UrlLatency)
    add_weblog_job("url-latency-per-interval", weblog.UrlLatencyPerInterval)
    alerts_parser = add_weblog_job(
        "slow-url-alerts", weblog.SlowUrlAlerts, arguments=_alert_args
    )
    alerts_parser.add_argument(
        "--threshold-ms", type=int, default=500, help="default: %(default)s"
    )
    alerts_parser.add_argument(
        "--min-hits", type=int, default=3, help="default: %(default)s"
    )

    add_action_job = partial(add_job, subscribed=[ACTIONS_TOPIC])
    add_action_job(
        "city-totals",
        cities.CitySlotTotals,
        "users",
        "time_city",
        arguments=_city_table_args,
    )
    add_action_job(
        "city-latest",
        cities.CitySlotLatest,
        "users",
        "time_city",
        arguments=_city_table_args,
    )
    add_action_job("city-users", cities.CitySlotUsers, "users", arguments=_user_cells)
    add_action_job("user-totals", users.UserTotals)
    add_action_job("user-sessions", users.UserSessions)
    add_job(
        "visit-follow-ups",
        users.VisitFollowUps,
        subscribed=[ACCESS_TOPIC, ACTIONS_TOPIC],
    )


def _add_consumer_jobs(add_job: Callable[..., argparse.ArgumentParser]) -> None:
    router_parser = add_job("route-topics", topics.TopicRouter)
    ledger_parser = add_job(
        "offset-ledger",
        topics.OffsetLedger,
        "group",
        arguments=lambda _, options: [options.group],
    )
    consume_parser = add_job(
        "consume",
        topics.GroupConsumer,
        "group",
        "ledger",
        arguments=_consumer_group_args,
    )
    for parser in (router_parser, ledger_parser, consume_parser):
        parser.add_argument(
            "--topics",
            nargs="+",
            default=list(TOPIC_LAYOUTS),
            help="default: %(default)s",
        )

    resume_parser = add_job(
        "resume",
        topics.ResumedConsumer,
        "group",
        "commits",
        subscribed=[ACTIONS_TOPIC],
        arguments=_resume_args,
    )
    for parser, default_policy in {
        resume_parser: "from_offset",
        consume_parser: "until_offset",
    }.items():
        parser.add_argument(
            "--partitions",
            nargs="+",
            type=int,
            default=[],
            help="how many each Kafka topic has",
        )
        parser.add_argument(
            "--resume-at",
            choices=["from_offset", "until_offset"],
            default=default_policy,
            help="read the last committed batch again, or go on after it (default: %(default)s)",
        )
