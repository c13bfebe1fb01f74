"""Run the streaming jobs against a directory of stored tables.

Each function streams all available data from its table, using a new job directory, and returns the result.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.plans.cells.blog import open_blog_table
from tallyworks.plans.words.frequent import FILE_DELIMITER, SOCKET_DELIMITER
from tallyworks.sinks.cell_table import CellTable
from tallyworks.sinks.console import preview_results
from tallyworks.sources.messages import (
    ACCESS_TOPIC,
    ACTIONS_TOPIC,
    POSITION_COLUMNS,
    WEBLOG_TOPIC,
    filter_by_topic,
)
from tallyworks.sources.streams import stream_folder_lines, replay_in_batches
from tallyworks.sources.tables import read_table, stream_table
from tallyworks.sources.text_files import restore_text_files
from tallyworks.streaming import blog, cities, topics, users, visits, weblog, words
from tallyworks.streaming.job import StreamJob
from tallyworks.streaming.live import live_console
from tallyworks.workspace import new_output_path


def _create_job(
    spark: SparkSession, job_type: type[StreamJob], *arguments
) -> StreamJob:
    return job_type(spark, new_output_path(spark, job_type.__name__), *arguments)


def _run_stream_job(
    job_type: type[StreamJob], source: DataFrame, *arguments
) -> DataFrame:
    return (
        _create_job(source.sparkSession, job_type, *arguments).catch_up(source).result()
    )


def _stream_topic(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    return filter_by_topic(stream_table(spark, data_dir, "broker_messages"), topic)


def _stream_socket_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "word_lines").where(
        F.col("file_name").isNull()
    )


def _user_cells(spark: SparkSession, data_dir: str) -> cities.UserCellsLoader:
    return partial(read_table, spark, data_dir, "user_city_cells")


def stream_line_slot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count access log lines per five-minute slot."""
    return _run_stream_job(
        visits.SlotCounts, stream_table(spark, data_dir, "access_lines")
    )


def stream_slot_counts_per_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count access log lines per slot within each ten-second arrival interval."""
    return _run_stream_job(
        visits.SlotCountsPerInterval, stream_table(spark, data_dir, "access_lines")
    )


def stream_late_visit_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late visits per slot. Late visits arrive ten minutes or more after the slot ends."""
    return _run_stream_job(
        visits.LateVisitSplit, stream_table(spark, data_dir, "access_lines")
    )


def stream_slot_counts_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish per-batch slot counts for the access topic and return their totals."""
    return _run_stream_job(
        visits.PublishedSlotCounts, _stream_topic(spark, data_dir, ACCESS_TOPIC)
    )


def stream_deduplicated_slot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits per slot, deduplicating redelivered messages."""
    return _run_stream_job(
        visits.DeduplicatedSlotCounts, _stream_topic(spark, data_dir, ACCESS_TOPIC)
    )


def stream_url_mean_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hit count and mean latency per URL."""
    return _run_stream_job(
        weblog.UrlLatency, _stream_topic(spark, data_dir, WEBLOG_TOPIC)
    )


def stream_url_mean_per_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hit count and mean latency per URL within each five-second arrival interval."""
    return _run_stream_job(
        weblog.UrlLatencyPerInterval, _stream_topic(spark, data_dir, WEBLOG_TOPIC)
    )


def stream_slow_url_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15-minute sliding windows in which a URL's mean latency is at least 500 ms."""
    return _run_stream_job(
        weblog.SlowUrlAlerts, _stream_topic(spark, data_dir, WEBLOG_TOPIC)
    )


def stream_comma_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each comma-separated word in the socket feed."""
    return _run_stream_job(
        words.WordCounts, _stream_socket_lines(spark, data_dir), SOCKET_DELIMITER
    )


def stream_folder_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each space-separated word in the files of a watched directory."""
    archived_lines = read_table(spark, data_dir, "word_lines").where(
        F.col("file_name").isNotNull()
    )
    file_stream = stream_folder_lines(
        spark, restore_text_files(archived_lines, "word_lines"), numbered=True
    )
    return _run_stream_job(words.WordCounts, file_stream, FILE_DELIMITER)


def stream_top_words_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words per hour across the socket and file feeds."""
    return _run_stream_job(
        words.TopWordsPerHour, stream_table(spark, data_dir, "word_lines")
    )


def stream_city_slot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `time_city` cells, with each batch incrementing the stored counts."""
    table = CellTable(spark, new_output_path(spark, "time_city"))
    return _run_stream_job(
        cities.CitySlotTotals,
        _stream_topic(spark, data_dir, ACTIONS_TOPIC),
        _user_cells(spark, data_dir),
        table,
    )


def stream_city_slot_last_interval_wins(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the `time_city` cells, with each ten-second arrival interval overwriting the stored count."""
    table = CellTable(spark, new_output_path(spark, "time_city"))
    return _run_stream_job(
        cities.CitySlotLatest,
        _stream_topic(spark, data_dir, ACTIONS_TOPIC),
        _user_cells(spark, data_dir),
        table,
    )


def stream_approx_city_slot_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct user count per slot and city."""
    return _run_stream_job(
        cities.CitySlotUsers,
        _stream_topic(spark, data_dir, ACTIONS_TOPIC),
        _user_cells(spark, data_dir),
    )


def stream_user_running_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's running totals and latest action."""
    return _run_stream_job(
        users.UserTotals, _stream_topic(spark, data_dir, ACTIONS_TOPIC)
    )


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's sessions, including open ones."""
    return _run_stream_job(
        users.UserSessions, _stream_topic(spark, data_dir, ACTIONS_TOPIC)
    )


def stream_visit_action_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each visit to the same user's actions in the following five minutes."""
    return _run_stream_job(
        users.VisitFollowUps, stream_table(spark, data_dir, "broker_messages")
    )


def stream_blog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blog table after applying a stream of out-of-order puts and deletes."""
    table = open_blog_table(
        spark, new_output_path(spark, "blog"), read_table(spark, data_dir, "blog_cells")
    )
    return _run_stream_job(
        blog.CellUpserts, stream_table(spark, data_dir, "blog_mutations"), table
    )


def stream_topic_router(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route deliveries to typed tables or the dead-letter table, and count them by topic and outcome."""
    return _run_stream_job(
        topics.TopicRouter, stream_table(spark, data_dir, "broker_messages")
    )


def stream_resume_from_commits(
    spark: SparkSession,
    data_dir: str,
    group: str = "archiver",
    topic: str = ACTIONS_TOPIC,
) -> DataFrame:
    """Return the messages a consumer group receives when resuming from the start of its last committed batch."""
    commits, messages = (
        read_table(spark, data_dir, name)
        for name in ("offset_commits", "broker_messages")
    )
    source = stream_table(spark, data_dir, "broker_messages")
    return _run_stream_job(
        topics.ResumedConsumer, source, group, topic, commits, messages
    )


def stream_offset_ledger(
    spark: SparkSession, data_dir: str, group: str = "ledger"
) -> DataFrame:
    """Return the offset ledger of a new consumer group that reads all topics and restarts after its first batch."""
    source = replay_in_batches(
        read_table(spark, data_dir, "broker_messages").select(*POSITION_COLUMNS),
        batches=3,
    )
    return (
        _create_job(spark, topics.OffsetLedger, group)
        .catch_up(source, max_batches=1)
        .catch_up(source)
        .result()
    )


def stream_live_console(
    spark: SparkSession, data_dir: str, interval_seconds: int = 1
) -> DataFrame:
    """Run three concurrent jobs on a processing-time trigger over all available data and return the console output."""
    sources = {
        _create_job(spark, visits.SlotCounts): stream_table(
            spark, data_dir, "access_lines"
        ),
        _create_job(spark, words.WordCounts, SOCKET_DELIMITER): _stream_socket_lines(
            spark, data_dir
        ),
        _create_job(spark, weblog.UrlLatency): _stream_topic(
            spark, data_dir, WEBLOG_TOPIC
        ),
    }
    with live_console(sources, interval_seconds) as queries:
        for query in queries:
            query.processAllAvailable()
    previews = [
        preview_results(job.report()).select(
            F.lit(type(job).__name__).alias("job"), "*"
        )
        for job in sources
    ]
    return reduce(DataFrame.union, previews)
