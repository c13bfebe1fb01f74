"""Schemas and readers for the raw Parquet tables at `<data_dir>/<name>.parquet`, each a file or a directory."""

from pyspark.sql import DataFrame, SparkSession

LINE_SCHEMA = "line_no bigint, line_text string"
MESSAGE_SCHEMA = (
    "topic string, partition_id bigint, msg_offset bigint, msg_key string, msg_value string, "
    "appended_at timestamp_ntz"
)
CELL_SCHEMA = "row_key string, col_family string, qualifier string, cell_value string, written_at timestamp_ntz"

SCHEMAS = {
    "emp_lines": LINE_SCHEMA,
    "dept_lines": LINE_SCHEMA,
    "people_lines": LINE_SCHEMA,
    "weblog_lines": LINE_SCHEMA,
    "access_lines": "line_no bigint, received_at timestamp_ntz, line_text string",
    "word_lines": "line_no bigint, received_at timestamp_ntz, file_name string, line_text string",
    "broker_messages": MESSAGE_SCHEMA,
    "offset_commits": (
        "commit_id bigint, group_name string, topic string, partition_id bigint, batch_no bigint, "
        "from_offset bigint, until_offset bigint, committed_at timestamp_ntz"
    ),
    "user_city_cells": CELL_SCHEMA,
    "blog_cells": CELL_SCHEMA,
    "blog_mutations": (
        "mutation_id bigint, op string, row_key string, col_family string, qualifier string, "
        "cell_value string, issued_at timestamp_ntz"
    ),
}

# Streams process a backlog in micro-batches of about this size, to limit reprocessing after a failure.
BYTES_PER_BATCH = 64 * 2**30
MESSAGES_PER_BATCH = 10**9


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table `name`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def file_stream_options(files_per_batch: int | None = None) -> dict[str, int | str]:
    """Return file source options that limit the micro-batch size and include every new file regardless of age."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    return {**rate_limit, "maxFileAge": "36500d"}


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a raw table in place, reading its existing files first and then newly added ones."""
    # The file source requires a directory or a glob, so a single-file table must be referenced by a glob.
    glob_pattern = table_path(data_dir, f"{{{name}}}")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(**file_stream_options(files_per_batch))
        .parquet(glob_pattern)
    )
