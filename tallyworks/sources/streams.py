"""Streaming sources, structured like the stored tables so that every streaming job can read either."""

import json
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyworks import filesystem
from tallyworks.sources.tables import (
    BYTES_PER_BATCH,
    MESSAGES_PER_BATCH,
    file_stream_options,
)
from tallyworks.sources.text_files import parse_numbered_lines
from tallyworks.workspace import new_scratch_path

# Kafka connector sentinel values for a partition's earliest and latest offsets.
EARLIEST_OFFSET, LATEST_OFFSET = -2, -1

# Offsets by topic and partition. None means unbounded.
Offsets = Mapping[str, Mapping[int, int | None]]


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream lines from a socket. Spark cannot replay this source, so jobs should read it through `record`."""
    socket_df = spark.readStream.load(
        format="socket", host=host, port=port, includeTimestamp=True, numPartitions=1
    )
    return socket_df.select(
        F.col("timestamp").cast("timestamp_ntz").alias("received_at"),
        F.lit(None).cast("string").alias("file_name"),
        F.col("value").alias("line_text"),
    )


def record(stream_df: DataFrame, folder: str) -> tuple[StreamingQuery, DataFrame]:
    """Start copying a non-replayable stream to `folder`. Return the recording query and a stream of the copy.

    A job that reads the copy can be restarted, and loses only data sent while no recording query was running.
    """
    spark = stream_df.sparkSession
    filesystem.touch(spark, f"{folder}/_RECORDING")
    writer = stream_df.writeStream.foreachBatch(
        lambda rows, _: rows.write.mode("append").parquet(folder)
    )
    query = writer.trigger(processingTime="1 second").start(
        checkpointLocation=new_scratch_path(spark, "recorder")
    )
    return query, spark.readStream.schema(stream_df.schema).options(
        **file_stream_options()
    ).parquet(folder)


def stream_folder_lines(
    spark: SparkSession, folder: str, *, numbered: bool = False
) -> DataFrame:
    """Stream lines from the existing and newly added text files, plain or `numbered`, in a folder."""
    raw_df = spark.readStream.options(**file_stream_options()).text(
        folder, lineSep="\n" if numbered else None
    )
    raw_df = raw_df.select(
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("received_at"),
        F.col("_metadata.file_name").alias("file_name"),
        "value",
    )
    lines_df = (
        parse_numbered_lines(raw_df)
        if numbered
        else raw_df.withColumnRenamed("value", "line_text")
    )
    return lines_df.select("received_at", "file_name", "line_text")


def build_kafka_options(
    servers: str,
    topics: Sequence[str],
    start: Offsets | None = None,
    until: Offsets | None = None,
) -> dict[str, str]:
    """Build Kafka options to read from the `start` offsets (earliest by default) to the optional `until` offsets."""
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
    }
    if start:
        options["startingOffsets"] = _offsets_to_json(start, EARLIEST_OFFSET)
    if until:
        options["endingOffsets"] = _offsets_to_json(until, LATEST_OFFSET)
    return options


def _offsets_to_json(offsets: Offsets, default_offset: int) -> str:
    return json.dumps(
        {
            topic: {
                partition: default_offset if offset is None else offset
                for partition, offset in partitions.items()
            }
            for topic, partitions in offsets.items()
        }
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka connector records to the declared message schema."""
    return records.select(
        "topic",
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.col("timestamp").cast("timestamp_ntz").alias("appended_at"),
    )


def kafka_messages(
    spark: SparkSession,
    servers: str,
    topics: Sequence[str],
    start: Offsets | None = None,
) -> DataFrame:
    """Stream messages from Kafka topics. Requires the Spark Kafka connector on the classpath."""
    reader = spark.readStream.format("kafka").options(
        **build_kafka_options(servers, topics, start)
    )
    return from_kafka_records(
        reader.option("maxOffsetsPerTrigger", MESSAGES_PER_BATCH).load()
    )


def read_kafka_batch(
    spark: SparkSession,
    servers: str,
    topics: Sequence[str],
    start: Offsets | None = None,
    until: Offsets | None = None,
) -> DataFrame:
    """Read all available messages in Kafka topics, or an offset range, as a batch DataFrame."""
    reader = spark.read.format("kafka").options(
        **build_kafka_options(servers, topics, start, until)
    )
    return from_kafka_records(reader.load())


def replay_in_batches(rows: DataFrame, batches: int) -> DataFrame:
    """Replay a DataFrame as a stream of about `batches` micro-batches, or more if they would exceed `BYTES_PER_BATCH`.

    A micro-batch consists of whole files, so the rows are first written to sufficiently small files. Pass only the
    columns that the job needs.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(rows.sparkSession, "replay")
    rows.write.option("maxRecordsPerFile", math.ceil(rows.count() / batches)).parquet(
        folder
    )
    rate_limit = {
        "maxBytesPerTrigger": min(
            BYTES_PER_BATCH, math.ceil(filesystem.size(spark, folder) / batches)
        )
    }
    return (
        spark.readStream.schema(rows.schema)
        .options(**file_stream_options() | rate_limit)
        .parquet(folder)
    )
