"""Idempotent loads of a line-numbered feed into a typed table."""

from collections.abc import Callable
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.times import floor_time
from tallyworks.operators.skew import join_lookup
from tallyworks.operators.validation import filter_valid, filter_invalid
from tallyworks.sinks.batch_tables import BatchTable, generate_batch_name
from tallyworks.sources.layouts import (
    REQUEST_SCHEMA,
    VISIT_SCHEMA,
    parse_requests,
    parse_visits,
)
from tallyworks.sources.text_files import read_lines
from tallyworks.workspace import materialize


class TypedLoad:
    """Load each line of a feed exactly once into either the typed `records` or the `quarantine`.

    Lines are keyed by `source`, line number and text hash, so no data is lost when a rotated log reuses its name.
    Each load scans its input once and commits both outputs atomically, in separate subdirectories.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        parse: Callable[[DataFrame], DataFrame],
        schema: str,
    ):
        self._parse = parse
        table_schema = f"source string, line_no bigint, text_hash bigint, {schema}, reason string, line_text string"
        self._lines = BatchTable(spark, folder, table_schema)

    @classmethod
    def of_requests(cls, spark: SparkSession, folder: str) -> Self:
        """Create a loader for web log lines."""
        return cls(spark, folder, parse_requests, REQUEST_SCHEMA)

    @classmethod
    def of_visits(cls, spark: SparkSession, folder: str) -> Self:
        """Create a loader for access records."""
        return cls(spark, folder, parse_visits, VISIT_SCHEMA)

    def load_files(self, path: str) -> Self:
        """Load text files incrementally, adding only lines that have not been loaded before."""
        return self.load(read_lines(self._lines.spark, path, numbering="per_file"))

    def load(self, lines: DataFrame) -> Self:
        """Load rows with `line_no`, `line_text` and an optional `source`. Rerun to complete an interrupted load."""
        source = F.col("source") if "source" in lines.columns else F.lit("")
        lines = lines.withColumns(
            {"source": source, "text_hash": F.xxhash64("line_text")}
        )
        is_valid = F.col("reason").isNull()
        routing_columns = {
            "part": F.when(is_valid, "records").otherwise("quarantine"),
            "line_text": F.when(~is_valid, F.col("line_text")),
        }
        new_rows = self._parse(
            self._lines.lacking(lines, ["source", "text_hash", "line_no"])
        )
        self._lines.append(
            generate_batch_name(),
            new_rows.withColumns(routing_columns),
            split_by=["part"],
        )
        return self

    def records(self) -> DataFrame:
        """Return the valid, typed records."""
        return filter_valid(self._lines.read()).drop("line_text", "text_hash")

    def quarantine(self) -> DataFrame:
        """Return the invalid lines with their rejection reasons."""
        return filter_invalid(self._lines.read()).select(
            "source", "line_no", "reason", "line_text"
        )


def validate_batches(parsed: DataFrame, interval_seconds: int) -> DataFrame:
    """Return total and invalid line counts, the first invalid line number and `accepted` per arrival interval."""
    is_invalid = F.col("reason").isNotNull()
    return (
        parsed.groupBy(
            floor_time(F.col("received_at"), interval_seconds).alias("interval_start")
        )
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(is_invalid).alias("bad_lines"),
            F.min(F.when(is_invalid, F.col("line_no"))).alias("first_bad_line_no"),
        )
        .withColumn("accepted", F.col("bad_lines") == 0)
    )


def load_valid_visit_batches(
    lines: DataFrame, table: BatchTable, interval_seconds: int = 10
) -> DataFrame:
    """Append arrival intervals that contain only valid visits to `table`, and return all validation results."""
    batch_results = materialize(
        validate_batches(parse_visits(lines), interval_seconds), "verdicts"
    )
    rejected_batches = batch_results.where(~F.col("accepted")).select(
        "interval_start", "bad_lines"
    )
    batched_lines = lines.withColumn(
        "interval_start", floor_time(F.col("received_at"), interval_seconds)
    )
    joined = join_lookup(
        batched_lines,
        rejected_batches,
        ["interval_start"],
        spread="line_no",
        how="left",
    )
    table.append_new(joined.where(F.col("bad_lines").isNull()), ["line_no"])
    return batch_results
