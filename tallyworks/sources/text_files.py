"""Read text files as DataFrames of `source`, `line_no` and `line_text`.

Three formats are supported. In `text` files, lines end with LF, CR or CRLF. `numbered` files contain
`source:number:text`, as written by `grep -Hn`; their lines end with LF only, so carriage returns and byte order marks
in the text are preserved. `parquet` tables already have `line_no` and `line_text`.
"""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyworks.sources.tables import LINE_SCHEMA
from tallyworks.workspace import materialize, new_scratch_path

LINE_COLUMNS = ("source", "line_no", "line_text")
FILE_FORMATS = TEXT, NUMBERED, PARQUET = ("text", "numbered", "parquet")
# Compressed text is not splittable, so each restored file is kept small enough for a single task.
LINES_PER_FILE = 2**21

Numbering = Literal["any", "per_file", "overall"]


def read_lines(
    spark: SparkSession,
    path: str,
    file_format: str = TEXT,
    numbering: Numbering = "any",
) -> DataFrame:
    """Read the lines of a file or directory, each with its `source` and `line_no`.

    `text` files have no line numbers, so `numbering` controls how they are generated. `any` assigns arbitrary unique
    IDs. `per_file` and `overall` (in file name order) assign consecutive numbers from 1, at the cost of a second scan.
    """
    source = F.col("_metadata.file_path").alias("source")
    if file_format == PARQUET:
        return (
            spark.read.schema(LINE_SCHEMA)
            .parquet(path)
            .select(source, "line_no", "line_text")
        )
    if file_format == NUMBERED:
        return parse_numbered_lines(spark.read.text(path, lineSep="\n")).select(
            *LINE_COLUMNS
        )
    if file_format != TEXT:
        raise ValueError(
            f"the format of lines is one of {FILE_FORMATS}, not {file_format!r}"
        )
    lines_df = spark.read.text(path).select(
        source,
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line_text"),
    )
    return (
        lines_df
        if numbering == "any"
        else _assign_line_numbers(lines_df, numbering == "per_file")
    ).select(*LINE_COLUMNS)


def parse_numbered_lines(raw_df: DataFrame) -> DataFrame:
    """Add the `LINE_COLUMNS` parsed from the `value` column of numbered files."""
    prefix = F.substring_index("value", ":", 2)
    line_text = F.substr(
        F.col("value").cast("binary"), F.octet_length(prefix) + 2
    ).cast("string")
    line_no = F.substring_index(prefix, ":", -1).cast("bigint")
    return raw_df.withColumns(
        {
            "source": F.substring_index("value", ":", 1),
            "line_no": line_no,
            "line_text": line_text,
        }
    )


def restore_text_files(lines_df: DataFrame, source: str) -> str:
    """Write an archived table of lines as numbered text files in the shared folder, and return their path."""
    if ":" in source:
        raise ValueError(f"a source is named without a colon, not {source!r}")
    path = new_scratch_path(lines_df.sparkSession, "text-files")
    numbered_df = lines_df.select(
        F.concat(
            F.lit(f"{source}:"),
            "line_no",
            F.lit(":"),
            F.coalesce("line_text", F.lit("")),
        )
    )
    numbered_df.write.option("maxRecordsPerFile", LINES_PER_FILE).text(
        path, compression="lz4"
    )
    return path


def _assign_line_numbers(lines_df: DataFrame, per_file: bool) -> DataFrame:
    """Number lines consecutively from 1, per file or across all files.

    Spark assigns file splits to tasks by size, so the splits (one row each) are sorted to compute their line offsets.
    """
    split_key = ["source", "split_start"]
    window = Window.partitionBy("source") if per_file else Window.partitionBy()
    preceding_lines = F.sum("lines").over(
        window.orderBy(*split_key).rowsBetween(Window.unboundedPreceding, -1)
    )
    splits_df = lines_df.groupBy(*split_key).agg(
        F.count("*").alias("lines"), F.min("line_no").alias("first")
    )
    splits_df = materialize(
        splits_df.select(
            *split_key,
            (F.zeroifnull(preceding_lines) + 1 - F.col("first")).alias("shift"),
        ),
        "splits",
    )
    return lines_df.join(splits_df, split_key).withColumn(
        "line_no", F.col("line_no") + F.col("shift")
    )
