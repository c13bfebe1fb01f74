"""Tokenization and word frequencies. Words are not trimmed, case-folded or normalized."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.text import split_fields

# Word delimiters for the socket source and for files in a watched directory.
SOCKET_DELIMITER = ","
FILE_DELIMITER = " "

# Number of intermediate sketches, so that no single task has to merge every per-task sketch.
_SKETCH_GROUPS = 256


def extract_words(lines: DataFrame) -> DataFrame:
    """Split socket lines (null `file_name`) and file lines into one row per non-empty `word`."""
    text = F.col("line_text")
    words = F.when(
        F.col("file_name").isNull(), split_fields(text, SOCKET_DELIMITER)
    ).otherwise(split_fields(text, FILE_DELIMITER))
    return lines.withColumn("word", F.explode(words)).where(F.col("word") != "")


def find_frequent_words(
    words: DataFrame, min_support: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find words with a relative frequency of at least `min_support` in a single pass.

    Memory use depends only on `tolerance`, and there are no false negatives. Both the error in `occurrences` and
    a reported word's shortfall from `min_support` are bounded by `tolerance` as a fraction of all words.
    """
    # A frequent-items sketch with `n` counters has an error below `4 / n` of the total word count.
    num_counters = F.lit(math.ceil(8 / tolerance))
    num_candidates = F.lit(math.ceil(1 / (min_support - tolerance)))
    sketches = words.groupBy(F.spark_partition_id() % _SKETCH_GROUPS).agg(
        F.call_function("approx_top_k_accumulate", "word", num_counters).alias(
            "sketch"
        ),
        F.count("*").alias("words"),
    )
    # Group by a constant: a global aggregate would require empty tasks to emit a sketch, which Spark cannot do.
    merged_sketch = sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", "sketch", num_counters).alias("sketch"),
        F.sum("words").alias("words"),
    )
    return (
        merged_sketch.select(
            "words",
            F.inline(
                F.call_function("approx_top_k_estimate", "sketch", num_candidates)
            ),
        )
        .where(F.col("count") >= F.col("words") * (min_support - tolerance / 2))
        .select(F.col("item").alias("word"), F.col("count").alias("occurrences"))
    )
