"""Latest row per key, top N per group, ranks and row numbers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.workspace import materialize


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the last row per key by `order_by`, plus any extra aggregates. Pre-aggregates before the shuffle."""
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("_latest"), *aggregates
    )
    return latest.select("*", "_latest.*").select(
        *df.columns, *latest.columns[len(keys) + 1 :]
    )


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with their 1-based row number as `place`.

    Spark applies the limit in every task before the shuffle, so a large group is never shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= n)


def rank_sorted_files(df: DataFrame, key: str, rank_col: str) -> DataFrame:
    """Rank the rows of a Parquet directory sorted by `key`, as 1 plus the number of rows with a smaller key.

    Each file is ranked independently. One summary row per file then provides the number of preceding rows and
    the rank of any key that crosses a file boundary. A sort writes one file per shuffle partition,
    which bounds the number of summaries.
    """
    with_metadata = df.withColumns(
        {"_file": F.col("_metadata.file_name"), "_index": F.col("_metadata.row_index")}
    )
    last_key = F.max(F.struct(key, (-F.col("_index")).alias("_back")))
    preceding_files = Window.orderBy("_first", key, "_file").rowsBetween(
        Window.unboundedPreceding, -1
    )
    summaries = (
        with_metadata.groupBy("_file")
        .agg(
            F.count("*").alias("_rows"),
            F.min(key).alias("_first"),
            last_key[key].alias(key),
            (1 - last_key["_back"]).alias("_rank"),
        )
        .withColumn("_before", F.zeroifnull(F.sum("_rows").over(preceding_files)))
    )
    summaries = materialize(summaries, "file-summaries")
    global_rank = F.col("_before") + F.col("_rank")
    last_key_ranks = summaries.groupBy(key).agg(
        F.min(global_rank).alias("_shared_rank")
    )
    return (
        with_metadata.join(F.broadcast(summaries.select("_file", "_before")), "_file")
        .withColumn("_rank", F.rank().over(Window.partitionBy("_before").orderBy(key)))
        .join(F.broadcast(last_key_ranks), key, "left")
        .select(*df.columns, F.coalesce("_shared_rank", global_rank).alias(rank_col))
    )


def with_row_number(
    df: DataFrame, key: str, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 0-based row number per `key`, sorted by `order_by`, as `output_col`. The key must not be null.

    Rows are range-partitioned with a unique ID as tie-breaker, so neither large groups nor duplicate rows cause
    skew. The window only processes one summary row per partition and key.
    """
    with_id = materialize(
        df.withColumn("_serial", F.monotonically_increasing_id()), "unsorted"
    )
    sorted_df = with_id.repartitionByRange(
        key, *order_by, "_serial"
    ).sortWithinPartitions(key, *order_by, "_serial")
    indexed = sorted_df.withColumns(
        {"_task": F.spark_partition_id(), "_serial": F.monotonically_increasing_id()}
    )
    indexed = materialize(indexed, "sorted")
    preceding_tasks = (
        Window.partitionBy(key)
        .orderBy("_task")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        indexed.groupBy(key, "_task")
        .agg(F.count("*").alias("_rows"), F.min("_serial").alias("_first"))
        .select(
            key,
            "_task",
            (
                F.zeroifnull(F.sum("_rows").over(preceding_tasks)) - F.col("_first")
            ).alias("_shift"),
        )
    )
    return indexed.join(offsets, [key, "_task"]).select(
        *df.columns, (F.col("_serial") + F.col("_shift")).alias(output_col)
    )
