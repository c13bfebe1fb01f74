"""Bucketed Parquet datasets that can be joined on the bucket key without a shuffle."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyworks import filesystem


def write_bucketed(df: DataFrame, path: str, key: str, num_buckets: int) -> None:
    """Write a new dataset bucketed and sorted by `key`. Input partitioned by key produces one file per bucket."""
    location = filesystem.qualify_path(df.sparkSession, path)
    with _temporary_table_name(df.sparkSession) as name:
        df.write.bucketBy(num_buckets, key).sortBy(key).saveAsTable(
            name, "parquet", path=location, compression="zstd"
        )


def read_bucketed(
    spark: SparkSession, path: str, schema: str, key: str, num_buckets: int
) -> DataFrame:
    """Read a dataset written by `write_bucketed`.

    Do not group or join a union of these tables: Spark 4.1 incorrectly treats the union as bucketed.
    """
    location = (
        filesystem.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    )
    with _temporary_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema}) USING parquet "
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name and drop the table on exit.

    Spark stores bucketing metadata only in the catalog. Dropping an external table keeps its files.
    """
    name = f"bucketed_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
