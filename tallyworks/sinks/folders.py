"""Output directory and file format helpers for batch jobs."""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tallyworks import filesystem

log = logging.getLogger(__name__)

# The short name requires the spark-avro package. Spark 4.1 bundles the format under its fully qualified class name.
AVRO_FORMATS = ("avro", "org.apache.spark.sql.avro.AvroFileFormat")


@contextmanager
def output_folder(
    spark: SparkSession, path: str, replace: bool = False
) -> Iterator[str]:
    """Yield the directory a job should write to so that its output ends up at `path`.

    If `path` exists, raise `FileExistsError` unless `replace` is set. When replacing, the existing output stays in
    place until the staged output is complete, and is then kept as a backup at `<path>.replaced-<id>`.
    """
    path = path.rstrip("/")
    if not filesystem.exists(spark, path):
        yield path
        return
    if not replace:
        raise FileExistsError(
            f"{path} already exists; choose another output or ask to replace it"
        )
    run_id = uuid.uuid4().hex[:12]
    staging_path = f"{path}.pending-{run_id}"
    backup_path = f"{path}.replaced-{run_id}"
    yield staging_path
    filesystem.rename(spark, path, backup_path)
    filesystem.rename(spark, staging_path, path)
    log.warning("replaced %s; the earlier output is kept at %s", path, backup_path)


def resolve_avro_format(spark: SparkSession) -> str:
    """Return the Avro format name available in this session, or log a warning and fall back to Parquet."""
    for format_name in AVRO_FORMATS:
        try:
            spark.read.format(format_name).schema("probe string").load([])
        except (PySparkException, Py4JJavaError):
            continue
        return format_name
    log.warning(
        "Avro is not available in this Spark installation; writing Parquet instead"
    )
    return "parquet"


def write_tab_separated(rows: DataFrame, path: str) -> None:
    """Write rows as tab-separated text, preserving leading and trailing whitespace."""
    rows.write.csv(
        path, sep="\t", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
