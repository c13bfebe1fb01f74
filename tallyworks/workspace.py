"""Working directories on shared storage that is accessible to all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyworks import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(SHARED_FOLDER_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyworks-"))
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory for a job with no explicit output path."""
    return f"{get_shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory, cleaned up when the application or `scratch_scope` exits."""
    folder = filesystem.TemporaryFolder(spark, get_shared_folder(spark))
    if scope := _scope.get():
        scope.callback(folder.remove)
    return f"{folder.path}/{name}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories that the current thread created inside the block."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Write `rows` to the shared directory and read them back.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate size
    statistics, so it broadcasts the data only if it is small.
    """
    return materialize_result(rows.sparkSession, lambda: rows, name)


def materialize_result(
    spark: SparkSession, build_fn: Callable[[], DataFrame], name: str
) -> DataFrame:
    """Materialize the DataFrame returned by `build_fn`, then delete its intermediate scratch directories."""
    path = new_scratch_path(spark, name)
    with scratch_scope():
        rows = build_fn()
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for the duration of the block, so multiple writes fetch and parse it only once."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
