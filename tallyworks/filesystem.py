"""File and directory utilities for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` fully qualified with its scheme, so it resolves to the same location everywhere."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching `pattern`, sorted by name."""
    fs, hadoop_path = resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the total size of `path` in bytes, including subdirectories, or 0 if it does not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. Raise `OSError` if `target` already exists or the rename fails."""
    fs, hadoop_path = resolve_path(spark, source)
    if exists(spark, target) or not fs.rename(
        hadoop_path, resolve_path(spark, target)[1]
    ):
        raise OSError(f"cannot rename {source} to {target}")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and any missing parent directories."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.createNewFile(hadoop_path)


class TemporaryFolder:
    """A randomly named directory in `parent_dir`, deleted on request or at application exit. The parent is kept."""

    def __init__(self, spark: SparkSession, parent_dir: str):
        self._filesystem, self._location = resolve_path(
            spark, f"{parent_dir}/scratch-{uuid.uuid4().hex}"
        )
        self._filesystem.mkdirs(self._location)
        self._filesystem.deleteOnExit(self._location)
        self.path: str = self._location.toString()

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._filesystem.delete(self._location, True)
        self._filesystem.cancelDeleteOnExit(self._location)
