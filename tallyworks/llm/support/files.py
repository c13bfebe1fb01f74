"""File I/O helpers for storage shared by all executors."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from tallyworks import filesystem


def create_folder(spark: SparkSession, path: str) -> str:
    """Create an output folder, which must not exist yet, and return its qualified path."""
    if filesystem.exists(spark, path):
        raise FileExistsError(path)
    hadoop_fs, hadoop_path = filesystem.resolve_path(spark, path)
    hadoop_fs.mkdirs(hadoop_path)
    return filesystem.qualify_path(spark, path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    hadoop_fs, hadoop_path = filesystem.resolve_path(spark, path)
    stream = hadoop_fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_settings(spark: SparkSession, folder: str, settings: dict) -> None:
    """Write the data layout settings to `_settings.json` in `folder`."""
    write_bytes(spark, f"{folder}/_settings.json", json.dumps(settings).encode())


def read_settings(spark: SparkSession, folder: str) -> dict | None:
    """Read the settings saved by `write_settings`, or return None if the file does not exist."""
    hadoop_fs, hadoop_path = filesystem.resolve_path(spark, f"{folder}/_settings.json")
    if not hadoop_fs.exists(hadoop_path):
        return None
    stream = hadoop_fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def _resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random access from inside a task. `path` must be fully qualified."""
    arrow_fs, arrow_path = _resolve_arrow_path(path)
    return arrow_fs.open_input_file(arrow_path)


@contextmanager
def publish_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write a temporary file from a task and rename it on success, so a failed task never publishes a partial file."""
    arrow_fs, arrow_path = _resolve_arrow_path(folder)
    temp_path = f"{arrow_path}/.{name}.{uuid.uuid4().hex}"
    with arrow_fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    arrow_fs.move(temp_path, f"{arrow_path}/{name}")
