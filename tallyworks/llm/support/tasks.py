"""Helpers for running this package's Python code in Spark tasks on Arrow batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.filesystem import TemporaryFolder
from tallyworks.llm.support.files import write_bytes
from tallyworks.workspace import get_shared_folder

# `map_rows` converts ROWS_PER_BATCH rows to Python objects at a time and flushes its output at about OUTPUT_BYTES.
ROWS_PER_BATCH = 512
OUTPUT_BYTES = 2**22

_PACKAGE_DIR = Path(__file__).parents[2]
_shipped_to: WeakSet = WeakSet()
_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so that current and future executors can import it without installing it."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc in _shipped_to:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
        path = f"{TemporaryFolder(spark, get_shared_folder(spark)).path}/{_PACKAGE_DIR.name}-modules.zip"
        write_bytes(spark, path, zip_buffer.getvalue())
        sc.addPyFile(path)
        _shipped_to.add(sc)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[list]],
    schema: str,
) -> DataFrame:
    """Stream each partition's Arrow batches through `func`, which yields lists with one array per `schema` column."""
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows as tuples through `func`, which yields tuples matching `schema`."""
    return map_batches(
        df, lambda batches: to_columns(func(_iter_tuples(batches))), schema
    )


def _iter_tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_PER_BATCH):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, ROWS_PER_BATCH).columns
                )
            )


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from tuples. Reading it does not require a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def to_columns(rows: Iterable[tuple]) -> Iterator[list]:
    """Convert row tuples to columnar batches of about `OUTPUT_BYTES` for `map_batches`."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += sum(
            64 + len(value) if isinstance(value, (bytes, str, list)) else 64
            for value in row
        )
        if buffered_bytes >= OUTPUT_BYTES:
            yield [list(column) for column in zip(*buffer)]
            buffer, buffered_bytes = [], 0
    if buffer:
        yield [list(column) for column in zip(*buffer)]
