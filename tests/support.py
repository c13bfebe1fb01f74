"""Helpers for building small test inputs and comparing results."""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks import build_session
from tallyworks.sources.tables import LINE_SCHEMA, SCHEMAS, table_path

NOON = datetime(2025, 10, 1, 12)


def create_local_session() -> SparkSession:
    """Create a local SparkSession tuned for many short queries."""
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("tallyworks-tests", spark_conf)
    spark.sparkContext.setLogLevel("OFF")
    return spark


def _to_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    spark_schema = StructType.fromDDL(schema)
    return pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(spark_schema),
    )


def frame(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(
        _to_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def create_lines_df(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    return frame(spark, enumerate(lines), LINE_SCHEMA)


def encode_envelope(payload: str) -> str:
    envelope = {"schema": {"type": "string", "optional": False}, "payload": payload}
    return json.dumps(envelope, separators=(",", ":"), ensure_ascii=False)


def make_kafka_message(
    topic: str,
    offset: int,
    payload: str,
    appended_at: datetime = NOON,
    partition: int = 0,
) -> tuple:
    return topic, partition, offset, None, encode_envelope(payload), appended_at


def append_table_file(
    data_dir: Path | str, table_name: str, rows: Iterable[Sequence]
) -> None:
    """Append rows to a stored table as a new Parquet file."""
    table_dir = Path(table_path(str(data_dir), table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(rows, SCHEMAS[table_name]),
        table_dir / f"{uuid.uuid4().hex}.parquet",
    )


def write_tables(data_dir: Path, rows_by_table: Mapping[str, list]) -> str:
    """Write every table in `SCHEMAS`; tables missing from `rows_by_table` are written empty."""
    for table_name in SCHEMAS:
        append_table_file(data_dir, table_name, rows_by_table.get(table_name, []))
    return str(data_dir)


def write_text(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_text(directory: Path) -> list[str]:
    return sorted(
        line
        for part_file in directory.glob("part-*")
        for line in part_file.read_text(encoding="utf-8").splitlines()
    )


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement against the stored tables with DuckDB."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(table_path(data_dir, table_name))
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        return pa.table(connection.sql(statement))


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first. Uses Arrow to avoid converting timestamps to the local time zone."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = [tuple(row.values()) for row in table.to_pylist()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and rounding floats to nine decimal places."""

    def to_multiset(table: pa.Table) -> Counter:
        return Counter(
            tuple(round(v, 9) if isinstance(v, float) else v for v in row)
            for row in to_sorted_rows(table)
        )

    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    extra_rows = to_multiset(actual) - to_multiset(expected)
    missing_rows = to_multiset(expected) - to_multiset(actual)
    assert (
        not extra_rows and not missing_rows
    ), f"surplus: {list(extra_rows)[:5]}, missing: {list(missing_rows)[:5]}"


@contextmanager
def side_by_side(
    request: pytest.FixtureRequest, run: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Call `run` concurrently with the `name` parameter of each selected test that uses the fixture.

    Yields the futures keyed by name. Concurrency helps because jobs on small tables spend most of their time waiting.
    """
    dependent_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    names = dict.fromkeys(
        item.callspec.params["name"]
        for item in dependent_tests
        if item.module is request.module
    )
    pool = ThreadPoolExecutor(max_workers=5)
    try:
        yield {name: pool.submit(run, name) for name in names}
    finally:
        pool.shutdown(cancel_futures=True)
