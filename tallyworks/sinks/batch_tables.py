"""Parquet tables with exactly-once writes, keyed by batch name.

A batch is written to `batch=<name>/attempt=<id>` and is committed once Spark writes its `_SUCCESS` marker.
Duplicate batches are skipped, and output from failed attempts is never read. The protocol needs no renames,
overwrites or deletes, so it is also safe on object stores. Concurrent writers are not supported.

Batches are periodically compacted into a numbered segment, along with any preceding segments that are no larger.
Readers open only the few active segments and the uncompacted batches listed in `_recent`.
"""

import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks import filesystem

BatchName = int | str
Merge = Callable[[DataFrame], DataFrame]

BATCHES_PER_SEGMENT = 16
# Segments above this size are not rewritten just to compact small files.
LARGE_SEGMENT_BYTES = 2**30
# Tables with a lookup column use small Parquet pages, because a page is the smallest unit a reader can skip.
LOOKUP_PAGE_ROWS = 256


def generate_batch_name() -> str:
    """Generate a unique batch name."""
    return uuid.uuid4().hex


class BatchTable:
    """An append-only table written in atomic batches. Files are sorted by the `searched_by` column, if set."""

    _absorbs_below: float = LARGE_SEGMENT_BYTES

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        searched_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.searched_by = searched_by

    def is_empty(self) -> bool:
        """Return True if no batch has been committed yet."""
        return not self._last_segment() and not self._recent_folders(0)

    def holds(self, batch: BatchName) -> bool:
        """Return True if the batch has been committed."""
        return bool(self._finished("batch", [batch]))

    def append(
        self, batch: BatchName, rows: DataFrame, split_by: Sequence[str] = ()
    ) -> bool:
        """Append `rows`, cast to the table schema, unless the batch is already committed. Return True if written.

        `split_by` lists additional columns to partition the output by.
        """
        if not re.fullmatch(r"\w[\w.-]*", str(batch), re.ASCII):
            raise ValueError(
                f"a batch is named with letters, digits, '_', '.' and '-', not {batch!r}"
            )
        if self.holds(batch):
            return False
        last = self._last_segment()
        if len(self._recent_names(last)) >= BATCHES_PER_SEGMENT:
            last = self._roll(last)
        filesystem.touch(self.spark, f"{self.path}/_recent/{last}/{batch}")
        self._write(
            rows.select(*self._columns(), *split_by),
            f"batch={batch}/attempt=",
            split_by,
        )
        return True

    def lacking(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Anti-join `rows` with the table on `keys`, pruning the scan to the input's range of the last key column."""
        if self.is_empty():
            return rows
        min_key, max_key = rows.agg(F.min(keys[-1]), F.max(keys[-1])).first()
        existing_df = self.read().where(F.col(keys[-1]).between(min_key, max_key))
        return (
            rows
            if existing_df.isEmpty()
            else rows.join(existing_df, list(keys), "left_anti")
        )

    def append_new(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Append only rows with new keys, for inputs that may duplicate or overlap earlier ones."""
        self.append(generate_batch_name(), self.lacking(rows, keys))

    def history(self, batch: BatchName = "*") -> DataFrame:
        """Read one batch or all batches, with the batch name in a `batch` column."""
        return (
            self._stored()
            if batch == "*"
            else self._named_rows(self._finished("batch", [batch]))
        )

    def read_batches(self, batches: Iterable[BatchName]) -> DataFrame:
        """Read a small set of batches by name."""
        return self._open(self.schema, self._finished("batch", batches))

    def read(self) -> DataFrame:
        """Read all committed rows."""
        last = self._last_segment()
        return self._open(
            self.schema,
            [*(path for path, _ in self._segments(last)), *self._recent_folders(last)],
        )

    def _stored(self) -> DataFrame:
        last = self._last_segment()
        return self._named_rows(
            self._recent_folders(last), [path for path, _ in self._segments(last)]
        )

    def _condense(self, rows: DataFrame) -> DataFrame:
        """Return the rows to store in a compacted segment. The input includes the `batch` column."""
        return rows

    def _roll(self, last: int, everything: bool = False) -> int:
        """Write the next segment and return its number. Merging only smaller segments limits write amplification."""
        batch_paths = self._recent_folders(last)
        segment_paths = []
        predecessor = last
        total_size = sum(filesystem.size(self.spark, path) for path in batch_paths)
        for path, previous in self._segments(last):
            size = filesystem.size(self.spark, path)
            if size > min(total_size, self._absorbs_below) and not everything:
                break
            segment_paths = [*segment_paths, path]
            predecessor = previous
            total_size = total_size + size
        rows = self._condense(self._named_rows(batch_paths, segment_paths)).select(
            *self._columns(), "batch"
        )
        repartitioned_df = (
            rows.repartitionByRange(self.searched_by)
            if self.searched_by
            else rows.hint("rebalance")
        )
        self._write(repartitioned_df, f"segment={last + 1}/attempt={predecessor}-")
        return last + 1

    def _last_segment(self) -> int:
        """Find the last segment number by exponential search to avoid a listing. Numbers are contiguous from 1."""
        upper_bound = 1
        while self._finished("segment", [upper_bound]):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound),
                True,
                upper_bound // 2 + 1,
                key=lambda n: not self._finished("segment", [n]),
            )
            - 1
        )

    def _segments(self, segment_no: int) -> Iterator[tuple[str, int]]:
        """Yield each active segment's path and the predecessor number encoded in that path, newest first."""
        while segment_no:
            (path,) = self._finished("segment", [segment_no])
            segment_no = int(path.rpartition("attempt=")[2].partition("-")[0])
            yield path, segment_no

    def _recent_names(self, last: int) -> list[str]:
        return [
            marker.rpartition("/")[2]
            for marker in filesystem.glob(self.spark, f"{self.path}/_recent/{last}/*")
        ]

    def _recent_folders(self, last: int) -> list[str]:
        return self._finished("batch", self._recent_names(last))

    def _finished(self, kind: str, names: Iterable[BatchName]) -> list[str]:
        """Return the path of one committed attempt for each given batch or segment that has one."""
        patterns = ",".join(f"{kind}={name}/attempt=*" for name in names)
        markers = (
            filesystem.glob(self.spark, f"{self.path}/{{{patterns}}}/_SUCCESS")
            if patterns
            else []
        )
        return list(
            {
                marker.split("/")[-3]: marker.removesuffix("/_SUCCESS")
                for marker in markers
            }.values()
        )

    def _named_rows(
        self, batches: list[str], segment_paths: Sequence[str] = ()
    ) -> DataFrame:
        batch_name = F.regexp_extract(
            "_metadata.file_path", r".*/batch=([^/]+)/attempt=", 1
        )
        rows = self._open(self.schema, batches).withColumn("batch", batch_name)
        return (
            rows.union(self._open(f"{self.schema}, batch string", segment_paths))
            if segment_paths
            else rows
        )

    def _open(self, schema: str, paths: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _columns(self) -> list:
        return [
            F.col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(self.schema)
        ]

    def _write(
        self, rows: DataFrame, prefix: str, split_by: Sequence[str] = ()
    ) -> None:
        options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}
        if self.searched_by:
            rows = rows.sortWithinPartitions(self.searched_by)
            options["parquet.page.row.count.limit"] = LOOKUP_PAGE_ROWS
        rows.write.options(**options).parquet(
            f"{self.path}/{prefix}{uuid.uuid4().hex}", partitionBy=list(split_by)
        )


class SummaryTable(BatchTable):
    """A merge-on-read table of partial aggregates, such as counts, that `merge` reduces to one row per key.

    The cost of an append therefore depends only on the batch size. `merge` must accept its own output, because
    segments store merged rows.
    """

    _absorbs_below = float("inf")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Merge,
        searched_by: str | None = None,
    ):
        super().__init__(spark, path, schema, searched_by)
        self.merge = merge

    def compact(self) -> None:
        """Merge all rows into a single segment. The table stays readable if compaction is interrupted."""
        self._roll(self._last_segment(), everything=True)

    def history(self, batch: BatchName = "*") -> DataFrame:
        """Read the unmerged rows of batches matching a name or glob. Using `*` lists every batch directory."""
        return self._named_rows(self._finished("batch", [batch]))

    def history_around(self, batch: BatchName) -> DataFrame:
        """Read the full history, in which batches before `batch` may be merged and have a null batch name."""
        return (
            self._stored()
            if str(batch) in self._recent_names(self._last_segment())
            else self.history()
        )

    def partials(self) -> DataFrame:
        """Read the partial aggregates, so that callers can filter by key before merging."""
        return super().read()

    def read(self) -> DataFrame:
        """Read the merged rows."""
        return self.merge(self.partials())

    def _condense(self, rows: DataFrame) -> DataFrame:
        return self.merge(rows.drop("batch")).withColumn(
            "batch", F.lit(None).cast("string")
        )
