"""Cross-document line deduplication, backed by an LSM-style index of sorted runs. No Python runs on the executors.

Lines are normalized by trimming ASCII whitespace and lowercasing A-Z. A normalized line of at least `min_chars`
characters that occurs in at least `min_documents` documents is kept only in the document with the largest id.

Rows with the same id count as one document. So do all rows with a null id, which rank lowest. A null or empty text
counts as one empty line. A text with no lines removed is returned unchanged, even if null.
"""

import re
import uuid
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks import filesystem
from tallyworks.llm.support import files
from tallyworks.llm.support.rows import (
    DOCUMENT_KEY,
    document_key,
    text_or_empty,
    unpack,
    join_on_document_key,
)
from tallyworks.operators.skew import join_lookup
from tallyworks.operators.validation import with_columns_no_pushdown
from tallyworks.session import get_shuffle_partitions
from tallyworks.sinks.bucketed import read_bucketed, write_bucketed
from tallyworks.workspace import materialize, new_scratch_path

WHITESPACE = " \t\n\v\f\r"
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

_RUN_SCHEMA = "line_hash binary, documents bigint, keeper bigint"
_RUN_NAME_PATTERN = re.compile(r"/level-(\d+)-batches-(\d+)-(\d+)-\w+$")
_SMALLEST_ID, _LARGEST_ID = -(2**63), 2**63 - 1


class Run(NamedTuple):
    """A sorted table of per-line document counts for batches `first` through `last`."""

    level: int
    first: int
    last: int
    path: str


class LineIndex:
    """Incremental index that maps each line hash to its document count and the document that keeps the line.

    All runs are bucketed and sorted by hash, so a batch is sort-merge joined with them without shuffling existing
    data. Level 0 holds the runs of the latest batches. Once it has `fanout` runs, they are compacted into the next
    level; each deeper level is a single run of fewer than `fanout ** (level + 1)` batches. A run is visible only once
    fully written, so an interrupted `add` is safe to retry. Runs superseded by compaction are no longer read, and the
    index owner may delete them.

    Batches need not be ordered by id, but all rows with the same id must be in the same batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_chars: int = 40,
        min_documents: int = 5,
        fanout: int = 4,
    ):
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self._spark = spark
        self._path = path
        self._fanout = fanout
        self._min_chars = min_chars
        self._min_documents = min_documents
        rule = {"min_chars": min_chars, "min_documents": min_documents}
        settings = files.read_settings(spark, path)
        if settings is None:
            settings = {"rule": rule, "buckets": get_shuffle_partitions(spark)}
            files.write_settings(spark, path, settings)
        if settings["rule"] != rule:
            raise ValueError(f"the index at {path} was built with {settings['rule']}")
        self._buckets = settings["buckets"]

    def runs(self) -> list[Run]:
        """Return the committed runs that have not been superseded by compaction, oldest first."""
        markers = filesystem.glob(self._spark, f"{self._path}/level-*/_SUCCESS")
        run_dirs = [marker.removesuffix("/_SUCCESS") for marker in markers]
        committed_runs = [
            Run(*map(int, _RUN_NAME_PATTERN.search(run_dir).groups()), run_dir)
            for run_dir in run_dirs
        ]
        active_runs: list[Run] = []
        for run in sorted(committed_runs, key=lambda run: (run.first, -run.last)):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def add(self, documents: DataFrame, batch: int) -> None:
        """Index the lines of one batch. Batches are numbered from 0; an already indexed batch is skipped."""
        self.add_lines(hash_lines(documents, self._min_chars), batch)

    def add_lines(self, lines: DataFrame, batch: int) -> None:
        """Index one batch like `add`, taking the output of `hash_lines` instead of documents."""
        runs = self.runs()
        next_batch = runs[-1].last + 1 if runs else 0
        if batch > next_batch:
            raise ValueError(f"batch {next_batch} must be added before batch {batch}")
        if batch == next_batch:
            self._write(self._news(lines, runs), level=0, first=batch, last=batch)
        self._compact()

    def repeated_lines(self) -> DataFrame:
        """Return the `line_hash` and `keeper` of every line that occurs in at least `min_documents` documents."""
        return (
            self._merge(self.runs())
            .where(F.col("documents") >= self._min_documents)
            .select("line_hash", "keeper")
        )

    def clean(self, documents: DataFrame) -> DataFrame:
        """Remove lines that are repeated in the batches indexed so far. See `remove_repeated_lines` for the output."""
        lines = materialize(hash_lines(documents, self._min_chars), "lines")
        return _drop_lines(documents, lines, self.repeated_lines())

    def _news(self, lines: DataFrame, runs: list[Run]) -> DataFrame:
        """Compute a batch's per-line document counts as a delta against the existing runs.

        A line is omitted if a run already has it in at least `min_documents` documents with an equal or larger
        `keeper` id.
        """
        line_docs = lines.select(
            "line_hash", _document_rank().alias("keeper")
        ).distinct()
        counts = line_docs.groupBy("line_hash").agg(
            F.count("*").alias("documents"), F.max("keeper").alias("keeper")
        )
        delta = counts.repartition(self._buckets, "line_hash")
        for run in runs:
            repeated = self._read(run).where(F.col("documents") >= self._min_documents)
            repeated = repeated.select(
                F.col("line_hash").alias("old_hash"),
                F.col("keeper").alias("old_keeper"),
            )
            is_redundant = (F.col("line_hash") == F.col("old_hash")) & (
                F.col("keeper") <= F.col("old_keeper")
            )
            delta = delta.join(repeated.hint("merge"), is_redundant, "left_anti")
        return delta

    def _compact(self) -> None:
        runs = self.runs()
        runs_to_merge = [run for run in runs if run.level == 0]
        level = 0
        while runs_to_merge and runs_to_merge[-1].last - runs_to_merge[
            0
        ].first + 1 >= self._fanout ** (level + 1):
            level += 1
            runs_to_merge = [run for run in runs if run.level <= level]
        if level:
            counts = self._merge(runs_to_merge).repartition(self._buckets, "line_hash")
            self._write(counts, level, runs_to_merge[0].first, runs_to_merge[-1].last)

    def _merge(self, runs: list[Run]) -> DataFrame:
        """Merge newer runs into older ones, so that the largest run is never shuffled.

        A union followed by a groupBy is unsafe: Spark 4.1 incorrectly treats a union of bucketed scans as bucketed.
        """
        run_dfs = [self._read(run) for run in reversed(runs)]
        return (
            reduce(_merge_run_pair, run_dfs)
            if run_dfs
            else self._spark.read.schema(_RUN_SCHEMA).parquet()
        )

    def _read(self, run: Run) -> DataFrame:
        return read_bucketed(
            self._spark, run.path, _RUN_SCHEMA, "line_hash", self._buckets
        )

    def _write(self, counts: DataFrame, level: int, first: int, last: int) -> None:
        path = f"{self._path}/level-{level}-batches-{first}-{last}-{uuid.uuid4().hex}"
        write_bucketed(counts, path, "line_hash", self._buckets)


def remove_repeated_lines(
    documents: DataFrame, min_chars: int = 40, min_documents: int = 5, batches: int = 4
) -> DataFrame:
    """Remove repeated lines from each row's `text`, and add `n_lines` (before removal) and `n_dropped`.

    The corpus is loaded into a new index in `batches` id ranges, in descending order, so that a line is not written
    again once it is known to be repeated. The number of batches does not affect the result.
    """
    spark = documents.sparkSession
    index = LineIndex(
        spark, new_scratch_path(spark, "line-index"), min_chars, min_documents
    )
    lines = materialize(hash_lines(documents, min_chars), "lines")
    quantiles = (
        lines.agg(
            F.percentile_approx(_document_rank(), [i / batches for i in range(batches)])
        ).first()[0]
        or []
    )
    bounds = sorted({_SMALLEST_ID, *quantiles[1:], _LARGEST_ID + 1}, reverse=True)
    for batch, (end, start) in enumerate(pairwise(bounds)):
        index.add_lines(lines.where(_document_rank().between(start, end - 1)), batch)
    return _drop_lines(documents, lines, index.repeated_lines())


def hash_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    """Return the document key, `line_no` and 128-bit `line_hash` of each normalized line at least `min_chars` long."""
    keyed = documents.select(*document_key(), "text")
    lines = keyed.select(
        *DOCUMENT_KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.withColumn("line", F.btrim("line", F.lit(WHITESPACE))).where(
        F.length("line") >= min_chars
    )
    # Use `lower` only on ASCII lines: it is much faster than `translate`, but also changes letters outside A-Z.
    is_ascii = F.length("line") == F.octet_length("line")
    normalized = F.when(is_ascii, F.lower("line")).otherwise(
        F.translate("line", ASCII_UPPERCASE, ASCII_UPPERCASE.lower())
    )
    return lines.select(
        *DOCUMENT_KEY,
        "line_no",
        F.unhex(F.substring(F.sha2(normalized, 256), 1, 32)).alias("line_hash"),
    )


def _merge_run_pair(newer: DataFrame, older: DataFrame) -> DataFrame:
    joined = newer.join(
        older.toDF("line_hash", "old_documents", "old_keeper").hint("merge"),
        "line_hash",
        "full",
    )
    doc_count = F.zeroifnull("documents") + F.zeroifnull("old_documents")
    return joined.select(
        "line_hash",
        doc_count.alias("documents"),
        F.greatest("keeper", "old_keeper").alias("keeper"),
    )


def _document_rank() -> Column:
    return F.coalesce("doc_id", F.lit(_SMALLEST_ID))


def _drop_lines(
    documents: DataFrame, lines: DataFrame, repeated: DataFrame
) -> DataFrame:
    matched = join_lookup(
        lines, materialize(repeated, "repeated-lines"), ["line_hash"], spread="doc_id"
    )
    lines_to_drop = (
        matched.where(_document_rank() != F.col("keeper"))
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set("line_no").alias("lost"))
    )
    rows = with_columns_no_pushdown(
        join_on_document_key(documents, lines_to_drop),
        lines=F.split(text_or_empty("row.text"), "\n"),
    )
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "lost"
    )
    cleaned_text = F.array_join(
        F.transform(retained_line_nos, lambda line_no: F.get("lines", line_no)), "\n"
    )
    return unpack(
        rows,
        text=F.when(F.col("lost").isNull(), F.col("row.text")).otherwise(cleaned_text),
        n_lines=F.size("lines").cast("bigint"),
        n_dropped=F.zeroifnull(F.array_size("lost")).cast("bigint"),
    )
