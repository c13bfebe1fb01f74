"""Skew-tolerant running sums and lag/lead lookups over the ordered rows of each key.

A plain window sorts all rows of a key in one task. Here each hot key is first split into chunks of roughly equal
size. Windows run per chunk, and the results are combined with one-row summaries of the other chunks. Hot keys and
their chunk boundaries are estimated from a sample, which affects load balancing but never the result.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.operators.skew import SAMPLED_ROWS_PER_SPLIT, get_hot_key_threshold
from tallyworks.session import get_shuffle_partitions
from tallyworks.workspace import materialize

PIECES_PER_TASK = 4
# Caps the size of the sample and of the broadcast boundaries and summaries, regardless of data volume.
MAX_PIECES = 2**15

_CUTS, _PIECE, _HOT = "_cuts", "_piece", "_hot"


@dataclass(frozen=True)
class ScanSpec:
    """A sum or nearest non-null lookup over the preceding or following rows, excluding the current row."""

    column: str
    summed: bool = False
    ahead: bool = False
    rising: bool = False

    def over(self, partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
        """Build the window expression for this scan."""
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        if not self.summed:
            return F.expr(
                f"{'lead' if self.ahead else 'lag'}(`{self.column}`) IGNORE NULLS"
            ).over(window)

        def sum_up_to(end: int) -> Column:
            return F.coalesce(
                F.sum(self.column).over(
                    window.rowsBetween(Window.unboundedPreceding, end)
                ),
                F.lit(0),
            )

        # Subtract the running sum from the total, since Spark recomputes a shrinking frame for every row.
        return (
            sum_up_to(Window.unboundedFollowing) - sum_up_to(Window.currentRow)
            if self.ahead
            else sum_up_to(-1)
        )

    def summary(self, order_by: Sequence[str]) -> Column:
        """Build the aggregate expression that summarizes a chunk."""
        if self.summed:
            return F.sum(self.column)
        if self.rising:
            return F.min(self.column) if self.ahead else F.max(self.column)
        agg_fn = F.min_by if self.ahead else F.max_by
        return agg_fn(
            self.column, F.when(F.col(self.column).isNotNull(), F.struct(*order_by))
        )

    def combine(self, chunk_result: Column, carry: Column) -> Column:
        """Combine the result within a chunk with the value carried over from the key's other chunks."""
        return (
            chunk_result + F.zeroifnull(carry)
            if self.summed
            else F.coalesce(chunk_result, carry)
        )


def previous_non_null(column: str, *, rising: bool = False) -> ScanSpec:
    """Define a scan for the previous non-null value. Set `rising` for a cheaper plan if values are ascending."""
    return ScanSpec(column, rising=rising)


def next_non_null(column: str, *, rising: bool = False) -> ScanSpec:
    """Define a scan for the next non-null value."""
    return ScanSpec(column, ahead=True, rising=rising)


def sum_before(column: str) -> ScanSpec:
    """Define a scan for the sum of the preceding rows, or 0 if there are none."""
    return ScanSpec(column, summed=True)


def sum_after(column: str) -> ScanSpec:
    """Define a scan for the sum of the following rows, or 0 if there are none."""
    return ScanSpec(column, summed=True, ahead=True)


@dataclass(frozen=True)
class OrderedScan:
    """Rows prepared by `prepare_ordered_scan`. They have a chunk ID only if at least one key is hot."""

    pieces: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    def add(self, **scans: ScanSpec) -> Self:
        """Add one column per scan."""
        if _PIECE not in self.pieces.columns:
            return replace(self, pieces=self._scan_within(self.keys, scans))
        chunk_keys = [_PIECE, *self.keys]
        summaries = (
            self.pieces.where(_HOT)
            .groupBy(*chunk_keys)
            .agg(
                *(scan.summary(self.order).alias(name) for name, scan in scans.items())
            )
        )
        carry_cols = {
            f"_carried_{name}": replace(scan, column=name).over(self.keys, [_PIECE])
            for name, scan in scans.items()
        }
        result_cols = {
            name: scan.combine(F.col(name), F.col(f"_carried_{name}"))
            for name, scan in scans.items()
        }
        df = (
            self._scan_within(chunk_keys, scans)
            .join(
                F.broadcast(summaries.withColumns(carry_cols).drop(*scans)),
                chunk_keys,
                "left",
            )
            .withColumns(result_cols)
        )
        return replace(self, pieces=df.drop(*carry_cols))

    def _scan_within(
        self, partition_by: Sequence[str], scans: dict[str, ScanSpec]
    ) -> DataFrame:
        return self.pieces.withColumns(
            {name: scan.over(partition_by, self.order) for name, scan in scans.items()}
        )

    def where(self, condition: Column) -> Self:
        """Filter the rows between scans, preserving the chunk boundaries."""
        return replace(self, pieces=self.pieces.where(condition))

    def rows(self) -> DataFrame:
        """Return the DataFrame with the scan columns added so far."""
        return self.pieces.drop(_PIECE, _HOT)


def prepare_ordered_scan(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> OrderedScan:
    """Prepare scans partitioned by `keys` and sorted by `order_by`. None of these columns may contain nulls.

    `df` is read several times, so it should be a materialized table rather than an expensive query.
    """
    spark, row_count = df.sparkSession, df.count()
    chunk_size = max(
        row_count / min(PIECES_PER_TASK * get_shuffle_partitions(spark), MAX_PIECES),
        get_hot_key_threshold(spark),
    )
    if row_count > chunk_size:
        bounds = materialize(
            _compute_chunk_boundaries(df, keys, order_by, chunk_size), "cuts"
        )
        if max_bounds := bounds.agg(F.max(F.size(_CUTS))).first()[0]:
            df = _assign_chunk_ids(
                df.join(F.broadcast(bounds), list(keys), "left"), order_by, max_bounds
            )
    return OrderedScan(df, keys, order_by)


def _compute_chunk_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], chunk_size: float
) -> DataFrame:
    """Return sorted boundaries that evenly split each key with more than about `chunk_size` rows."""
    stride = min(SAMPLED_ROWS_PER_SPLIT, int(chunk_size))
    sort_keys = F.sort_array(F.collect_list(F.struct(*order_by)))
    bounds = F.filter(sort_keys, lambda _, index: (index > 0) & (index % stride == 0))
    return (
        df.sample(stride / chunk_size, seed=0)
        .groupBy(*keys)
        .agg(bounds.alias(_CUTS))
        .where(F.size(_CUTS) > 0)
    )


def _assign_chunk_ids(
    df: DataFrame, order_by: Sequence[str], max_bounds: int
) -> DataFrame:
    """Set each row's chunk ID to the number of its key's boundaries at or before it, using bitwise binary search."""
    sort_key = F.struct(*order_by)
    chunk_id = F.col(_PIECE)
    df = df.withColumns({_PIECE: F.lit(0), _HOT: F.col(_CUTS).isNotNull()})
    for bit in reversed(range(max_bounds.bit_length())):
        df = df.withColumn(
            _PIECE,
            chunk_id
            + F.when(
                F.get(_CUTS, chunk_id + (2**bit - 1)) <= sort_key, 2**bit
            ).otherwise(0),
        )
    return df.drop(_CUTS)
