"""Salted joins and aggregations that distribute hot keys across tasks."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyworks.session import get_shuffle_partitions
from tallyworks.workspace import materialize

# Config key and default for the row count above which a key is split across tasks.
HOT_KEY_SETTING = "spark.tallyworks.hotKeyRows"
HOT_KEY_ROWS = 100_000
# Hot keys are detected from a sample with about this many rows per split.
SAMPLED_ROWS_PER_SPLIT = 30

_LANE, _LANES = "_lane", "_lanes"


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is considered hot."""
    return int(spark.conf.get(HOT_KEY_SETTING, str(HOT_KEY_ROWS)))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for `rows`, in bytes."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def can_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of `rows` is within the broadcast threshold, so it fits in any task."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold


class SaltedRows:
    """The large side of a join, with its hot keys salted by a hash of the `spread` column.

    Hot keys are detected from a sample, which affects load balancing but never the result.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], spread: str):
        self._keys = list(keys)
        self._hot = (
            None
            if can_broadcast(rows)
            else materialize(_find_hot_keys(rows, keys), "hot-keys")
        )
        self._salted = self._hot is not None and not self._hot.isEmpty()
        self._join_keys = [*keys, _LANE] if self._salted else self._keys
        self._rows = self._in_lanes(rows, F.pmod(F.xxhash64(spread), _LANES))

    def _in_lanes(self, rows: DataFrame, salt: Column) -> DataFrame:
        if not self._salted:
            return rows
        with_salt_counts = rows.join(F.broadcast(self._hot), self._keys, "left").fillna(
            {_LANES: 1}
        )
        return with_salt_counts.withColumn(_LANE, salt).drop(_LANES)

    def persist(self) -> None:
        """Repartition, sort and cache the rows for reuse across joins."""
        num_partitions = get_shuffle_partitions(self._rows.sparkSession)
        self._rows = (
            self._rows.repartition(num_partitions, *self._join_keys)
            .sortWithinPartitions(*self._join_keys)
            .persist()
        )

    def unpersist(self) -> None:
        """Release the rows cached by `persist`."""
        self._rows.unpersist()

    def join(self, other: DataFrame, how: str = "inner") -> DataFrame:
        """Inner- or left-join to `other`, replicating its rows for every salt value of their key."""
        replicated = self._in_lanes(
            other, F.explode(F.sequence(F.lit(0), F.col(_LANES) - 1))
        )
        return self._rows.join(replicated, self._join_keys, how).drop(_LANE)


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return hot keys with their salt bucket counts, at most one key per shuffle partition to bound the broadcast."""
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    threshold = get_hot_key_threshold(rows.sparkSession)
    samples_per_split = min(SAMPLED_ROWS_PER_SPLIT, threshold)
    counts = (
        rows.select(*keys)
        .sample(samples_per_split / threshold, seed=0)
        .groupBy(*keys)
        .count()
    )
    # Keys outside the top `num_partitions` hold less than one partition's share of rows and are joined unsalted.
    hot_keys = (
        counts.where(F.col("count") > samples_per_split)
        .orderBy(F.desc("count"))
        .limit(num_partitions)
    )
    return hot_keys.select(
        *keys,
        F.least(
            F.ceil(F.col("count") / samples_per_split), F.lit(num_partitions)
        ).alias(_LANES),
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread: str,
    how: str = "inner",
) -> DataFrame:
    """Join possibly skewed rows to a lookup table, broadcasting it if it is small and salting the join otherwise."""
    if can_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(keys), how)
    return SaltedRows(rows, keys, spread).join(lookup, how)


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    spread: str,
    **aggregates: tuple[Callable[[str], Column], str],
) -> DataFrame:
    """Add group-level aggregates to each row, given as `name=(F.sum, column)`. Also supports `F.min` and `F.max`.

    Large inputs are first pre-aggregated by salted key, so the window processes one row per salt bucket instead
    of the whole group. The keys must not be null.
    """
    window = Window.partitionBy(*keys)
    if can_broadcast(rows):
        return rows.withColumns(
            {
                name: agg_fn(column).over(window)
                for name, (agg_fn, column) in aggregates.items()
            }
        )
    salted = rows.withColumn(
        _LANE,
        F.pmod(F.xxhash64(spread), F.lit(get_shuffle_partitions(rows.sparkSession))),
    )
    group_totals = (
        salted.groupBy(*keys, _LANE)
        .agg(
            *(
                agg_fn(column).alias(name)
                for name, (agg_fn, column) in aggregates.items()
            )
        )
        .withColumns(
            {
                name: agg_fn(name).over(window)
                for name, (agg_fn, _) in aggregates.items()
            }
        )
    )
    return salted.join(group_totals, [*keys, _LANE]).drop(_LANE)
