"""Exact distinct message counts under at-least-once delivery.

Instead of one row per message, observed offsets are stored as bitmasks of 64 consecutive offsets. Setting
a bit is idempotent, and masks are combined map-side before the shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.skew import can_broadcast, join_lookup

PARTITION_KEY = ("topic", "partition_id")

_BLOCK_BITS = 6
BLOCK_LENGTH = 2**_BLOCK_BITS


def offset_block() -> Column:
    """Return the index of the block that contains `msg_offset`."""
    return F.shiftright("msg_offset", _BLOCK_BITS)


def offset_bit() -> Column:
    """Return the bit position of `msg_offset` within its block."""
    return F.pmod("msg_offset", F.lit(BLOCK_LENGTH)).cast("int")


def build_offset_masks(
    deliveries: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate the observed offsets into an `offset_mask` per key, topic partition and `offset_block`."""
    mask = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), offset_bit()))
    group_cols = dict.fromkeys([*keys, *PARTITION_KEY])
    return deliveries.groupBy(*group_cols, offset_block().alias("offset_block")).agg(
        mask.alias("offset_mask"), *aggregates
    )


def count_messages_in_masks() -> Column:
    """Return an aggregate that counts messages by summing the set bits in `offset_mask`."""
    return F.sum(F.bit_count("offset_mask"))


def count_messages(
    deliveries: DataFrame,
    keys: Sequence[str],
    count_col: str,
    **aggregates: tuple[Callable[..., Column], Column | str]
) -> DataFrame:
    """Count distinct messages per key.

    `aggregates` are computed over all deliveries, including duplicates. Pass them as `name=(F.sum, column)`, or with
    `F.min` or `F.max`.
    """
    masks = build_offset_masks(
        deliveries,
        keys,
        *(agg_fn(column).alias(name) for name, (agg_fn, column) in aggregates.items())
    )
    return masks.groupBy(*keys).agg(
        count_messages_in_masks().alias(count_col),
        *(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items())
    )


def count_lines_and_messages(
    lines: DataFrame,
    deliveries: DataFrame,
    key: str,
    line_count_col: str,
    message_count_col: str,
) -> DataFrame:
    """Count lines and distinct messages for each key in either input, using 0 where a key is absent."""
    line_rows = lines.select(
        key,
        F.lit(1).alias(line_count_col),
        F.lit(0).cast("bigint").alias("offset_mask"),
    )
    message_masks = build_offset_masks(deliveries, [key]).select(
        key, F.lit(0).alias(line_count_col), "offset_mask"
    )
    return (
        line_rows.unionByName(message_masks)
        .groupBy(key)
        .agg(
            F.sum(line_count_col).alias(line_count_col),
            count_messages_in_masks().alias(message_count_col),
        )
    )


def join_by_partition(
    deliveries: DataFrame, partition_lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join deliveries to a lookup table keyed by topic partition, for callers that count distinct messages.

    If the join requires a shuffle, deliveries are deduplicated first, because salting cannot spread identical rows.
    """
    df = deliveries if can_broadcast(partition_lookup) else deliveries.distinct()
    return join_lookup(
        df, partition_lookup, PARTITION_KEY, spread="msg_offset", how=how
    )
