"""Cumulative totals of a log partition before any given offset, without shuffling individual messages.

Deliveries are aggregated into blocks of consecutive offsets (see `deliveries`) and running totals are computed over
the blocks. Each requested offset then adds the messages that precede it within its own block.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.deliveries import (
    BLOCK_LENGTH,
    PARTITION_KEY,
    offset_bit,
    offset_block,
    build_offset_masks,
)
from tallyworks.operators.ordered import (
    next_non_null,
    prepare_ordered_scan,
    previous_non_null,
    sum_before,
)
from tallyworks.operators.skew import SaltedRows
from tallyworks.workspace import materialize

_BLOCK_KEY = [*PARTITION_KEY, "offset_block"]
# Bit positions of a message's size, most significant first.
_SIZE_BIT_POSITIONS = range(30, -1, -1)


def add_totals_before_offset(
    offsets: DataFrame, deliveries: DataFrame, spread: str
) -> DataFrame:
    """Add log totals for each partition and `msg_offset` in `offsets`, counting redelivered messages once.

    Adds the `messages` and `value_bytes` before the offset, the `last_offset` before it and the `first_offset`
    at or after it. `spread` is the column used for salting and should distinguish rows with the same offset.
    """
    with_block = offsets.withColumn("offset_block", offset_block())
    blocks = _running_totals(
        _build_block_masks(deliveries), with_block.select(_BLOCK_KEY).distinct()
    )
    high_bits = F.call_function("shiftleft", F.lit(-1).cast("bigint"), offset_bit())
    before_mask, after_mask = (
        F.zeroifnull("offset_mask").bitwiseAND(bits)
        for bits in (F.bitwise_not(high_bits), high_bits)
    )
    # Force a sort-merge join: the blocks compress so well that their size estimate could trigger a broadcast.
    joined = SaltedRows(with_block, _BLOCK_KEY, spread).join(blocks.hint("merge"))
    return joined.select(
        *offsets.columns,
        (F.col("earlier_messages") + F.bit_count(before_mask)).alias("messages"),
        (F.col("earlier_bytes") + _sum_bytes_in_mask(before_mask)).alias("value_bytes"),
        F.coalesce(_highest_offset(before_mask), "earlier_offset").alias("last_offset"),
        F.coalesce(_lowest_offset(after_mask), "later_offset").alias("first_offset"),
    )


def _build_block_masks(deliveries: DataFrame) -> DataFrame:
    """Build each block's offset bitmask and a bit-sliced index of its message sizes (one mask per size bit)."""
    with_size = deliveries.withColumns(
        {"bit": offset_bit(), "size": F.zeroifnull(F.octet_length("msg_value"))}
    )
    masks_sql = ", ".join(
        f"bit_or(shiftleft(bigint(getbit(size, {pos})), bit))"
        for pos in _SIZE_BIT_POSITIONS
    )
    return build_offset_masks(
        with_size, [], F.expr(f"array({masks_sql})").alias("size_masks")
    )


def _running_totals(blocks: DataFrame, requested: DataFrame) -> DataFrame:
    """Return the requested blocks, even if empty, with preceding totals and the nearest offset on either side."""
    mask = F.col("offset_mask")
    block_stats = {
        "messages": F.bit_count(mask),
        "bytes": _sum_bytes_in_mask(mask),
        "lowest": _lowest_offset(mask),
        "highest": _highest_offset(mask),
    }
    all_blocks = blocks.withColumns(block_stats).join(
        requested.withColumn("wanted", F.lit(True)), _BLOCK_KEY, "full"
    )
    scanned = prepare_ordered_scan(
        materialize(all_blocks, "offset-blocks"), PARTITION_KEY, ["offset_block"]
    ).add(
        earlier_messages=sum_before("messages"),
        earlier_bytes=sum_before("bytes"),
        earlier_offset=previous_non_null("highest", rising=True),
        later_offset=next_non_null("lowest", rising=True),
    )
    return scanned.rows().where("wanted").drop("wanted", *block_stats)


def _sum_bytes_in_mask(mask: Column) -> Column:
    """Sum the sizes of the block's messages selected by `mask`, one bit slice at a time."""

    def add_bit_slice(acc: Column, size_mask: Column) -> Column:
        return 2 * acc + F.bit_count(size_mask.bitwiseAND(mask))

    return F.when(
        mask != 0, F.aggregate("size_masks", F.lit(0).cast("bigint"), add_bit_slice)
    ).otherwise(0)


def _highest_offset(mask: Column) -> Column:
    return F.when(
        mask != 0, F.col("offset_block") * BLOCK_LENGTH + (F.length(F.bin(mask)) - 1)
    )


def _lowest_offset(mask: Column) -> Column:
    return F.when(
        mask != 0,
        F.col("offset_block") * BLOCK_LENGTH
        + (F.instr(F.reverse(F.bin(mask)), "1") - 1),
    )
