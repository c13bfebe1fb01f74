"""Sharding by jump consistent hashing (Lamping and Veach, 2014), implemented as column expressions.

The shard depends only on the key and the shard count, so no hash ring or lookup table is needed. When shards are
added, only the rows assigned to the new shards move.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.support.rows import text_or_empty
from tallyworks.operators.ranking import with_row_number

# The multiplier of the 64-bit linear congruential generator in the published algorithm.
MULTIPLIER = 2862933555777941757
# A key jumps about ln(num_shards) times and at most once per shard. Exceeding this limit has probability below 1e-50.
MAX_JUMPS = 128
# Storage overhead per document, excluding its text.
RECORD_OVERHEAD_BYTES = 16

_LOW_32_MASK = 2**32 - 1


def jump_hash(key: Column, num_shards: int) -> Column:
    """Return the zero-based shard id for a non-null 64-bit key."""
    if not 0 < num_shards < 2**31:
        raise ValueError("the number of shards must be a positive 32-bit integer")

    def build_state(high: Column, low: Column, shard: Column, target: Column) -> Column:
        return F.struct(
            high.alias("high"),
            low.alias("low"),
            shard.alias("shard"),
            target.alias("target"),
        )

    def jump(state: Column, _: Column) -> Column:
        high, low = _lcg_step(state["high"], state["low"])
        stride = F.lit(float(2**31)) / (F.shiftright(high, 1) + 1)
        next_state = build_state(
            high, low, state["target"], F.floor((state["target"] + 1) * stride)
        )
        return F.when(state["target"] < num_shards, next_state).otherwise(state)

    zero = F.lit(0).cast("bigint")
    initial_state = build_state(
        F.shiftrightunsigned(key, 32), key.bitwiseAND(_LOW_32_MASK), zero, zero
    )
    return F.aggregate(
        F.array_repeat(F.lit(0), min(num_shards, MAX_JUMPS)), initial_state, jump
    )["shard"].cast("int")


def _lcg_step(high: Column, low: Column) -> tuple[Column, Column]:
    """Compute `key * MULTIPLIER + 1` modulo 2^64, using 32-bit halves because ANSI mode raises on overflow."""
    # Making the multiplier's low half negative keeps every product within 63 bits.
    factor_high = (MULTIPLIER >> 32) + 1
    factor_low = (MULTIPLIER & _LOW_32_MASK) - 2**32
    product = low * factor_low + 1
    cross_terms = (high * factor_low).bitwiseAND(_LOW_32_MASK) + (
        low * factor_high
    ).bitwiseAND(_LOW_32_MASK)
    return (F.shiftright(product, 32) + cross_terms).bitwiseAND(
        _LOW_32_MASK
    ), product.bitwiseAND(_LOW_32_MASK)


def get_shard_id(doc_id: Column, num_shards: int) -> Column:
    """Return a document's shard id. Rows with the same `doc_id`, including null, share a shard."""
    return jump_hash(F.xxhash64(doc_id.cast("bigint")), num_shards)


def assign_shards(documents: DataFrame, num_shards: int) -> DataFrame:
    """Add a `shard` column to the documents without a shuffle."""
    return documents.withColumn("shard", get_shard_id(F.col("doc_id"), num_shards))


def find_moved_documents(
    documents: DataFrame, num_shards: int, new_num_shards: int
) -> DataFrame:
    """Return the documents that move when resharding from `num_shards` to `new_num_shards`, with their new `shard`."""
    if new_num_shards < num_shards:
        raise ValueError("shards can only be appended")
    return assign_shards(documents, new_num_shards).where(F.col("shard") >= num_shards)


def write_shards(documents: DataFrame, path: str, num_shards: int) -> None:
    """Write the documents as Parquet partitioned by `shard`. Spark splits large shards across tasks and files."""
    assign_shards(documents, num_shards).hint("rebalance", "shard").write.partitionBy(
        "shard"
    ).parquet(path)


def build_shard_manifest(documents: DataFrame, num_shards: int) -> DataFrame:
    """Return `doc_id`, `size`, `text_crc32`, `shard`, `slot` and `grown_shard` for each input row.

    `slot` is the zero-based row number within a shard, ordered by id, nulls first; duplicates get consecutive slots.
    `grown_shard` is the assignment after adding one shard. Null text has the size and checksum of an empty string.
    """
    text_bytes = text_or_empty().cast("binary")
    metadata = assign_shards(documents.select("doc_id", "text"), num_shards).select(
        "doc_id",
        (F.octet_length(text_bytes).cast("bigint") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        F.crc32(text_bytes).alias("text_crc32"),
        "shard",
    )
    manifest = with_row_number(
        metadata, "shard", ["doc_id", "text_crc32", "size"], "slot"
    )
    return manifest.withColumn(
        "grown_shard", get_shard_id(F.col("doc_id"), num_shards + 1)
    )
