"""Data sketches: bounded-size summaries that can be persisted and merged."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2 ** 14 registers take at most 16 KB and give a standard error of 0.8%.
REGISTER_BITS = 14


def hll_sketch(column: Column | str) -> Column:
    """Aggregate a string column into a HyperLogLog sketch of its distinct values, mergeable with `hll_union_agg`."""
    # Hash first so that empty strings are counted; Spark's sketch would otherwise skip them.
    return F.hll_sketch_agg(F.xxhash64(column), REGISTER_BITS)
