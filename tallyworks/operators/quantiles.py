"""Exact percentiles of integer columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.ordered import prepare_ordered_scan, sum_after, sum_before
from tallyworks.workspace import materialize


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    count_col: str,
) -> DataFrame:
    """Return each key's row count `n` and, for each percentile `p`, the value at rank `ceil(p * n / 100)`.

    Percentile 0 is the minimum. Rows are counted per value before the shuffle, so only each key's histogram is
    sorted. Large histograms are sorted in chunks.
    """
    histogram = materialize(
        df.groupBy(*keys, value_col).agg(F.count("*").alias("_rows")), "histogram"
    )
    scanned = (
        prepare_ordered_scan(histogram, keys, [value_col])
        .add(_below=sum_before("_rows"), _above=sum_after("_rows"))
        .rows()
    )
    cum_count = F.col("_below") + F.col("_rows")
    total = cum_count + F.col("_above")
    percentile_exprs = [
        F.min(F.when(cum_count * 100 >= total * p, F.col(value_col))).alias(name)
        for name, p in percentiles.items()
    ]
    return scanned.groupBy(*keys).agg(
        F.sum("_rows").alias(count_col), *percentile_exprs
    )
