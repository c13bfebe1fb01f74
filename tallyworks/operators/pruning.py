"""Range filters that prune a large history table to the data a batch can affect."""

from collections.abc import Callable
from itertools import pairwise
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Limits on the distinct values collected to build a filter and on the ranges it contains.
MAX_VALUES = 10_000
MAX_RANGES = 64


def build_value_range_filter(rows: DataFrame, value: Column, distance: int) -> Column:
    """Build a filter on the integer `value` that matches at least everything within `distance` of a value in `rows`.

    A late-arriving row adds its own short range instead of widening the scan to all later data. If there are too many
    ranges, the closest ones are merged. Parquet can skip pages with such a filter on a stored numeric column but not
    on a timestamp without time zone, so history tables also store their timestamps as numbers.
    """
    ranges = _covering_ranges(rows, value, lambda low, high: high - low - 2 * distance)
    return _in_ranges(
        value, [(low - distance, high + distance) for low, high in ranges]
    )


def build_key_range_filter(rows: DataFrame, key: Column) -> Column:
    """Build a filter on the string `key` that matches at least every key in `rows`.

    The range limit is the same as for `build_value_range_filter`. Keys with a longer common prefix count as closer.
    """
    return _in_ranges(
        key,
        _covering_ranges(
            rows, key, lambda low, high: 1 / (1 + len(commonprefix([low, high])))
        ),
    )


def _covering_ranges(
    rows: DataFrame, value: Column, gap_width: Callable[..., float]
) -> list[tuple]:
    """Return inclusive ranges covering every non-null `value` in `rows`, split at the widest positive-width gaps."""
    values_df = rows.select(value.alias("value")).dropna()
    distinct_values = sorted(
        row.value for row in values_df.distinct().limit(MAX_VALUES + 1).collect()
    )
    if len(distinct_values) > MAX_VALUES:
        return [tuple(values_df.agg(F.min("value"), F.max("value")).first())]
    gaps = [gap for gap in pairwise(distinct_values) if gap_width(*gap) > 0]
    widest_gaps = sorted(gaps, key=lambda gap: -gap_width(*gap))[: MAX_RANGES - 1]
    bounds = sorted(
        [
            *distinct_values[:1],
            *(bound for gap in widest_gaps for bound in gap),
            *distinct_values[-1:],
        ]
    )
    return list(zip(bounds[::2], bounds[1::2]))


def _in_ranges(value: Column, ranges: list[tuple]) -> Column:
    """Combine the range predicates into a balanced OR tree to keep the expression shallow."""
    if len(ranges) > 1:
        middle = len(ranges) // 2
        return _in_ranges(value, ranges[:middle]) | _in_ranges(value, ranges[middle:])
    return value.between(*ranges[0]) if ranges else F.lit(False)
