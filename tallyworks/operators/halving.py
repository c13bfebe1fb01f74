"""An exact, parallel exponential moving average based on integer halving.

The average starts at a key's first value and is updated to `(average + next) div 2` for each subsequent value.
Truncation makes this fold non-associative, but a run of values can still be summarized exactly. Every step halves
the difference between any two initial values, so after the run's first 32 values (its *head*) all 32-bit initial
values have converged to at most two adjacent results. A run is therefore fully described by its head and by its
results for the lowest and highest initial values. Runs are merged by tree aggregation.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEAD_LENGTH = 32
LOWEST, HIGHEST = -(2**31), 2**31 - 1
FULL_POSITION_RANGE = (-(2**63), 2**63 - 1)


def _fold_values(start: Column, values: Column) -> Column:
    return F.aggregate(
        values,
        start.cast("bigint"),
        lambda acc, value: F.call_function("div", acc + value, F.lit(2)),
    )


def _apply_run(start: Column, run: Column) -> Column:
    after_head = _fold_values(start, run["head"])
    return (
        F.when(F.size(run["head"]) < HEAD_LENGTH, after_head)
        .when(
            after_head == _fold_values(F.lit(LOWEST), run["head"]), run["from_lowest"]
        )
        .otherwise(run["from_highest"])
    )


def _fold_runs(start: Column, runs: Column) -> Column:
    return F.aggregate(runs, start.cast("bigint"), _apply_run)


def _summarize_run(
    values: Column, fold_fn: Callable[[Column, Column], Column]
) -> Column:
    """Summarize the `parts` column as one run, taking its head from `values` and its results from `fold_fn`."""
    has_full_head = F.size(values) >= HEAD_LENGTH
    return F.struct(
        F.slice(values, 1, HEAD_LENGTH).alias("head"),
        F.when(has_full_head, fold_fn(F.lit(LOWEST), F.col("parts"))).alias(
            "from_lowest"
        ),
        F.when(has_full_head, fold_fn(F.lit(HIGHEST), F.col("parts"))).alias(
            "from_highest"
        ),
    )


def halving_average(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value_col: str,
    output_col: str,
    level_bits: int = 16,
    span: tuple[int, int] = FULL_POSITION_RANGE,
) -> DataFrame:
    """Compute the halving average of the 32-bit `value_col` per key, ordered by the unique integer `position_col`.

    A group holds at most `2 ** level_bits` values or runs, regardless of how positions are distributed. Each tree
    level costs a shuffle, and a narrower `span` (the minimum and maximum position) needs fewer levels.
    """
    block = F.shiftright("position", level_bits).alias("block")
    sorted_parts = F.sort_array(F.collect_list(F.struct("position", "part")))[
        "part"
    ].alias("parts")
    parts = F.col("parts")

    level_df = df.select(
        *keys,
        F.col(position_col).cast("bigint").alias("position"),
        F.col(value_col).alias("part")
    )
    run = _summarize_run(parts, _fold_values)
    span_bits = (span[1] - span[0]).bit_length()
    for _ in range(max(1, (span_bits - 1) // level_bits)):
        blocks = level_df.groupBy(*keys, block).agg(sorted_parts)
        level_df = blocks.select(
            *keys, F.col("block").alias("position"), run.alias("part")
        )
        run = _summarize_run(F.flatten(parts["head"]), _fold_runs)

    # Averaging the first value with itself leaves it unchanged, so it can seed the fold.
    average = _fold_runs(parts[0]["head"][0], parts)
    return (
        level_df.groupBy(*keys)
        .agg(sorted_parts)
        .select(*keys, average.cast("int").alias(output_col))
    )
