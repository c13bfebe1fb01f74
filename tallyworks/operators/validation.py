"""Row-level validation.

Parsers never drop a row. They add typed columns and a `reason`, which is null for valid rows, and the
caller chooses whether invalid rows are skipped, quarantined or fail the job.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Minimum and maximum line number.
LineRange = tuple[int, int]


class BadLineError(ValueError):
    """Raised by strict jobs to report the first invalid line and the total number of invalid lines."""

    def __init__(
        self, source: str, line_no: int, reason: str, line_text: str, bad_lines: int
    ):
        super().__init__(
            f"{source}, line {line_no}: {reason}: {line_text!r} ({bad_lines} unusable in all)"
        )
        self.source = source
        self.line_no = line_no
        self.reason = reason
        self.line_text = line_text
        self.bad_lines = bad_lines


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns behind a predicate pushdown barrier, so later filters reuse their values.

    Spark inlines an expression into every filter it pushes below a projection, which would split and
    parse each line several times. Filters on a generator's output columns are not pushed below it.
    """
    other_cols = [name for name in rows.columns if name not in columns]
    return rows.withColumns(columns).select(
        *other_cols, F.inline(F.array(F.struct(*columns)))
    )


def first_failure_reason(**failure_conditions: Column) -> Column:
    """Return the name of the first failure condition that a row matches, or null."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in failure_conditions.items())
    )


def mark_invalid(rows: DataFrame, **failure_conditions: Column) -> DataFrame:
    """Set `reason` to the name of the first matching failure condition, preserving any existing reason."""
    new_reason = first_failure_reason(**failure_conditions)
    return rows.withColumn(
        "reason",
        F.coalesce("reason", new_reason) if "reason" in rows.columns else new_reason,
    )


def filter_valid(rows: DataFrame) -> DataFrame:
    """Return the valid rows, without the `reason` column."""
    return rows.where(F.col("reason").isNull()).drop("reason")


def filter_invalid(rows: DataFrame) -> DataFrame:
    """Return the invalid rows with their `reason`."""
    return rows.where(F.col("reason").isNotNull())


def fail_on_invalid(rows: DataFrame) -> DataFrame:
    """Return all parsed lines, with an assertion that fails the query when it reaches an invalid one."""
    error_message = F.concat_ws(": ", "reason", "line_text")
    return rows.where(
        F.assert_true(F.col("reason").isNull(), error_message).isNull()
    ).drop("reason")


def line_range_aggregates() -> list[Column]:
    """Return the aggregate expressions for a `LineRange`, which is (0, 0) for empty input."""
    return [F.zeroifnull(F.min("line_no")), F.zeroifnull(F.max("line_no"))]


def validate_inputs(*inputs: DataFrame, with_span: bool = False) -> LineRange | None:
    """Raise `BadLineError` for the first invalid line, checking the parsed inputs in argument order.

    If `with_span` is set, also compute the `LineRange` of all lines in the same scan and return it.
    """
    checked_dfs = []
    for index, rows in enumerate(inputs):
        lines = (rows if with_span else filter_invalid(rows)).withColumn(
            "input", F.lit(index)
        )
        error = F.when(
            F.col("reason").isNotNull(),
            F.struct("input", "source", "line_no", "reason", "line_text"),
        )
        checked_dfs.append(lines.select("line_no", error.alias("fault")))
    aggregates = [
        F.min("fault"),
        F.count("fault"),
        *(line_range_aggregates() if with_span else []),
    ]
    first_error, error_count, *line_range = (
        reduce(DataFrame.union, checked_dfs).agg(*aggregates).first()
    )
    if error_count:
        raise BadLineError(
            first_error.source,
            first_error.line_no,
            first_error.reason,
            first_error.line_text,
            error_count,
        )
    return tuple(line_range) if with_span else None


def with_error_details(rows: DataFrame, *columns: str) -> DataFrame:
    """Add an `evidence` struct holding the given columns and the `reason`, or null for valid rows.

    Used as an extra grouping key, it preserves invalid rows through an aggregation, so a single scan of the
    input produces both the result and the quarantine records.
    """
    return rows.withColumn(
        "evidence", F.when(F.col("reason").isNotNull(), F.struct(*columns, "reason"))
    )


def split_valid_and_errors(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows and the error details of the invalid rows."""
    is_valid = F.col("evidence").isNull()
    return rows.where(is_valid).drop("evidence"), rows.where(~is_valid).select(
        "evidence.*"
    )
