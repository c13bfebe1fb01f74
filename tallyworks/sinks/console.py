"""Console output for results and per-batch previews."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.ranking import get_top_n_per_group

MAX_DISPLAY_RESULTS = 10
MAX_DISPLAY_ROWS = 20
MAX_DISPLAY_WIDTH = 200

RowLimit = int | Literal["all"]


def show_rows(df: DataFrame, limit: RowLimit, *order_by: str) -> DataFrame:
    """Print up to `limit` rows as a table, or all rows tab-separated, one partition at a time. Return `df`."""
    sorted_df = df.orderBy(*order_by) if order_by else df
    if limit == "all":
        print(*df.columns, sep="\t")
        for row in sorted_df.toLocalIterator():
            print(*row, sep="\t")
    elif limit:
        sorted_df.show(limit, truncate=MAX_DISPLAY_WIDTH)
    return df


def preview_results(report: DataFrame, limit: int = MAX_DISPLAY_RESULTS) -> DataFrame:
    """Return the first `limit` rows per `batch`, sorted by all columns, as a `place` and a `result` like `(a,1)`."""
    columns = [name for name in report.columns if name != "batch"]
    string_columns = [
        F.coalesce(F.col(name).cast("string"), F.lit("null")) for name in columns
    ]
    result = F.concat(F.lit("("), F.concat_ws(",", *string_columns), F.lit(")"))
    return get_top_n_per_group(report, ["batch"], columns, limit).select(
        "batch", "place", result.alias("result")
    )


def print_batch(title: str, report: DataFrame) -> None:
    """Print a preview of one batch under a title, followed by `...` if it is truncated."""
    results = [
        row.result
        for row in sorted(preview_results(report, MAX_DISPLAY_RESULTS + 1).collect())
    ]
    ellipsis = ["..."] if len(results) > MAX_DISPLAY_RESULTS else []
    print(
        "\n".join([f"--- {title} ---", *results[:MAX_DISPLAY_RESULTS], *ellipsis]),
        flush=True,
    )
