"""Quarantine sinks that store invalid input records with their rejection reason."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyworks.operators.validation import (
    filter_invalid,
    split_valid_and_errors,
    with_error_details,
)
from tallyworks.sinks.batch_tables import BatchTable
from tallyworks.sources.messages import POSITION_SCHEMA
from tallyworks.sources.tables import SCHEMAS
from tallyworks.workspace import cached

REJECTED_LINE_SCHEMA = "received_at timestamp_ntz, line_text string, reason string"
REJECTED_MESSAGE_SCHEMA = f"{POSITION_SCHEMA}, msg_value string, reason string"
REJECTED_MUTATION_SCHEMA = f"{SCHEMAS['blog_mutations']}, reason string"


def write_quarantine(path: str, *parsed_dfs: DataFrame) -> DataFrame:
    """Write the invalid lines of parsed files to Parquet with their source and reason, and read them back."""
    invalid_dfs = [
        filter_invalid(df).select("source", "line_no", "reason", "line_text")
        for df in parsed_dfs
    ]
    reduce(DataFrame.unionByName, invalid_dfs).write.parquet(path)
    return invalid_dfs[0].sparkSession.read.schema(invalid_dfs[0].schema).parquet(path)


class Quarantine(BatchTable):
    """Dead-letter table for the invalid rows of a stream."""

    def mark(self, parsed_df: DataFrame, *required_columns: str) -> DataFrame:
        """Select `required_columns` plus `evidence`, which holds the values to quarantine for invalid rows."""
        quarantine_columns = [
            name for name in StructType.fromDDL(self.schema).names if name != "reason"
        ]
        return with_error_details(parsed_df, *quarantine_columns).select(
            *required_columns, "evidence"
        )

    @contextmanager
    def screen(self, batch_id: int, marked_df: DataFrame) -> Iterator[DataFrame]:
        """Quarantine the invalid rows of a batch returned by `mark` and yield the valid rows.

        The batch is cached to avoid parsing it twice.
        """
        valid_df, invalid_df = split_valid_and_errors(marked_df)
        with cached(marked_df):
            self.append(batch_id, invalid_df)
            yield valid_df
