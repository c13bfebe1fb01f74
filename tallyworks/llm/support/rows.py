"""Helpers for joining per-document results back to their source documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOCUMENT_KEY = ("doc_id", "text_hash")


def document_key() -> list[Column]:
    """Return the `DOCUMENT_KEY` columns. The hash distinguishes different texts with a duplicate or null id."""
    return [
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ]


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(col_name, F.lit(""))


def row_struct() -> Column:
    """Pack all columns into a struct named `row` to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def join_on_document_key(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Pack each document into `row` and left join `results`, which must have at most one row per `DOCUMENT_KEY`."""
    keyed = documents.select(row_struct(), *document_key())
    renamed_results = results.withColumnsRenamed(
        {"doc_id": "known_id", "text_hash": "known_hash"}
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col("known_id")) & (
        F.col("text_hash") == F.col("known_hash")
    )
    return keyed.join(renamed_results, join_condition, "left").drop(
        "known_id", "known_hash"
    )


def unpack(rows: DataFrame, **results: Column) -> DataFrame:
    """Expand the `row` struct into columns. Each result replaces the field of the same name or is appended."""
    pending = dict(results)
    fields = [
        pending.pop(name.lower(), F.col("row")[name]).alias(name)
        for name in rows.schema["row"].dataType.names
    ]
    return rows.select(
        *fields, *(result.alias(name) for name, result in pending.items())
    )
