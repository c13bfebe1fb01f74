"""Pack documents into training sequences with near-zero padding, splitting only those longer than a sequence.

Spark aggregates the pieces into a length histogram, `plan_sequences` converts it to configuration counts, and Spark
assigns each piece a sequence and offset by its rank among pieces of the same length. The histogram and plan scale
with the sequence capacity, not with the corpus size.
"""

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.support.tasks import create_local_df, map_batches, to_columns
from tallyworks.llm.tokens.configurations import Configuration, plan_sequences
from tallyworks.llm.tokens.encoding import BroadcastTokenizer
from tallyworks.operators.ranking import with_row_number
from tallyworks.workspace import materialize

_PIECE_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
)
_PLACEMENT_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, times bigint, first_sequence bigint, first_offset bigint"


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 2048,
    with_ids: bool = False,
) -> DataFrame:
    """Return one row per packed piece: `doc_id`, `piece`, `start`, `length`, `ids_crc32`, `sequence_id` and `offset`.

    Each document is tokenized and terminated with `eos_id`, so null or empty text produces one token. Documents longer
    than `capacity` are split into full-length pieces and a remainder. Rows with null or duplicate ids are also packed.
    `with_ids` adds each piece's `ids`, as little-endian unsigned 32-bit integers, for `assemble_sequences`.
    """
    pieces = materialize(
        _tokenize_and_split(documents, tokenizer_path, eos_id, capacity, with_ids),
        "pieces",
    )
    histogram = dict(pieces.groupBy("length").count().collect())
    placements = create_local_df(
        documents.sparkSession,
        _iter_placements(plan_sequences(histogram, capacity)),
        _PLACEMENT_SCHEMA,
    )
    ranked = with_row_number(pieces, "length", ["doc_id", "piece", "ids_crc32"], "rank")
    assigned = ranked.join(F.broadcast(placements), "length").where(
        "first_rank <= rank AND rank < end_rank"
    )
    return assigned.select(
        *pieces.columns,
        F.expr("first_sequence + (rank - first_rank) div times").alias("sequence_id"),
        F.expr("first_offset + (rank - first_rank) % times * length").alias("offset"),
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Combine pieces packed using `with_ids` into one row per sequence, with its `ids`, `doc_ids` and `offsets`."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _tokenize_and_split(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int,
    with_ids: bool,
) -> DataFrame:
    tokenizer = BroadcastTokenizer(documents.sparkSession, tokenizer_path)

    def iter_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for block, ids, offsets in tokenizer.encode(batches, eos_id):
            for doc_id, (doc_start, doc_end) in zip(
                block["doc_id"].to_pylist(), pairwise(offsets.tolist())
            ):
                for piece_index, start in enumerate(
                    range(doc_start, doc_end, capacity)
                ):
                    length = min(capacity, doc_end - start)
                    token_bytes = ids[start : start + length].astype("<u4").tobytes()
                    row = (
                        doc_id,
                        piece_index,
                        start - doc_start,
                        length,
                        zlib.crc32(token_bytes),
                    )
                    yield (*row, token_bytes) if with_ids else row

    schema = f"{_PIECE_SCHEMA}, ids binary" if with_ids else _PIECE_SCHEMA
    return map_batches(
        documents.select("doc_id", "text"),
        lambda batches: to_columns(iter_pieces(batches)),
        schema,
    )


def _iter_placements(plan: Counter[Configuration]) -> Iterator[tuple]:
    """Yield a `_PLACEMENT_SCHEMA` row per configuration and length, mapping piece ranks to sequences and offsets."""
    ranks: Counter[int] = Counter()
    sequence_id = 0
    for configuration, num_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, count in Counter(configuration).items():
            yield length, ranks[length], ranks[
                length
            ] + num_sequences * count, count, sequence_id, offset
            ranks[length] += num_sequences * count
            offset += length * count
        sequence_id += num_sequences
