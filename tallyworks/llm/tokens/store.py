"""Parallel reads and writes of a tokenized corpus stored in seekable Zstandard files.

The folder contains `part-*.tokens.zst` files, whose names sort in `doc_id` order, and a Parquet table `manifest`
with one row per file. The manifest is committed last, and readers see only the files that it lists.
"""

from collections.abc import Iterator
from itertools import chain, groupby, pairwise

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyworks import filesystem
from tallyworks.llm.support import files
from tallyworks.llm.support.rows import DOCUMENT_KEY, document_key
from tallyworks.llm.support.tasks import map_batches, map_rows
from tallyworks.llm.tokens.encoding import BroadcastTokenizer
from tallyworks.llm.tokens.seekable import SeekableReader, SeekableWriter
from tallyworks.session import get_shuffle_partitions

# Roll over to a new file at either limit. The second bounds the seek table, which writers and readers hold in memory.
TOKENS_PER_FILE = 2**28
DOCUMENTS_PER_FILE = 2**19

_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def write_tokens(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> None:
    """Tokenize each text without truncation, append `eos_id`, and write the ids to a new folder in `doc_id` order.

    A null or empty text encodes to just `eos_id`. Every row gets a frame: null `doc_id` values sort first, and
    duplicates are ordered by text hash. A document is never split across files.
    """
    spark = documents.sparkSession
    tokenizer = BroadcastTokenizer(spark, tokenizer_path)
    id_bytes = 2 if max(tokenizer.largest_id(), eos_id) < 2**16 else 4
    folder = files.create_folder(spark, path)

    def encode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for block, token_ids, offsets in tokenizer.encode(batches, eos_id):
            yield from zip(
                block["doc_id"].to_pylist(),
                (token_ids[start:end] for start, end in pairwise(offsets)),
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        encoded_docs = encode_documents(batches)
        for file_index, first_doc in enumerate(encoded_docs):
            file_name = f"part-{TaskContext.get().partitionId():07d}-{file_index:05d}.tokens.zst"
            with files.publish_file(folder, file_name) as stream:
                writer = SeekableWriter(stream, id_bytes)
                for doc_id, token_ids in chain([first_doc], encoded_docs):
                    writer.append(doc_id, token_ids)
                    if (
                        writer.tokens >= tokens_per_file
                        or writer.documents >= DOCUMENTS_PER_FILE
                    ):
                        break
                writer.finish()
            yield [[file_name], [writer.documents], [writer.tokens]]

    keyed = documents.select(*document_key(), "text")
    ordered = keyed.repartitionByRange(*DOCUMENT_KEY).sortWithinPartitions(
        *DOCUMENT_KEY
    )
    map_batches(
        ordered, write_partition, "file string, documents bigint, tokens bigint"
    ).write.parquet(f"{folder}/manifest")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read all stored documents as `doc_id`, `start` (token offset in the corpus), `n_tokens` and `ids`.

    `ids` are little-endian unsigned 32-bit integers. A checksum mismatch in any frame fails the job.
    """

    def read_partition(file_rows: Iterator[tuple]) -> Iterator[tuple]:
        for file, file_start in file_rows:
            with files.open_file(file) as stream:
                reader = SeekableReader(stream)
                yield from (
                    _read_document(reader, frame_index, file_start)
                    for frame_index in range(len(reader.doc_ids))
                )

    return map_rows(_read_file_offsets(spark, path), read_partition, _DOCUMENT_SCHEMA)


def fetch_tokens(doc_ids: DataFrame, path: str) -> DataFrame:
    """Return the `read_tokens` rows whose `doc_id` is in `doc_ids`, reading only their frames. Null ids never match."""

    def list_frames(file_rows: Iterator[tuple]) -> Iterator[tuple]:
        for file, file_start in file_rows:
            with files.open_file(file) as stream:
                yield from (
                    (file, file_start, *entry)
                    for entry in enumerate(SeekableReader(stream).doc_ids)
                )

    def read_frames(requests: Iterator[tuple]) -> Iterator[tuple]:
        for (file, file_start), file_requests in groupby(
            requests, key=lambda request: request[:2]
        ):
            with files.open_file(file) as stream:
                reader = SeekableReader(stream)
                yield from (
                    _read_document(reader, frame_index, file_start)
                    for _, _, frame_index in file_requests
                )

    file_offsets = _read_file_offsets(doc_ids.sparkSession, path)
    frames = map_rows(
        file_offsets,
        list_frames,
        "file string, file_start bigint, frame int, doc_id bigint",
    )
    requests = frames.join(doc_ids.select("doc_id"), "doc_id", "left_semi").select(
        "file", "file_start", "frame"
    )
    by_file = requests.repartition(
        get_shuffle_partitions(doc_ids.sparkSession), "file"
    ).sortWithinPartitions("file", "frame")
    return map_rows(by_file, read_frames, _DOCUMENT_SCHEMA)


def _read_file_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Return each file's path and starting token offset. The unpartitioned window sees only one small row per file."""
    preceding_window = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    file_offsets = spark.read.parquet(f"{path}/manifest").select(
        F.concat(F.lit(f"{filesystem.qualify_path(spark, path)}/"), "file").alias(
            "path"
        ),
        F.zeroifnull(F.sum("tokens").over(preceding_window)).alias("file_start"),
    )
    return file_offsets.repartition(get_shuffle_partitions(spark))


def _read_document(reader: SeekableReader, frame_index: int, file_start: int) -> tuple:
    token_ids = reader.read(frame_index)
    return (
        reader.doc_ids[frame_index],
        file_start + reader.starts[frame_index],
        len(token_ids),
        token_ids.tobytes(),
    )
