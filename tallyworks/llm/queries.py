"""Queries that run each corpus operator with its production parameters on a full table from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.decontamination import (
    build_contamination_report,
    find_benchmark_matches,
)
from tallyworks.llm.extraction.pages import extract_main_text
from tallyworks.llm.line_dedup import remove_repeated_lines
from tallyworks.llm.near_dedup.groups import find_near_duplicate_groups
from tallyworks.llm.quality import evaluate_quality, language_references
from tallyworks.llm.sharding import build_shard_manifest
from tallyworks.llm.support.rows import text_or_empty
from tallyworks.llm.tables import read_table, get_tokenizer_path
from tallyworks.llm.tokens.packing import pack_documents
from tallyworks.llm.tokens.store import read_tokens, write_tokens
from tallyworks.llm.toxicity import score_toxicity, train_toxicity
from tallyworks.llm.warc.archive import archive_pages, restore_records
from tallyworks.llm.warc.records import describe_records
from tallyworks.workspace import new_scratch_path

FOLDS = 5
SHARDS = 40
STORE_TOKENIZER = "byte_bpe_50k.json"
STORE_END_ID = 2
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the `held_out` fold."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)
    scored = score_toxicity(
        documents.select("doc_id", "text"),
        train_toxicity(documents, labels.where(~held_out)),
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def archived_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as a WARC record, restore the records, and return their metadata."""
    archive_path = new_scratch_path(spark, "archive")
    archive_pages(read_table(spark, data_dir, "pages"), archive_path)
    metadata = describe_records(restore_records(spark, archive_path))
    return metadata.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of boilerplate lines removed from each document and a digest of the remaining text."""
    cleaned = remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using language references built from the corpus."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    evaluated = evaluate_quality(documents, language_references(documents))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", "char_distance", "word_distance"
    )


def shard_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard if the shard count increased by one."""
    manifest = build_shard_manifest(read_table(spark, data_dir, "documents"), SHARDS)
    return manifest.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        "grown_shard",
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back, and return each document's offset, length and checksum."""
    store_path = new_scratch_path(spark, "tokens")
    write_tokens(
        read_table(spark, data_dir, "documents"),
        store_path,
        get_tokenizer_path(STORE_TOKENIZER),
        STORE_END_ID,
    )
    return read_tokens(spark, store_path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark passage, verbatim or edited."""
    documents = read_table(spark, data_dir, "documents")
    return build_contamination_report(
        documents,
        find_benchmark_matches(documents, read_table(spark, data_dir, "benchmark")),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return pack_documents(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path(PACKING_TOKENIZER),
        PACKING_END_ID,
    )
