"""Pipeline from raw documents to packed training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except the
last preserve the input columns. Null, empty and duplicate rows are handled as documented by each operator: null or
empty text passes every filter and is packed as one token, and identical rows are deduplicated.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.decontamination import drop_contaminated, find_benchmark_matches
from tallyworks.llm.line_dedup import remove_repeated_lines
from tallyworks.llm.near_dedup.groups import drop_near_duplicates
from tallyworks.llm.queries import PACKING_END_ID, PACKING_TOKENIZER
from tallyworks.llm.support.rows import unpack
from tallyworks.llm.tables import read_table, get_tokenizer_path
from tallyworks.llm.tokens.packing import pack_documents
from tallyworks.llm.toxicity import drop_toxic, train_toxicity
from tallyworks.workspace import materialize_result


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop every document it flags."""
    return drop_toxic(docs, train_toxicity(docs, read_table(spark, sf_dir, "labels")))


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines repeated across many documents, keeping every document and updating `n_chars` for changed text."""
    passthrough_struct = F.struct("*").withField("text", F.lit("")).alias("row")
    cleaned_df = remove_repeated_lines(
        docs.select("doc_id", "text", passthrough_struct)
    )
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    return unpack(cleaned_df, text=F.col("text"), n_chars=n_chars)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster."""
    return drop_near_duplicates(docs)


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(
        docs, find_benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    )


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences, assigning each chunk a sequence and an offset."""
    return pack_documents(docs, get_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_repeated_lines),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark_text),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir), name)
    return docs
