"""Word frequency queries over a directory of stored tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.words.frequent import extract_words, find_frequent_words
from tallyworks.sources.tables import read_table


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that make up at least 0.5% of the two feeds combined, with approximate counts."""
    return find_frequent_words(extract_words(read_table(spark, data_dir, "word_lines")))
