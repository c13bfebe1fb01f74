"""Helpers for building small test corpora. All text is synthetic."""

from collections.abc import Iterable
from functools import cache
from random import Random

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyworks.llm.tables import SCHEMAS, get_tokenizer_path
from tallyworks.sources.tables import table_path
from tests.support import frame

COMMON_WORDS = "the of and to a in is that it for".split()
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row key text_hash known_id lost lines line_hash node cell first rank length start host lot cohort payload "
    "address size position toxic contaminated words found marks _serial _task Score kept shard"
).split() + ["with.dot"]


class TextGenerator(Random):
    """Generates random text from pseudo-words and common English words."""

    def word(self) -> str:
        return "".join(
            self.choices(
                "ka lo mi ren tus ba ve dor ih nu".split(), k=self.randint(2, 4)
            )
        )

    def words(self, count: int) -> list[str]:
        return [
            self.choice(COMMON_WORDS) if self.random() < 0.35 else self.word()
            for _ in range(count)
        ]

    def prose(self, num_words: int) -> str:
        words = self.words(num_words)
        return " ".join(
            " ".join(words[start : start + 10]).capitalize() + "."
            for start in range(0, num_words, 10)
        )

    def edited(self, text: str, num_edits: int) -> str:
        words = text.split(" ")
        for position in self.sample(range(len(words)), num_edits):
            words[position] = self.word()
        return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering null, empty, blank and very long text, unusual characters, duplicate rows, and duplicate and null IDs."""
    generator = TextGenerator(0)
    duplicate_row = (9006, generator.prose(60))
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\r\n "),
        (9004, "É É 上海 𠀀 \x00 İ x\x85y"),
        (9005, generator.prose(40_000)),
        duplicate_row,
        duplicate_row,
        (9006, generator.prose(60)),
        (None, generator.prose(60)),
        (None, generator.prose(60)),
        (None, None),
        (-(2**63) + 1, "lowest"),
        (2**63 - 1, "highest"),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return frame(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return pa.table(connection.sql(sql))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples in the same order as `to_sorted_rows`, with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


@cache
def _tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(name: str, text: str | None) -> list[int]:
    """Return the token IDs from encoding the full text with the tokenizers library."""
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


def pack_token_ids(token_ids: list[int]) -> bytes:
    return np.array(token_ids, "<u4").tobytes()
