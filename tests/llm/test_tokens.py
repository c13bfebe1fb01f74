"""Test that encoding matches the reference tokenizer and that token files round-trip."""

import io
import json
import zlib
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworks.llm import queries
from tallyworks.llm.tables import read_table, get_tokenizer_path
from tallyworks.llm.tokens.encoding import CachingEncoder
from tallyworks.llm.tokens.seekable import (
    CorruptFileError,
    SeekableReader,
    SeekableWriter,
)
from tallyworks.llm.tokens.store import fetch_tokens, read_tokens, write_tokens
from tests.llm.corpus import (
    documents,
    sort_rows,
    reference_token_ids,
    make_edge_case_rows,
    pack_token_ids,
    with_conflicting_columns,
)
from tests.support import to_sorted_rows

BYTE_BPE = queries.STORE_TOKENIZER
WORD_BPE = queries.PACKING_TOKENIZER
TEXT_FRAGMENTS = [
    *"aZ.,'s1 \n\t\r\x1c\x85  　̸́éΣİ上𠀀<",
    "  ",
    " the",
    "'ll",
    "<|endoftext|>",
]


@cache
def encoder(name: str) -> CachingEncoder:
    return CachingEncoder(Path(get_tokenizer_path(name)).read_text(encoding="utf-8"))


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_splitting_texts_preserves_token_ids(name, texts):
    assert encoder(name).cuts_texts
    token_ids, offsets = encoder(name).encode(pa.array(texts, pa.string()))
    assert [token_ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        reference_token_ids(name, text) for text in texts
    ]


def test_texts_are_not_split_when_tokenizer_merges_across_words():
    tokenizer_config = json.loads(
        Path(get_tokenizer_path(BYTE_BPE)).read_text(encoding="utf-8")
    )
    tokenizer_config["pre_tokenizer"]["use_regex"] = False
    assert not CachingEncoder(json.dumps(tokenizer_config)).cuts_texts


class TestSeekableFile:
    CONTENT = [(None, [2]), (-4, [70_000, 1, 2]), (9, list(range(5000)))]

    @pytest.fixture
    def file(self) -> bytes:
        stream = io.BytesIO()
        writer = SeekableWriter(stream, id_bytes=4)
        for doc_id, token_ids in self.CONTENT:
            writer.append(doc_id, np.array(token_ids))
        writer.finish()
        return stream.getvalue()

    def test_standard_zstd_reader_returns_raw_token_ids(self, file):
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(file, read_across_frames=True)
            .read()
        )
        assert decompressed == b"".join(
            pack_token_ids(token_ids) for _, token_ids in self.CONTENT
        )

    def test_corruption_is_detected_and_isolated_to_one_frame(self, file):
        # Simulate corruption by changing one token ID.
        reader = SeekableReader(
            io.BytesIO(
                file.replace(pack_token_ids([70_000]), pack_token_ids([70_001]), 1)
            )
        )
        assert reader.doc_ids == [None, -4, 9] and reader.starts == [0, 1, 4, 5004]
        assert reader.read(2).tolist() == list(range(5000))
        with pytest.raises(CorruptFileError, match="checksum"):
            reader.read(1)

    @pytest.mark.parametrize("part", [slice(0), slice(-1), slice(1, None)])
    def test_truncated_file_is_rejected(self, file, part):
        with pytest.raises(CorruptFileError):
            SeekableReader(io.BytesIO(file[part]))


def test_edge_case_rows_round_trip_in_order_across_files(either_session, tmp_path):
    rows = make_edge_case_rows() + [
        (doc_id, f"text {doc_id}") for doc_id in range(40, 0, -1)
    ]
    path = f"{tmp_path}/the tokens"
    write_tokens(
        with_conflicting_columns(documents(either_session, rows)),
        path,
        get_tokenizer_path(BYTE_BPE),
        2,
        20,
    )
    stored_rows = read_tokens(either_session, path).orderBy("start").collect()
    expected = sort_rows(
        (doc_id, pack_token_ids([*reference_token_ids(BYTE_BPE, text), 2]))
        for doc_id, text in rows
    )
    assert sort_rows((row.doc_id, row.ids) for row in stored_rows) == expected
    assert [row.doc_id for row in stored_rows] == [doc_id for doc_id, _ in expected]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]

    requested_df = documents(
        either_session, [(doc_id, None) for doc_id in (9006, 7, 7, 12345, None)]
    )
    assert to_sorted_rows(fetch_tokens(requested_df, path)) == sort_rows(
        tuple(row) for row in stored_rows if row.doc_id in (7, 9006)
    )


def test_write_tokens_accepts_empty_input_and_rejects_existing_path(spark, tmp_path):
    args = documents(spark, []), f"{tmp_path}/tokens", get_tokenizer_path(BYTE_BPE), 2
    write_tokens(*args)
    assert read_tokens(spark, f"{tmp_path}/tokens").count() == 0
    with pytest.raises(FileExistsError):
        write_tokens(*args)


def test_stored_tokens_query_matches_reference_tokenizer(spark, small_tables):
    rows = to_sorted_rows(
        read_table(spark, small_tables, "documents").select("doc_id", "text")
    )
    encoded_docs = [[*reference_token_ids(BYTE_BPE, text), 2] for _, text in rows]
    start_offsets = accumulate(map(len, encoded_docs), initial=0)
    expected = [
        (row[0], start, len(token_ids), zlib.crc32(pack_token_ids(token_ids)))
        for row, start, token_ids in zip(rows, start_offsets, encoded_docs)
    ]
    assert to_sorted_rows(queries.stored_tokens(spark, small_tables)) == expected
