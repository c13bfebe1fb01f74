"""Batch tokenization using a tokenizer file from the `tokenizers` library.

Most words in a corpus are repeats. If the tokenizer never merges across word boundaries, texts are split at those
boundaries, each distinct fragment is tokenized once, and its token ids are reused. The result is identical to
tokenizing the whole text. No special tokens are added, and special token strings are treated as ordinary text.
"""

import json
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyworks.llm.support.arrays import (
    lengths_to_offsets,
    iter_text_blocks,
    utf8_bytes,
)

BLOCK_BYTES = 2**22
FRAGMENTS_PER_CALL = 256
# Cache size per worker, at about 40 bytes per fragment. Frequent fragments appear early, before the cache fills.
MAX_CACHED_FRAGMENTS = 2**20
MAX_CACHED_FRAGMENT_BYTES = 48

# The pre-tokenizer pattern for end-of-word BPE vocabularies, and the normalizers that never cross fragment boundaries.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]

_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())


class BroadcastTokenizer:
    """A tokenizer definition read on the driver and broadcast to executors. Its size scales with the vocabulary."""

    def __init__(self, spark: SparkSession, path: str):
        self._definition = spark.sparkContext.broadcast(
            Path(path).read_text(encoding="utf-8")
        )

    def largest_id(self) -> int:
        """Return the largest token id in the vocabulary."""
        return max(Tokenizer.from_str(self._definition.value).get_vocab().values())

    def encode(
        self, batches: Iterator[pa.RecordBatch], eos_id: int
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield blocks of rows with the concatenated token ids and offsets of `text`. Each text ends with `eos_id`."""
        for block in iter_text_blocks(batches, BLOCK_BYTES):
            ids, offsets = _get_encoder(self._definition.value).encode(block["text"])
            yield block, np.insert(ids, offsets[1:], eos_id), offsets + np.arange(
                len(offsets)
            )
        # The worker is reused, so release Arrow's pooled memory for other tasks.
        pa.default_memory_pool().release_unused()


class CachingEncoder:
    """A tokenizer with a bounded cache of encoded fragments."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        self.cuts_texts = _is_word_tokenizer(json.loads(definition))
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and offsets of `texts`. Nulls are treated as empty strings."""
        content, offsets = utf8_bytes(texts)
        is_boundary = (
            _word_boundaries(content)
            if self.cuts_texts
            else np.zeros(len(content) + 1, bool)
        )
        is_boundary[offsets] = True
        splits = np.flatnonzero(is_boundary)
        fragments = pa.LargeStringArray.from_buffers(
            len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(content)
        )
        dict_encoded = fragments.dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(splits, offsets)],
        )

    def _look_up(self, fragments: pa.Array) -> pa.Array:
        """Return the token ids of each fragment, tokenizing cache misses. `fragments` must be distinct."""
        # Hashing the block's fragments and probing with the cached ones keeps the hash table small.
        match_indices = (
            pc.index_in(self._known, value_set=fragments).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(fragments), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        uncached = fragments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(uncached))
        uncached_ids = self._tokenize(uncached)
        ids = pa.concat_arrays([self._known_ids, uncached_ids]).take(cache_indices)
        if len(self._known) < MAX_CACHED_FRAGMENTS:
            is_cacheable = pc.less_equal(
                pc.binary_length(uncached), MAX_CACHED_FRAGMENT_BYTES
            )
            self._known = pa.concat_arrays([self._known, uncached.filter(is_cacheable)])
            self._known_ids = pa.concat_arrays(
                [self._known_ids, uncached_ids.filter(is_cacheable)]
            )
        return ids

    def _tokenize(self, fragments: pa.Array) -> pa.Array:
        ids = [np.empty(0, np.uint32)]
        lengths = [np.empty(0, np.int64)]
        for start in range(0, len(fragments), FRAGMENTS_PER_CALL):
            batch = (
                fragments[start : start + FRAGMENTS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.uint32))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(np.concatenate(lengths)), np.concatenate(ids)
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> CachingEncoder:
    return CachingEncoder(definition)


def _is_word_tokenizer(definition: dict) -> bool:
    """Return whether the tokenizer is known to split at every boundary found by `_word_boundaries`."""
    normalizer = definition.get("normalizer")
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    first, *rest = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    byte_level = (
        first.get("type") == "ByteLevel"
        and first.get("use_regex", True)
        and not first["add_prefix_space"]
    )
    word_level = first == {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    return (
        (
            byte_level
            and not normalizers
            or word_level
            and all(step in LOCAL_NORMALIZERS for step in normalizers)
        )
        and all(step["type"] == "ByteLevel" for step in rest)
        and all(token["special"] for token in definition.get("added_tokens", []))
        and not definition["model"].get("dropout")
    )


def _word_boundaries(content: np.ndarray) -> np.ndarray:
    """Return a mask over the byte offsets of UTF-8 `content`, including its end, where a word tokenizer always splits.

    Splits occur before a space followed by a visible character, before a line feed preceded by a visible character,
    and between a lowercase ASCII letter and a period or comma.
    """
    is_visible = (content > ord(" ")) & (content <= ord("~"))
    # All non-ASCII whitespace starts with one of the bytes C2, E1, E2 or E3.
    is_visible_start = (
        is_visible | ((content >= 0xC3) & (content <= 0xE0)) | (content >= 0xE4)
    )
    is_letter = (content >= ord("a")) & (content <= ord("z"))
    is_punctuation = (content == ord(".")) | (content == ord(","))
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[:-2] = (content[:-1] == ord(" ")) & is_visible_start[1:]
    is_boundary[1:-1] |= (is_visible[:-1] & (content[1:] == ord("\n"))) | (
        is_letter[:-1] & is_punctuation[1:]
    )
    return is_boundary
