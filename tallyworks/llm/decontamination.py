"""Benchmark decontamination by approximate string matching with a q-gram filter (Rasmussen et al., 2006).

Texts are normalized to lowercase words. A passage is any sufficiently long substring of a benchmark item. A document
is contaminated if one of its substrings is within a passage's maximum edit distance.

By the q-gram lemma, a passage of m characters retains at least m - q + 1 - kq of its q-grams after k edits, and these
lie on at most k + 1 adjacent diagonals. Shared q-grams are therefore counted in overlapping diagonal bands, using a
sliding window over the item, and seeds are extended into alignments only where a window has enough hits. The filter
is lossless: the result is the same as aligning every passage against every full text.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.support import arrays
from tallyworks.llm.support.folding import normalize_texts
from tallyworks.llm.support.rows import (
    DOCUMENT_KEY,
    document_key,
    unpack,
    join_on_document_key,
)
from tallyworks.llm.support.tasks import map_batches, to_columns
from tallyworks.workspace import materialize

GRAM_CHARS = 8
# A passage's edit budget is capped so that a match must share this many q-grams, which keeps the filter selective.
MIN_SHARED_GRAMS = 8
# Approximate size of each benchmark broadcast. Larger benchmarks require multiple passes over the documents.
BENCHMARK_CHARS_PER_PASS = 2**21

BLOCK_BYTES = 2**19
HITS_AT_ONCE = 2**21
ALIGNMENT_BATCH_SIZE = 2**12

# Padding values that separate texts and items. Neither occurs in normalized text, so they never match.
_TEXT_GAP, _ITEM_GAP = 0, 1


@dataclass(frozen=True)
class MatchRule:
    """Match thresholds. A passage is any item substring of `quote_chars` to `passage_chars` normalized characters.

    Shorter items are matched in full. Items under `min_chars` are skipped because such short strings are too common.
    """

    passage_chars: int = 100
    min_chars: int = 32
    edit_rate: float = 0.1
    quote_chars: int = 50

    def __post_init__(self):
        min_length = GRAM_CHARS + MIN_SHARED_GRAMS
        if (
            not min_length <= self.min_chars <= self.passage_chars
            or self.quote_chars < min_length
            or self.edit_rate < 0
        ):
            raise ValueError(
                f"passages need at least {min_length} characters and a rate from 0"
            )

    def budget(self, length: int) -> int:
        """Return the maximum edit distance (insertions, deletions, substitutions) for a passage of this length."""
        return min(
            int(length * self.edit_rate),
            (length - GRAM_CHARS + 1 - MIN_SHARED_GRAMS) // GRAM_CHARS,
        )


class PassageIndex:
    """Inverted q-gram index over a set of benchmark items."""

    def __init__(self, items: list[str], rule: MatchRule):
        self._longest = rule.passage_chars
        self._slack = rule.budget(rule.passage_chars)
        characters, offsets = normalize_texts(items)
        normalized = [
            characters[start + 1 : end - 1] for start, end in zip(offsets, offsets[1:])
        ]
        self._characters, self._starts = _concat_with_padding(normalized, _ITEM_GAP, 1)
        self._lengths = np.array([len(item) for item in normalized], np.int64)
        self._shortest = np.minimum(
            self._lengths, min(rule.quote_chars, rule.passage_chars)
        )
        # Minimum passage length at which each edit count is allowed.
        budgets = [rule.budget(length) for length in range(rule.passage_chars + 1)]
        self._length_for_edits = np.searchsorted(budgets, np.arange(self._slack + 1))

        # Bands overlap by half, and half a band is wider than an alignment's maximum diagonal drift.
        self._band_bits = self._slack.bit_length() + 1
        self._place_bits = (len(self._characters) + self._longest).bit_length()

        searchable = self._lengths >= rule.min_chars
        positions = arrays.concat_ranges(
            self._starts[searchable], self._lengths[searchable] - GRAM_CHARS + 1
        )
        grams = _hash_qgrams(self._characters)[positions]
        order = np.argsort(grams)
        self._table = arrays.HashIndex(grams)
        self._first_posting = arrays.run_starts(grams[order])
        self._n_postings = np.diff(self._first_posting, append=len(grams))
        self._postings = positions[order]

    def search(self, texts: list[str | None]) -> dict[tuple[int, int], int]:
        """Map each matching (text index, item index) pair to the minimum edit distance of its matched passages."""
        characters, offsets = normalize_texts(texts)
        # Crossing the padding costs more edits than any budget allows, so an alignment never spans two texts.
        padded, starts = _concat_with_padding(
            np.split(characters, offsets[1:-1]), _TEXT_GAP, 2 * self._slack + 1
        )
        min_edits: dict[tuple[int, int], int] = {}
        for seeds in self._seeds(padded):
            for batch_start in range(0, len(seeds), ALIGNMENT_BATCH_SIZE):
                item_pos, text_pos = seeds[
                    batch_start : batch_start + ALIGNMENT_BATCH_SIZE
                ].T
                item_indices = np.searchsorted(self._starts, item_pos, side="right") - 1
                edits = self._fewest_edits(padded, item_indices, item_pos, text_pos)
                matches = np.column_stack(
                    (
                        np.searchsorted(starts, text_pos, side="right") - 1,
                        item_indices,
                        edits,
                    )
                )
                for text_idx, item_idx, distance in matches[
                    edits <= self._slack
                ].tolist():
                    min_edits[text_idx, item_idx] = min(
                        distance, min_edits.get((text_idx, item_idx), distance)
                    )
        return min_edits

    def _seeds(self, texts: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the (item, text) start positions of exact matches that begin a window with enough shared q-grams."""
        positions, grams = self._table.find(_hash_qgrams(texts))
        counts = self._n_postings[grams]
        chunk_starts = arrays.run_starts(np.cumsum(counts) // HITS_AT_ONCE).tolist()
        for start, end in zip(chunk_starts, [*chunk_starts[1:], len(positions)]):
            # Chunks overlap by the maximum alignment length, so every alignment is fully contained in one chunk.
            chunk = slice(start, end + self._longest + self._slack)
            item_pos = self._postings[
                arrays.concat_ranges(self._first_posting[grams[chunk]], counts[chunk])
            ]
            diagonals = np.repeat(positions[chunk], counts[chunk]) - item_pos
            start_hits = [
                self._window_starts(item_pos, diagonals, shift)
                for shift in (0, 1 << (self._band_bits - 1))
            ]
            diagonals, item_pos = np.divmod(
                arrays.sorted_distinct(np.concatenate(start_hits)),
                1 << self._place_bits,
            )
            text_pos = item_pos + diagonals
            yield np.column_stack((item_pos, text_pos))[
                self._characters[item_pos - 1] != texts[text_pos - 1]
            ]

    def _window_starts(
        self, positions: np.ndarray, diagonals: np.ndarray, shift: int
    ) -> np.ndarray:
        """Return packed (diagonal, position) hits that start a passage-length window with enough hits in one band."""
        width = 1 << self._band_bits
        shifted = diagonals + shift
        # Bit-pack each hit so that it sorts by band, then item position, then diagonal within the band.
        hits = (shifted >> self._band_bits << self._place_bits) | positions
        hits <<= self._band_bits
        hits |= shifted & (width - 1)
        hits.sort()
        lookahead = hits[MIN_SHARED_GRAMS - 1 :]
        hits = hits[
            np.flatnonzero(
                lookahead - hits[: len(lookahead)]
                < (self._longest - GRAM_CHARS + 1) * width
            )
        ]
        bands, positions = np.divmod(hits >> self._band_bits, 1 << self._place_bits)
        return ((bands * width + hits % width - shift) << self._place_bits) | positions

    def _fewest_edits(
        self,
        texts: np.ndarray,
        item_indices: np.ndarray,
        item_pos: np.ndarray,
        text_pos: np.ndarray,
    ) -> np.ndarray:
        """Return the minimum edits of a passage aligned through each seed, or `_slack + 1` if none is within budget."""
        prefix_lengths = item_pos - self._starts[item_indices]
        left = self._reaches(texts, item_pos - 1, text_pos - 1, prefix_lengths, -1)
        right = self._reaches(
            texts, item_pos, text_pos, self._lengths[item_indices] - prefix_lengths, 1
        )
        min_edits = np.full(len(item_indices), self._slack + 1)
        for edits in range(self._slack, -1, -1):
            length = (left[: edits + 1] + right[edits::-1]).max(axis=0)
            min_edits[
                length
                >= np.maximum(
                    self._shortest[item_indices], self._length_for_edits[edits]
                )
            ] = edits
        return min_edits

    def _reaches(
        self,
        texts: np.ndarray,
        item_pos: np.ndarray,
        text_pos: np.ndarray,
        max_lengths: np.ndarray,
        step: int,
    ) -> np.ndarray:
        """Extend seeds in one direction and return the number of aligned item characters per edit count and seed.

        Each edit widens the band by one diagonal on either side. Only the furthest-reaching point on each diagonal is
        kept (Ukkonen, 1985).
        """
        max_lengths = np.minimum(max_lengths, self._longest)
        furthest = np.zeros((1, len(max_lengths)), np.int64)
        extensions = []
        for edits in range(self._slack + 1):
            if edits:
                previous = furthest
                furthest = np.zeros((2 * edits + 1, len(max_lengths)), np.int64)
                furthest[:-2] = advanced = np.minimum(previous + 1, max_lengths)
                np.maximum(furthest[1:-1], advanced, out=furthest[1:-1])
                np.maximum(furthest[2:], previous, out=furthest[2:])
            offsets = step * furthest
            item_ptr = (offsets + item_pos).ravel()
            text_ptr = (
                offsets + text_pos + step * np.arange(-edits, edits + 1)[:, None]
            ).ravel()
            active = np.flatnonzero(self._characters[item_ptr] == texts[text_ptr])
            run = 0
            while len(active) and run < self._longest:
                furthest.ravel()[active] += 1
                run += 1
                active = active[
                    self._characters[item_ptr[active] + step * run]
                    == texts[text_ptr[active] + step * run]
                ]
            extensions.append(furthest.max(axis=0))
        return np.array(extensions)


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    chars_per_pass: int = BENCHMARK_CHARS_PER_PASS,
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `item_id` and `edits` for each matching (document, benchmark item) pair.

    `benchmark` must have `item_id` and `text` columns. On both sides, null and empty texts never match and duplicate
    rows count once. Documents are searched in full within their existing partitions; only the matches are shuffled.
    """
    items = benchmark.select("item_id", "text").where(
        F.length("text") >= rule.min_chars
    )
    n_passes = max(
        1,
        math.ceil(
            items.agg(F.zeroifnull(F.sum(F.length("text")))).first()[0] / chars_per_pass
        ),
    )
    pass_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_passes))
    texts = documents.select(*document_key(), "text")
    pass_matches = [
        _search_passages(texts, items.where(pass_id == i).distinct(), rule)
        for i in range(n_passes)
    ]
    return (
        reduce(DataFrame.union, pass_matches)
        .groupBy(*DOCUMENT_KEY, "item_id")
        .agg(F.min("edits").alias("edits"))
    )


def build_contamination_report(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Return `doc_id`, `contaminated`, the matched item count `n_items` and `min_edits` for every input row."""
    match_stats = matches.groupBy(*DOCUMENT_KEY).agg(
        F.count("*").alias("n_items"), F.min("edits").alias("min_edits")
    )
    n_items = F.zeroifnull("n_items")
    joined = join_on_document_key(documents, match_stats)
    return joined.select(
        "doc_id",
        (n_items > 0).alias("contaminated"),
        n_items.alias("n_items"),
        "min_edits",
    )


def drop_contaminated(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop documents that appear in `matches`, preserving the input columns."""
    flags = matches.select(*DOCUMENT_KEY, F.lit(True).alias("contaminated")).distinct()
    return unpack(
        join_on_document_key(documents, flags).where(F.col("contaminated").isNull())
    )


def _search_passages(texts: DataFrame, items: DataFrame, rule: MatchRule) -> DataFrame:
    items_bc = texts.sparkSession.sparkContext.broadcast(
        [tuple(item) for item in items.collect()]
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        index = PassageIndex([text for _, text in items_bc.value], rule)
        for block in arrays.iter_text_blocks(batches, BLOCK_BYTES):
            for (row, item_idx), edits in index.search(
                block["text"].to_pylist()
            ).items():
                yield block["doc_id"][row].as_py(), block["text_hash"][
                    row
                ].as_py(), items_bc.value[item_idx][0], edits

    schema = "doc_id bigint, text_hash bigint, item_id bigint, edits int"
    matches = materialize(
        map_batches(
            texts, lambda batches: to_columns(search_partition(batches)), schema
        ),
        "matches",
    )
    items_bc.destroy()
    return matches


def _concat_with_padding(
    texts: list[np.ndarray], pad_value: int, pad_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts with padding before, between and after them. Return the array and each text's start offset."""
    padding = np.full(pad_width, pad_value, np.uint32)
    starts = (
        arrays.lengths_to_offsets([len(text) + pad_width for text in texts])[:-1]
        + pad_width
    )
    return (
        np.concatenate(
            [padding, *(part for text in texts for part in (text, padding))]
        ),
        starts,
    )


def _hash_qgrams(characters: np.ndarray) -> np.ndarray:
    """Hash the q-gram at every position using the low bytes of its eight characters.

    Different characters can share a low byte. Collisions only add candidate hits; alignment compares full characters.
    """
    low_bytes = np.append(characters.astype(np.uint8), np.zeros(GRAM_CHARS, np.uint8))
    return (
        np.ndarray(len(characters), np.uint64, low_bytes, strides=1)
        * arrays.GOLDEN_RATIO
    )
