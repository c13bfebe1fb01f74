"""Shingle sets, MinHash LSH bands, and odd sketches of the MinHash samples (Mitzenmacher, Pagh and Pham, 2014).

An odd sketch flips one bit per sample. Samples shared by two documents cancel out in the XOR of their sketches, so the
Hamming distance reflects only the samples that differ. This makes small sketches accurate at high similarities.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tallyworks.llm.support import arrays

WHITESPACE = b" \t\n\v\f\r"
# Sketch filter margin in standard deviations. Gives a false negative rate of about one in a million at the threshold.
MARGIN_STDDEVS = 5

_IS_WORD_BYTE = np.array([byte not in WHITESPACE for byte in range(256)])
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


@dataclass(frozen=True)
class SimilarityConfig:
    """Parameters for near-duplicate matching.

    Two documents match if the Jaccard similarity of their shingle sets is at least `percent` / 100. With the default
    bands, LSH misses a pair exactly at the threshold with a probability of about two in a million.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 48
    band_samples: int = 5
    sketch_words: int = 8

    @property
    def samples(self) -> int:
        """The number of MinHash samples per document."""
        return self.bands * self.band_samples

    @property
    def sketch_bits(self) -> int:
        """The length of an odd sketch in bits."""
        return 64 * self.sketch_words

    @property
    def max_odd_bits(self) -> int:
        """The maximum Hamming distance between two sketches at which the documents may still match."""
        num_bits = self.sketch_bits
        jaccard_distance = 1 - self.percent / 100
        expected_flips = 2 * self.samples * jaccard_distance
        parity_bias = math.exp(-2 * expected_flips / num_bits)
        collision_variance = (
            num_bits / 4 * (1 - parity_bias**2) - expected_flips * parity_bias**2
        )
        sampling_variance = (
            4
            * self.samples
            * jaccard_distance
            * (1 - jaccard_distance)
            * parity_bias**2
        )
        return math.ceil(
            num_bits / 2 * (1 - parity_bias)
            + MARGIN_STDDEVS * math.sqrt(collision_variance + sampling_variance)
        )


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the distinct shingles of each text as sorted 64-bit hashes.

    Texts are split on ASCII whitespace and A-Z is lowercased. A text with fewer than `shingle_words` words yields a
    single shingle, and a text with no words yields none.
    """
    word_hashes, offsets = _hash_words(texts)
    ngrams_by_size = dict(arrays.ngram_hashes(word_hashes, shingle_words))
    shingle_sets = []
    for start, end in pairwise(offsets.tolist()):
        size = max(1, min(shingle_words, end - start))
        shingle_sets.append(
            arrays.sorted_distinct(ngrams_by_size[size][start : end - size + 1])
        )
    return shingle_sets


def compute_bands_and_sketches(
    shingle_sets: list[np.ndarray], similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the LSH band keys and odd sketches, one row per shingle set. Rows for empty sets are placeholders."""
    padded_sets = [
        shingles if len(shingles) else np.zeros(1, np.uint64)
        for shingles in shingle_sets
    ]
    starts = arrays.lengths_to_offsets([len(shingles) for shingles in padded_sets])[:-1]
    shingles = arrays.mix64(np.concatenate(padded_sets)).astype(np.uint32) | np.uint32(
        1
    )
    seeds = np.arange(1, similarity.samples + 1, dtype=np.uint64)

    # For well-mixed odd hashes, multiplying by a random odd number works as well as a random permutation.
    min_hashes = np.empty((similarity.samples, len(shingle_sets)), np.uint32)
    permuted = np.empty_like(shingles)
    for row, multiplier in zip(
        min_hashes, arrays.mix64(seeds).astype(np.uint32) | np.uint32(1)
    ):
        np.minimum.reduceat(
            np.multiply(shingles, multiplier, out=permuted), starts, out=row
        )
    signatures = arrays.mix64(
        np.ascontiguousarray(min_hashes.T) + (seeds << np.uint64(32))
    )

    bands = signatures.reshape(
        len(shingle_sets), similarity.bands, similarity.band_samples
    ).sum(axis=2)
    num_bits = similarity.sketch_bits
    bit_indices = (signatures % np.uint64(num_bits)).view(
        np.int64
    ) + num_bits * np.arange(len(shingle_sets))[:, None]
    parities = (
        np.bincount(bit_indices.ravel(), minlength=num_bits * len(shingle_sets)) % 2
        == 1
    )
    return bands.view(np.int64), np.packbits(parities).view(np.int64).reshape(
        len(shingle_sets), -1
    )


def pairwise_hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the matrix of Hamming distances between each `left` sketch and each `right` sketch."""
    distances = np.zeros((len(left), len(right)), np.uint16)
    for left_word, right_word in zip(left.view(np.uint64).T, right.view(np.uint64).T):
        distances += np.bitwise_count(left_word[:, None] ^ right_word)
    return distances


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes and each text's offsets into them. Words are hashed by summing (position, byte) hashes."""
    text_bytes, offsets = arrays.utf8_bytes(texts)
    in_word = _IS_WORD_BYTE[text_bytes]
    follows_boundary = np.concatenate(([True], ~in_word))
    follows_boundary[offsets] = True
    is_word_start = in_word & follows_boundary[:-1]
    word_bytes = _LOWERCASE_TABLE[text_bytes[in_word]]
    starts = np.flatnonzero(is_word_start[in_word])
    positions = arrays.concat_ranges(
        np.ones_like(starts), np.diff(starts, append=len(word_bytes))
    )
    byte_hashes = arrays.mix64(
        ((positions << 8) | word_bytes).view(np.uint64) * arrays.GOLDEN_RATIO
    )
    return arrays.mix64(np.add.reduceat(byte_hashes, starts)), np.searchsorted(
        np.flatnonzero(is_word_start), offsets
    )
