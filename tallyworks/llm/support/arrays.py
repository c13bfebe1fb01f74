"""NumPy views of Arrow string arrays and helpers for vectorized text processing."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Per-row overhead counted toward the block size, which limits the row count when texts are very short.
ROW_BYTES = 256
# The Fibonacci hashing multiplier: 2^64 divided by the golden ratio.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def blocks(texts: pa.Array, block_bytes: int) -> Iterator[slice]:
    """Yield slices of whole texts totaling about `block_bytes` each. An oversized text gets its own slice."""
    ends = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES, dtype=np.int64
    )
    start = 0
    while start < len(texts):
        limit = block_bytes + (ends[start - 1] if start else 0)
        stop = max(start + 1, int(np.searchsorted(ends, limit, side="right")))
        yield slice(start, stop)
        start = stop


def iter_text_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split `batches` into blocks of about `block_bytes`, based on the size of the `text` column."""
    return (
        batch[block]
        for batch in batches
        for block in blocks(batch["text"], block_bytes)
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and zero-based offsets of `texts`. Nulls are treated as empty strings."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of `text`."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Deduplicate like `np.unique`, but always by sorting, which is several times faster on large integer arrays."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def tally(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    sorted_values = np.sort(values)
    starts = run_starts(sorted_values)
    return sorted_values[starts], np.diff(starts, append=len(sorted_values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


class HashIndex:
    """A set of uniformly distributed unsigned 64-bit keys with vectorized lookup.

    The keys are sorted, and their high bits index a directory of bucket start offsets.
    """

    def __init__(self, keys: np.ndarray):
        self.keys = sorted_distinct(keys)
        bits = max(18, (4 * len(self.keys)).bit_length())
        self._shift = np.uint64(64 - bits)
        self._directory = lengths_to_offsets(
            np.bincount(self._slots(self.keys), minlength=1 << bits)
        ).astype(np.int32)
        self._occupied = np.diff(self._directory) > 0

    def find(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching probes and their corresponding indices in `keys`."""
        slots = self._slots(probes)
        probe_indices = np.flatnonzero(self._occupied[slots])
        probes = probes[probe_indices]
        key_indices = self._directory[slots[probe_indices]].astype(np.int64)
        pending = np.flatnonzero(self.keys[key_indices] < probes)
        while len(pending := pending[key_indices[pending] < len(self.keys) - 1]):
            key_indices[pending] += 1
            pending = pending[self.keys[key_indices[pending]] < probes[pending]]
        found = self.keys[key_indices] == probes
        return probe_indices[found], key_indices[found]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> self._shift).view(np.int64)


def ngram_hashes(
    characters: np.ndarray, max_n: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n from 1 to `max_n` with the 64-bit hashes of all character n-grams, in order of position."""
    chars_uint64 = characters.astype(np.uint64)
    hashes = np.zeros(len(chars_uint64) + 1, np.uint64)
    for n in range(1, max_n + 1):
        hashes = hashes[:-1] + chars_uint64[n - 1 :]
        hashes *= GOLDEN_RATIO
        yield n, hashes
