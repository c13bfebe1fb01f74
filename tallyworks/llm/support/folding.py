"""Text normalization for matching that ignores case, punctuation and spacing."""

import sys
import unicodedata
from collections.abc import Iterable
from functools import cache

import numpy as np

from tallyworks.llm.support.arrays import lengths_to_offsets, code_points

SPACE = ord(" ")
# Unicode categories that separate words: spaces, punctuation, control and format characters, and symbols other
# than pictographs.
SEPARATING_CATEGORIES = ("Z", "P", "Cc", "Cf", "Sm", "Sc", "Sk")
# There are no uppercase letters or relevant separators at or above this code point.
FIRST_CASELESS_PLANE = 0x20000


def normalize_texts(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Normalize `texts` and return their concatenated code points and offsets.

    A normalized text consists of lowercase words with a single space before, between and after them.
    """
    padded = [f" {text or ''} " for text in texts]
    starts = lengths_to_offsets([len(text) for text in padded])[:-1]
    characters = _build_normalization_table()[code_points("".join(padded))]
    keep_mask = characters != SPACE
    keep_mask[1:] |= characters[:-1] != SPACE
    keep_mask[starts] = True
    dropped_before = np.searchsorted(np.flatnonzero(~keep_mask), starts)
    characters = characters[keep_mask]
    return characters, np.append(starts - dropped_before, len(characters))


@cache
def _build_normalization_table() -> np.ndarray:
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    table[:FIRST_CASELESS_PLANE] = [
        (
            SPACE
            if unicodedata.category(character).startswith(SEPARATING_CATEGORIES)
            else ord(character.lower()[0])
        )
        for character in map(chr, range(FIRST_CASELESS_PLANE))
    ]
    return table
