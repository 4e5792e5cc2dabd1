"""Words of a text as 64-bit hashes, for operators whose tasks compare word sequences."""

from __future__ import annotations

import numpy as np
import xxhash

from shopfloor.functions.shipping import ship_by_value

ship_by_value(__name__)

_ODD = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive words; the order of the words counts."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for i in range(size):
        out ^= hashes[i : i + count]
        out *= _ODD
        out ^= out >> _SHIFT
    return out


def shingle_set(text: bytes, size: int = 5) -> np.ndarray:
    """The sorted distinct hashes of a text's word shingles, A-Z folded to lower case.

    A text with fewer than ``size`` words is one shingle as a whole; one without words has
    none. Words end at spaces and at the control characters from tab to carriage return.
    """
    words = hash_words(text.lower().split())
    return np.unique(hash_windows(words, min(size, len(words)))) if len(words) else words
