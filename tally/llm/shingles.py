"""Sets of word shingles as numbers.

A text's ASCII capitals are lowered and its words are the runs between spaces and ASCII control
white space. Its set holds the distinct sequences of five words, each as a 64-bit hash; a text with
one to four words has one element, its whole sequence, and a text without words none.
"""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_MIXER = np.uint64(0xBF58476D1CE4E5B9)


def shingle_set(text: str | None) -> np.ndarray:
    """Ascending distinct 64-bit hashes of a text's shingles."""
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(words))
    last = len(words) - size + 1
    mixed = np.full(last, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ hashes[i : i + last]) * _FACTOR
        mixed ^= mixed >> np.uint64(29)
    mixed *= _MIXER
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


def set_id(shingles: np.ndarray) -> int:
    """A number that texts with equal sets share, as a signed 64-bit integer."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - 2**63
