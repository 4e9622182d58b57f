"""Sets of word shingles of texts, and their b-bit MinHash signatures."""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5
#: Shingles hashed at once, so very long texts need little memory.
SLICE = 1 << 14

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a bound."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 60_000:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


_hashes = WordHashes()


def scrambled(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX
    return values ^ (values >> np.uint64(31))


def shingle_set(text: str | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``width`` words of a text.

    A-Z count as lower case; words are separated by ASCII white space. Fewer
    words make one shingle; no words, or no text, make none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    ids = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    width = min(width, len(ids))
    total = np.full(len(ids) - width + 1, width, np.uint64)
    for i in range(width):
        total = scrambled(total * _STEP + ids[i : len(ids) - width + 1 + i])
    return np.unique(total)


def signature(shingles: np.ndarray, length: int, seed: int = 17) -> np.ndarray:
    """``length`` bytes; two sets agree in each with a chance of little more
    than their Jaccard similarity."""
    factors = np.random.default_rng(seed).integers(1 << 62, size=length, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    least = np.full(length, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), SLICE):
        products = shingles[at : at + SLICE, None] * factors
        least = np.minimum(least, products.min(axis=0))
    return (scrambled(least) >> np.uint64(56)).astype(np.uint8)
