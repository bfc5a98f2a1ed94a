"""Words, word hashes and hashed word windows of raw UTF-8 texts.

A word is a run of characters other than space and ``\\t\\n\\v\\f\\r``, which is
how ``bytes.split`` divides ASCII-compatible text.
"""

from __future__ import annotations

import numpy as np
import xxhash

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SHIFT = np.uint64(32)


class WordHashes(dict):
    """64-bit hash of each word; remembers a bounded number of words."""

    limit = 150_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


HASHES = WordHashes()


def mixed(values: np.ndarray) -> np.ndarray:
    """Bijective scrambling, so that every bit of a hash depends on all others."""
    values = (values ^ (values >> SHIFT)) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> SHIFT)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> SHIFT)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive words, by start."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total *= MULTIPLIER
        total += hashes[k : k + count]
    return mixed(total)


def texts_of(column) -> list[bytes]:
    """The values of a binary Arrow column; null is an empty text."""
    return [value or b"" for value in column.to_pylist()]


def parts(batches, rows: int = 1000):
    """Smaller Arrow batches, to bound the Python objects alive at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
