"""Words, and 64-bit hashes of runs of words, inside Python tasks.

A word is a longest run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return, which is how ``bytes.split`` divides UTF-8 text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import xxhash

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """Hash of each word, computed once while the word stays in this bounded memory."""

    def __init__(self, most_words: int = 400_000):
        super().__init__()
        self.most_words = most_words

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most_words:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: Sequence[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Every output bit depends on every input bit; different inputs stay different."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def run_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` words; fewer words count as one run."""
    size = min(size, len(word_hashes))
    if not size:
        return word_hashes
    runs = np.full(len(word_hashes) - size + 1, size, np.uint64)
    for i in range(size):
        runs = runs * _MULTIPLIER + word_hashes[i : len(word_hashes) - size + 1 + i]
    return mixed(runs)


def blocks(sizes: Sequence[int], most: int) -> Iterator[slice]:
    """Consecutive slices whose sizes sum to at most ``most``, or hold one item."""
    start = total = 0
    for i, size in enumerate(sizes):
        if total + size > most and i > start:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))
