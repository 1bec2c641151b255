"""Cuckoo filter over 64-bit keys, in numpy: keys can be added, tested and taken out again."""

from __future__ import annotations

import numpy as np

from mensa.llm.words import mixed

_SLOTS = 4


class CuckooFilter:
    """A table of fingerprints; each key has two buckets of four slots where its fingerprint may lie.

    ``test`` never misses a key that was added and not removed.  With ``bits`` for a fingerprint it takes another
    key for one about once in ``2 ** bits / 8`` cases.  Only keys that were added may be removed.
    """

    def __init__(self, table: np.ndarray, bits: int = 32):
        self.table, self.bits = table, bits

    @classmethod
    def with_room(cls, keys: int, bits: int = 32) -> CuckooFilter:
        """An empty filter that holds ``keys`` keys at a load of at most four fifths."""
        buckets = 1 << max(0, int(np.ceil(np.log2(max(1, keys) * 1.25 / _SLOTS))))
        return cls(np.zeros((buckets, _SLOTS), np.uint32), bits)

    @classmethod
    def from_bytes(cls, data: bytes, bits: int = 32) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint32).reshape(-1, _SLOTS).copy(), bits)

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        prints = (keys >> np.uint64(64 - self.bits)).astype(np.uint32)
        prints[prints == 0] = 1  # 0 marks a free slot
        return prints, (keys & np.uint64(len(self.table) - 1)).astype(np.int64)

    def _other(self, prints: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return buckets ^ (mixed(prints.astype(np.uint64)) & np.uint64(len(self.table) - 1)).astype(np.int64)

    def test(self, keys: np.ndarray) -> np.ndarray:
        prints, buckets = self._places(keys)
        found = (self.table[buckets] == prints[:, None]).any(1)
        rest = np.flatnonzero(~found)
        found[rest] = (self.table[self._other(prints[rest], buckets[rest])] == prints[rest, None]).any(1)
        return found

    def add(self, keys: np.ndarray) -> None:
        """Adds distinct keys; where a bucket is full, a key drives out another, which moves to its other bucket."""
        prints, buckets = self._places(keys)
        for turn in range(2000):
            if not len(prints):
                return
            order = np.argsort(buckets, kind="stable")
            prints, buckets = prints[order], buckets[order]
            first = np.searchsorted(buckets, buckets)
            rank = np.arange(len(buckets)) - first
            free = self.table[buckets] == 0
            fits = rank < free.sum(1)
            slot = np.argmax(np.cumsum(free, 1) == rank[:, None] + 1, 1)
            self.table[buckets[fits], slot[fits]] = prints[fits]
            # Of the rest in each bucket one takes a slot and its holder goes on; the others try their other bucket.
            prints, buckets = prints[~fits], buckets[~fits]
            leading = np.ones(len(buckets), bool)
            leading[1:] = buckets[1:] != buckets[:-1]
            at = (buckets[leading], (mixed(buckets[leading].astype(np.uint64) + np.uint64(turn)) % np.uint64(_SLOTS)).astype(np.int64))
            if turn:
                driven = self.table[at]
                self.table[at] = prints[leading]
                prints[leading] = driven
            buckets = self._other(prints, buckets)
        raise OverflowError("the filter is too full")

    def remove(self, keys: np.ndarray) -> None:
        """Takes out distinct keys that were added before."""
        prints, buckets = self._places(keys)
        while len(prints):
            here = self.table[buckets] == prints[:, None]
            other = self._other(prints, buckets)
            buckets = np.where(here.any(1), buckets, other)
            here = self.table[buckets] == prints[:, None]
            if not here.any(1).all():
                raise KeyError("a key was not in the filter")
            slots = buckets * _SLOTS + np.argmax(here, 1)
            # Keys with one fingerprint and bucket each free a slot of their own.
            slots, taken = np.unique(slots, return_index=True)
            self.table.ravel()[slots] = 0
            prints, buckets = np.delete(prints, taken), np.delete(buckets, taken)
