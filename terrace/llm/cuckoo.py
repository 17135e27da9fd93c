"""Cuckoo filters for 128-bit keys: sets that answer "surely not" or "nearly surely", and that forget keys again."""

from __future__ import annotations

import numpy as np

SLOTS = 4
_MAX_KICKS = 500


class FilterFull(Exception):
    """The filter has no room for another key."""


def halves(keys: list[bytes]) -> np.ndarray:
    """16-byte keys as an array of two 64-bit numbers each."""
    return np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)


class CuckooFilter:
    """Buckets of four 32-bit fingerprints; a key has two buckets, and 0 marks a free place."""

    def __init__(self, table: np.ndarray) -> None:
        self.table = table
        self._mask = len(table) - 1

    @classmethod
    def for_keys(cls, count: int) -> CuckooFilter:
        """An empty filter with room for `count` keys at four fifths of its places."""
        buckets = 1 << max(4, int(count / SLOTS / 0.8)).bit_length()
        return cls(np.zeros((buckets, SLOTS), np.uint32))

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        prints = np.maximum(keys[:, 1] & np.uint64(0xFFFFFFFF), np.uint64(1))
        first = keys[:, 0] & np.uint64(self._mask)
        return prints.astype(np.uint32), first.astype(np.int64), self._other(first, prints).astype(np.int64)

    def _other(self, bucket: np.ndarray, prints: np.ndarray) -> np.ndarray:
        return bucket ^ ((prints * np.uint64(0x5BD1E995) >> np.uint64(7)) & np.uint64(self._mask))

    def contains(self, keys: np.ndarray) -> np.ndarray:
        prints, first, second = self._places(keys)
        return ((self.table[first] == prints[:, None]) | (self.table[second] == prints[:, None])).any(axis=1)

    def add(self, keys: np.ndarray) -> None:
        """Adds keys that the filter doesn't hold yet."""
        for held, first, second in zip(*self._places(keys), strict=True):
            for bucket in (first, second):
                free = np.flatnonzero(self.table[bucket] == 0)
                if len(free):
                    self.table[bucket, free[0]] = held
                    break
            else:
                self._kick(held, second)

    def _kick(self, held: np.uint32, bucket: np.int64) -> None:
        for kick in range(_MAX_KICKS):
            place = kick % SLOTS
            held, self.table[bucket, place] = self.table[bucket, place], held
            bucket = int(self._other(np.uint64(bucket), np.uint64(held)))
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = held
                return
        raise FilterFull

    def remove(self, keys: np.ndarray) -> None:
        """Removes keys that were added before."""
        for held, first, second in zip(*self._places(keys), strict=True):
            for bucket in (first, second):
                places = np.flatnonzero(self.table[bucket] == held)
                if len(places):
                    self.table[bucket, places[0]] = 0
                    break
            else:
                raise KeyError("the filter never held this key")
