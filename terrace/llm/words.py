"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of digits, ASCII letters and characters beyond ASCII; letters
A-Z count as lower case. Equal words have equal hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: The characters of a word, in lower-cased text.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_MULTIPLIER = 0x9E3779B97F4A7C15


def _mixes() -> np.ndarray:
    """A random number for each byte of a word, 0 for all other bytes."""
    mixes = np.random.default_rng(20240501).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
    upper = np.arange(ord("A"), ord("Z") + 1)
    mixes[upper] = mixes[upper + 32]
    for first, last in ((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)):
        mixes[first : last + 1] = 0
    return mixes


_MIXES = _mixes()


#: Bytes of text for which the powers are kept ready.
_READY = 1 << 19


def _raised(base: int, size: int) -> np.ndarray:
    """The first `size` powers of a number modulo 2**64."""
    powers = np.full(size, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers, out=powers)


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse."""
    return _raised(_MULTIPLIER, _READY), _raised(pow(_MULTIPLIER, -1, 1 << 64), _READY)


def _word_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each word the sum of its bytes' numbers, each times the power of its place in the word."""
    if not len(starts):
        return np.empty(0, np.uint64)
    if len(values) <= _READY:
        powers, inverses = _powers()
        return np.add.reduceat(values * powers[: len(values)], starts) * inverses[starts]
    # Tables for a very long text would stay in memory, so its bytes are counted from the start of their word.
    places = np.arange(len(values)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(values)]])))
    return np.add.reduceat(values * _raised(_MULTIPLIER, int(places.max()) + 1)[places], starts)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spreads every bit of each hash over all its bits."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


@dataclass
class Words:
    """Word hashes of texts laid end to end; text i has those from `bounds[i]` to `bounds[i + 1]`."""

    hashes: np.ndarray
    bounds: np.ndarray

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of `length` words, and the place of each run's first word. No run spans two texts."""
        count = len(self.hashes) - length + 1
        if count <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        total = np.zeros(count, np.uint64)
        for shift in range(length):
            total = total * np.uint64(0xD6E8FEB86659FD93) + self.hashes[shift : shift + count]
        text = np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
        whole = np.flatnonzero(text[:count] == text[length - 1 :])
        return mixed(total[whole] + np.uint64(length)), whole


def words_of(texts: pa.Array) -> Words:
    """Hashes the words of every text; NULL has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    size = int(bounds[-1] - bounds[0])
    if not size:
        return Words(np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    values = _MIXES[np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]]
    bounds = bounds - bounds[0]
    inside = values != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    text_starts = bounds[:-1][bounds[:-1] < size]
    first[text_starts] = inside[text_starts]
    starts = np.flatnonzero(first)
    return Words(mixed(_word_sums(values, starts)), np.searchsorted(starts, bounds))
