"""64-bit hash functions and a hash table with vectorized lookups."""

from collections.abc import Sequence

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)

MISSING = -1


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def hash_ngrams(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each sliding window of ``size`` consecutive word hashes."""
    return hash_skipgrams(word_hashes, range(size))


def hash_skipgrams(word_hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash the skip-gram at each position. ``offsets`` must be ascending and start at 0."""
    count = max(len(word_hashes) - offsets[-1], 0)
    hashes = word_hashes[:count]
    for offset in offsets[1:]:
        hashes = hashes * GOLDEN_RATIO_64 + word_hashes[offset : offset + count]
    return mix64(hashes)


class HashTable:
    """Maps up to ``capacity`` 64-bit keys to non-negative integers using linear probing."""

    def __init__(self, capacity: int) -> None:
        self._bits = (2 * capacity + 1).bit_length()
        self._keys = np.zeros(2**self._bits, np.int64)
        self._values = np.full(2**self._bits, MISSING, np.int32)

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray | None = None) -> "HashTable":
        """Build a table from distinct keys. If values are omitted, each key maps to its index."""
        table = cls(2 * len(keys))
        table.put(keys, np.arange(len(keys)) if values is None else values)
        return table

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert key-value pairs. Keys must be distinct and not already in the table."""
        keys = keys.view(np.int64)
        slots = self._home(keys)
        while len(keys):
            is_free = self._values[slots] == MISSING
            self._keys[slots[is_free]] = keys[is_free]
            inserted = is_free & (self._keys[slots] == keys)
            self._values[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = self._next(slots[~inserted])

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or ``MISSING`` if it is absent."""
        keys = keys.view(np.int64)
        slots = self._home(keys)
        values = self._values[slots]
        probing = np.flatnonzero((self._keys[slots] != keys) & (values != MISSING))
        while len(probing):
            slots[probing] = next_slots = self._next(slots[probing])
            values[probing] = self._values[next_slots]
            probing = probing[
                (self._keys[next_slots] != keys[probing]) & (values[probing] != MISSING)
            ]
        return values

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * GOLDEN_RATIO_64) >> (64 - self._bits)).view(
            np.int64
        )

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) % len(self._keys)
