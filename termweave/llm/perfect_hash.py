"""Minimal perfect hashing of 64-bit keys using cascaded bit arrays (BBHash; Limasset et al., 2017).

Keys are hashed into a bit array with two bits per key. Keys without a collision set their bit; colliding
keys move on to the next, smaller level. A key's slot is its rank: the number of set bits before its own.
The structure takes about 3.3 bits per key, and a lookup visits 1.6 levels on average.
"""

import numpy as np

from termweave.llm.tasks import lengths_to_offsets

NO_SLOT = -1

_BITS_PER_KEY = 2
# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB


class PerfectHash:
    """Maps n known keys one-to-one onto 0 to n - 1. Unknown keys map to an arbitrary slot or ``NO_SLOT``."""

    def __init__(self, words_per_level: np.ndarray, words: np.ndarray) -> None:
        self._level_words = words_per_level.astype(np.int64)
        self._words = words
        self._level_starts = 64 * lengths_to_offsets(self._level_words)
        self._set_before = lengths_to_offsets(np.bitwise_count(words))

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a perfect hash function from distinct unsigned 64-bit keys."""
        if len(np.unique(keys)) < len(keys):
            raise ValueError("a perfect hash function needs distinct keys")
        levels = []
        while len(keys):
            n_bits = 64 * -(-_BITS_PER_KEY * len(keys) // 64)
            positions = _hash_positions(keys, len(levels), n_bits)
            is_unique = np.bincount(positions, minlength=n_bits) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[positions]]
        return cls(
            np.array([len(level) for level in levels]),
            np.concatenate([np.zeros(0, "<u8"), *levels]),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. Unknown keys may get ``NO_SLOT``, but this is not guaranteed."""
        slots = np.full(len(keys), NO_SLOT)
        pending = np.arange(len(keys))
        for level, n_words in enumerate(self._level_words.tolist()):
            if not len(pending):
                break
            positions = self._level_starts[level] + _hash_positions(
                keys[pending], level, 64 * n_words
            )
            words = self._words[positions >> 6]
            masks = np.uint64(1) << (positions & 63).astype(np.uint64)
            is_set = words & masks != 0
            slots[pending[is_set]] = (
                self._set_before[positions >> 6] + np.bitwise_count(words & (masks - 1))
            )[is_set]
            pending = pending[~is_set]
        return slots

    def to_bytes(self) -> bytes:
        """Serialize as little-endian uint64 values: the level count, the word count per level, then all words."""
        return (
            np.array([len(self._level_words), *self._level_words], "<u8").tobytes()
            + self._words.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "PerfectHash":
        """Deserialize the output of ``to_bytes``."""
        values = np.frombuffer(data, "<u8")
        return cls(*np.split(values[1:], [int(values[0])]))


def _hash_positions(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    mixed = keys + np.uint64((level + 1) * _INCREMENT % 2**64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(_FIRST_MULTIPLIER)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(_SECOND_MULTIPLIER)
    return ((mixed ^ (mixed >> 31)) % np.uint64(n_bits)).astype(np.int64)
