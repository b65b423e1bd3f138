"""Fuzzy hashing with the binary Golay code (Berkovich and El-Qawasmeh, 2000).

The code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of its 4,096 codewords.
Decoding is therefore a 12-bit hash under which similar words tend to collide. A word's *neighbor* indices
are the decoded indices of all words within distance 1 of it; there are either one or six. Hence:

- if two words differ in at most one bit, the index of each is among the other's neighbor indices;
- if they differ in at most two bits, they share a neighbor index, that of an intermediate word.
"""

from functools import cache
from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12
MAX_NEIGHBORS = 6
NO_INDEX = -1

_CHECK_BITS = WORD_BITS - INDEX_BITS
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


def decode(words: np.ndarray) -> np.ndarray:
    """Return the index of the nearest codeword for each word."""
    return (words ^ _build_error_patterns()[_compute_syndromes(words)]) >> _CHECK_BITS


def find_neighbor_indices(words: np.ndarray) -> np.ndarray:
    """Return one row of neighbor indices per word, padded with ``NO_INDEX``."""
    deltas = _build_neighbor_deltas()[_compute_syndromes(words)]
    return np.where(deltas == NO_INDEX, NO_INDEX, decode(words)[:, None] ^ deltas)


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    remainders = words.astype(np.int64)
    for shift in reversed(range(INDEX_BITS)):
        remainders ^= ((remainders >> (shift + _CHECK_BITS)) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return remainders


@cache
def _build_error_patterns() -> np.ndarray:
    """Build the lookup table from each syndrome to its unique error pattern of up to three bits."""
    error_positions = (
        bits for n_bits in range(4) for bits in combinations(range(WORD_BITS), n_bits)
    )
    patterns = np.array([sum(1 << bit for bit in bits) for bits in error_positions])
    return patterns[np.argsort(_compute_syndromes(patterns))]


@cache
def _build_neighbor_deltas() -> np.ndarray:
    """Build the lookup table from each syndrome to the XOR deltas between a word's index and its neighbor indices.

    The code is linear, so the deltas depend only on the syndrome.
    """
    neighbor_indices = decode(
        _build_error_patterns()[:, None] ^ (1 << np.arange(WORD_BITS))
    )
    deltas = np.full((len(neighbor_indices), MAX_NEIGHBORS), NO_INDEX)
    for row, indices in zip(deltas, neighbor_indices.tolist()):
        unique_indices = sorted({0, *indices})
        row[: len(unique_indices)] = unique_indices
    return deltas
