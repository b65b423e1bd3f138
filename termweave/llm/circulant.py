"""Circulant MinHash signatures (Li and Li, 2022), which need two permutations instead of one per coordinate.

Shingles are hashed to positions on a ring, and the first permutation shuffles those positions. Coordinate k
is the minimum over them of the second permutation, circularly shifted by k. A shingle's values for all
coordinates are therefore one contiguous slice of the second permutation.
"""

import math
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from termweave.llm.shingles import hash_rows

RING_BITS = 22

_SHINGLES_PER_CHUNK = 256
# Maximum allowed probability that the sketches of two similar sets look dissimilar (a false negative).
_SKETCH_FAILURE_PROBABILITY = 1e-12


@dataclass(frozen=True)
class CirculantMinHash:
    """MinHash with signatures of ``n_bands`` LSH bands of ``band_size`` coordinates each.

    With the defaults, about one in two million pairs of sets with Jaccard similarity 0.8 collides in no band.
    """

    n_bands: int = 48
    band_size: int = 6
    seed: int = 0

    @property
    def n_coordinates(self) -> int:
        """The length of a signature."""
        return self.n_bands * self.band_size

    def miss_chance(self, similarity: float) -> float:
        """Return the false negative probability: two sets with this similarity collide in no band."""
        return (1 - similarity**self.band_size) ** self.n_bands

    def signatures(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one signature row for each set of 64-bit shingle hashes delimited by ``offsets``."""
        initial_perm, circulant_perm = permutations(self.seed)
        positions = initial_perm[hashes >> (64 - RING_BITS)]
        shifts = _build_circulant_shifts(self.seed, self.n_coordinates)
        signatures = np.full(
            (len(offsets) - 1, self.n_coordinates),
            len(circulant_perm),
            circulant_perm.dtype,
        )
        for signature, (start, stop) in zip(signatures, pairwise(offsets.tolist())):
            for chunk_start in range(start, stop, _SHINGLES_PER_CHUNK):
                values = shifts[
                    positions[
                        chunk_start : min(chunk_start + _SHINGLES_PER_CHUNK, stop)
                    ]
                ]
                np.minimum(signature, values.min(axis=0), out=signature)
        return signatures

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band's index and coordinates into a signed 64-bit LSH bucket key, for every signature."""
        band_hashes = hash_rows(signatures.reshape(-1, self.n_bands, self.band_size))
        return (band_hashes + np.arange(self.n_bands, dtype=np.uint64)).view(np.int64)

    def sketches(self, signatures: np.ndarray) -> np.ndarray:
        """Build 1-bit MinHash sketches by packing each coordinate's lowest bit into longs (Li and König, 2010)."""
        bits = np.pad(signatures & 1, ((0, 0), (0, -self.n_coordinates % 64)))
        return np.packbits(bits, axis=1).view(np.int64)

    def most_differing_bits(self, similarity: float) -> int:
        """Return a high-probability upper bound on the Hamming distance between sketches of sets with this similarity."""
        n = self.n_coordinates
        mismatch_prob = (1 - similarity) / 2
        tail_prob = 0.0
        for distance in range(n, 0, -1) if mismatch_prob else ():
            log_comb = math.log(math.comb(n, distance))
            tail_prob += math.exp(
                log_comb
                + distance * math.log(mismatch_prob)
                + (n - distance) * math.log1p(-mismatch_prob)
            )
            if tail_prob > _SKETCH_FAILURE_PROBABILITY:
                return distance
        return 0


@lru_cache(maxsize=1)
def permutations(seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate the two ring permutations. They are deterministic in ``seed``, so every task gets the same ones."""
    rng = np.random.default_rng(seed)
    positions = np.arange(2**RING_BITS, dtype=np.int32)
    return rng.permutation(positions), rng.permutation(positions)


@lru_cache(maxsize=1)
def _build_circulant_shifts(seed: int, n_shifts: int) -> np.ndarray:
    """Return a view whose row i holds the second permutation's values at i, i + 1 and so on, wrapping around."""
    _, circulant_perm = permutations(seed)
    return sliding_window_view(
        np.resize(circulant_perm, len(circulant_perm) + n_shifts - 1), n_shifts
    )
