"""An enhanced suffix array over integer symbols, built and queried with vectorized operations in linear memory."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_COMPARISONS_PER_CHUNK = 2**20


@dataclass(frozen=True)
class EnhancedSuffixArray:
    """Suffix array and longest common prefix (LCP) array of ``symbols``, which must start and end with unique sentinels.

    Attributes:
        order: the suffix array, i.e. the start position of the suffix at each rank.
        ranks: the inverse suffix array.
        lcp: the LCP length of the suffix at each rank and its predecessor, followed by a trailing 0.
    """

    symbols: np.ndarray
    order: np.ndarray
    ranks: np.ndarray
    lcp: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray) -> EnhancedSuffixArray:
        """Build the suffix and LCP arrays for a sequence of non-negative symbols."""
        order, ranks = _build_suffix_array(symbols)
        return cls(
            symbols,
            order,
            ranks,
            np.append(_compute_permuted_lcp(symbols, order, ranks)[order], 0),
        )

    def child_boundaries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the ranks ``first``, ``boundary`` and ``stop`` for each pair of adjacent children of an LCP interval.

        The left child covers ranks ``[first, boundary)`` and its right siblings cover ``[boundary, stop)``.
        Any suffix in the first range shares exactly ``lcp[boundary]`` symbols (the interval's depth) with any
        suffix in the second. The root interval of depth 0 is excluded.
        """
        boundary = np.flatnonzero(self.lcp)
        last = len(self.lcp) - 1
        depth = self.lcp[boundary]
        first = last - _find_next_smaller(
            self.lcp[::-1], last - boundary + 1, depth + 1
        )
        return first, boundary, _find_next_smaller(self.lcp, boundary + 1, depth)


def longest_common_extension(
    symbols: np.ndarray,
    left_positions: np.ndarray,
    right_positions: np.ndarray,
    direction: int,
) -> np.ndarray:
    """Return the match length for each pair of distinct positions, scanning forward (1) or backward (-1)."""
    lengths, pending, width = (
        np.zeros(len(left_positions), np.int64),
        np.arange(len(left_positions)),
        1,
    )
    while len(pending):
        offsets = direction * (lengths[pending, None] + np.arange(width))
        left, right = (
            symbols.take(positions[pending, None] + offsets, mode="clip")
            for positions in (left_positions, right_positions)
        )
        mismatches = left != right
        has_mismatch = mismatches.any(axis=1)
        lengths[pending] += np.where(has_mismatch, mismatches.argmax(axis=1), width)
        pending = pending[~has_mismatch]
        width = min(2 * width, _COMPARISONS_PER_CHUNK // (len(pending) + 1) + 1)
    return lengths


def _build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and its inverse by prefix doubling, re-sorting only the suffixes that are still tied."""
    order = np.arange(len(symbols))
    ranks = np.zeros(len(symbols), np.int64)
    tied_ranks = np.arange(len(symbols))
    keys = symbols
    prefix_length = 1
    while len(tied_ranks):
        sort_order = np.argsort(keys)
        order[tied_ranks] = suffixes = order[tied_ranks][sort_order]
        is_group_start = np.diff(keys[sort_order], prepend=-1) != 0
        ranks[suffixes] = np.maximum.accumulate(np.where(is_group_start, tied_ranks, 0))
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied_ranks = tied_ranks[is_tied]
        suffixes = suffixes[is_tied]
        keys = ranks[suffixes] * len(symbols) + ranks[suffixes + prefix_length]
        prefix_length = 2 * prefix_length
    return order, ranks


def _compute_permuted_lcp(
    symbols: np.ndarray, order: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Compute the permuted LCP array, i.e. LCP values in text order (Karkkainen, Manzini and Puglisi, 2009).

    If a suffix and its predecessor are preceded by the same symbol, the value is one less than at the previous
    position. Only the remaining (irreducible) values are computed directly, and their sum is O(n log n).
    """
    positions = np.arange(len(symbols))
    predecessors = order[ranks - 1]
    irreducible = np.flatnonzero(
        (symbols == symbols[predecessors])
        & (np.roll(symbols, 1) != symbols[predecessors - 1])
    )
    match_ends = positions.copy()
    match_ends[irreducible] += longest_common_extension(
        symbols, irreducible, predecessors[irreducible], 1
    )
    return np.maximum.accumulate(match_ends) - positions


def _find_next_smaller(
    values: np.ndarray, starts: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return the first position at or after each start whose value is below the corresponding threshold.

    The last value must be below every threshold. Unresolved searches recurse on pairwise minima, so each
    takes at most log n steps.
    """
    positions = starts.copy()
    pending = np.flatnonzero(values[starts] >= thresholds)
    if len(pending):
        pair_minima = np.minimum(values[::2], np.append(values, values[-1])[1::2])
        pair_starts = 2 * _find_next_smaller(
            pair_minima, (starts[pending] + 1) // 2, thresholds[pending]
        )
        positions[pending] = pair_starts + (values[pair_starts] >= thresholds[pending])
    return positions
