"""Task-local routines that split texts into anchored segments and find duplicate windows across segments.

A *window* is a byte string of the minimum length that counts as a duplicate. Its *anchor* is its minimizer
(Roberts et al., 2004): the leftmost substring of a shorter, fixed length with the smallest hash. Equal
windows therefore have equal anchors at equal offsets. A *segment* is a run of windows with the same anchor.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

from termweave.llm.bwt import Piece, sort_suffixes
from termweave.llm.tasks import concat_ranges, lengths_to_offsets

SYMBOL_BYTES = 8

_POSITION_BITS = 16
_WINDOWS_PER_CHUNK = 3 * 2**14
_POSITION_MASK = np.uint32(2**_POSITION_BITS - 1)
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_MIXER = np.uint32(0x85EBCA6B)
_INVERSE_BASE = pow(_HASH_BASE, -1, 2**64)

MIN_WINDOW = 2 * SYMBOL_BYTES
MAX_WINDOW = 2**_POSITION_BITS - _WINDOWS_PER_CHUNK


def iter_anchored_segments(
    data: np.ndarray, offsets: np.ndarray, window_bytes: int, anchor_bytes: int
) -> Iterator[dict[str, np.ndarray]]:
    """Split texts into segments and yield them in chunks of bounded size.

    Each segment has its ``text`` index, the offset of its ``first`` window, ``n_windows``, its
    ``anchor`` hash, and ``lead``, the offset of the anchor from the start of the segment.
    """
    n_candidates = window_bytes - anchor_bytes + 1
    for start in range(0, len(data) - window_bytes + 1, _WINDOWS_PER_CHUNK):
        hashes = _compute_rolling_hashes(
            data[start : start + _WINDOWS_PER_CHUNK + window_bytes - 1], anchor_bytes
        )
        minima = _sliding_minima(_compute_anchor_priorities(hashes), n_candidates)
        # Split where the anchor changes, and where windows start or stop crossing a text boundary.
        text_bounds = (
            offsets[
                slice(
                    *np.searchsorted(
                        offsets, [start, start + len(minima) + window_bytes]
                    )
                )
            ]
            - start
        )
        anchor_changes = np.flatnonzero(minima[1:] != minima[:-1]) + 1
        splits = np.concatenate(
            (
                [0, len(minima)],
                anchor_changes,
                text_bounds,
                text_bounds - window_bytes + 1,
            )
        )
        splits = np.unique(np.clip(splits, 0, len(minima)))
        text_ids = np.searchsorted(offsets, start + splits[:-1], "right") - 1
        is_within_text = start + splits[:-1] + window_bytes <= offsets[text_ids + 1]
        text_ids = text_ids[is_within_text]
        segment_starts = splits[:-1][is_within_text]
        anchor_starts = (minima[segment_starts] & _POSITION_MASK).astype(np.int64)
        yield {
            "text": text_ids,
            "first": (start + segment_starts - offsets[text_ids]).astype(np.int32),
            "n_windows": np.diff(splits)[is_within_text].astype(np.int32),
            "lead": (anchor_starts - segment_starts).astype(np.int32),
            "anchor": (
                hashes[anchor_starts]
                * _compute_powers(_INVERSE_BASE, np.uint64)[anchor_starts]
            ).view(np.int64),
        }


def _compute_rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Return the polynomial hash of every substring, still scaled by a position-dependent power of the base.

    Collisions are harmless: they only group segments that have nothing in common.
    """
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(
        data * _compute_powers(_HASH_BASE, np.uint64)[: len(data)], out=prefix_sums[1:]
    )
    return prefix_sums[length:] - prefix_sums[:-length]


def _compute_anchor_priorities(rolling_hashes: np.ndarray) -> np.ndarray:
    """Pack 16 bits of each substring's hash above its position, so that the leftmost substring wins ties."""
    hashes = (
        rolling_hashes.astype(np.uint32)
        * _compute_powers(_INVERSE_BASE, np.uint32)[: len(rolling_hashes)]
    )
    hashes ^= hashes >> 15
    return hashes * _HASH_MIXER & ~_POSITION_MASK | np.arange(
        len(rolling_hashes), dtype=np.uint32
    )


@cache
def _compute_powers(base: int, unsigned: type) -> np.ndarray:
    return np.cumprod(np.full(2**_POSITION_BITS, base, np.uint64)).astype(unsigned)


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def flag_repeated_windows(
    data: np.ndarray,
    offsets: np.ndarray,
    anchor_offsets: np.ndarray,
    copy_counts: np.ndarray,
    window_bytes: int,
    work_address: str,
) -> np.ndarray:
    """Flag each byte that starts a window occurring more than once, weighting segments by ``copy_counts``.

    Suffixes are sorted over eight-byte symbols, which takes an eighth of the rounds. Symbols are aligned to
    each segment's anchor, so equal windows are split identically. A window's whole symbols form the common
    prefix of a run of adjacent suffixes; within that run, its few remaining bytes determine equality.
    """
    aligned_starts = offsets[:-1] + anchor_offsets % SYMBOL_BYTES
    n_symbols = (offsets[1:] - aligned_starts) // SYMBOL_BYTES
    segment_ids = np.repeat(np.arange(len(anchor_offsets)), n_symbols)
    positions = aligned_starts[segment_ids] + SYMBOL_BYTES * concat_ranges(
        np.zeros_like(n_symbols), n_symbols
    )
    words = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate((data, np.zeros(SYMBOL_BYTES, np.uint8))),
        strides=(1,),
    )
    symbols = pa.array(words[positions]).dictionary_encode().indices.to_numpy() + 1
    pieces = sort_suffixes(
        symbols,
        lengths_to_offsets(n_symbols),
        window_bytes // SYMBOL_BYTES,
        work_address,
    )

    # A suffix too short to contain a window belongs to no run and only separates its neighbours.
    is_long = offsets[segment_ids + 1] - positions > window_bytes - 2 * SYMBOL_BYTES
    suffixes = Piece(
        *map(
            np.concatenate,
            zip(*(piece.at(is_long[piece.positions]) for piece in pieces)),
        )
    )
    positions = positions[suffixes.positions]
    segment_ids = segment_ids[suffixes.positions]
    lcp = suffixes.shared
    min_starts = offsets[segment_ids]
    max_starts = offsets[segment_ids + 1] - window_bytes
    weights = copy_counts[segment_ids]
    is_repeated = np.zeros(len(data), bool)
    for shift in range(SYMBOL_BYTES):
        run_ids = np.cumsum(lcp < (window_bytes - shift) // SYMBOL_BYTES)
        valid_rows = np.flatnonzero(
            (positions - shift >= min_starts) & (positions - shift <= max_starts)
        )
        starts = positions[valid_rows] - shift
        group_ids = run_ids[valid_rows]
        candidates = np.flatnonzero(np.bincount(group_ids)[group_ids] > 1)
        boundary_words = (
            words[starts[candidates]],
            words[starts[candidates] + window_bytes - SYMBOL_BYTES],
        )
        group_ids[candidates] = (
            len(run_ids) + 1 + _factorize_fields(group_ids[candidates], *boundary_words)
        )
        is_repeated[
            starts[np.bincount(group_ids, weights[valid_rows])[group_ids] > 1]
        ] = True
    return is_repeated


def _factorize_fields(*fields: np.ndarray) -> np.ndarray:
    """Assign an integer code to each distinct combination of the given 64-bit fields."""
    packed = np.stack([field.view(np.int64) for field in fields], axis=1)
    composite_keys = pa.Array.from_buffers(
        pa.binary(8 * len(fields)), len(packed), [None, pa.py_buffer(packed.ravel())]
    )
    return composite_keys.dictionary_encode().indices.to_numpy()
