"""Column-wise construction of a string collection's Burrows-Wheeler transform (BWT) and LCP array.

Implements the method of Bauer, Cox and Rosone (2013) with the extension by Cox et al. (2016). The strings
are right-aligned. Round t inserts each string's suffix of length t: its row is derived from the rank of its
first symbol in the partial BWT, and its longest common prefix (LCP) with each neighbour from range minima
over the partial LCP array. Each round streams the previous round's file to a new one chunk by chunk,
inserting the new rows and collecting the ranks and minima needed by the next round. Only one chunk of the
existing rows is in memory at a time.
"""

from collections.abc import Iterable, Iterator
from math import ceil
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

END_MARKER = 0
MAX_CHUNK_ROWS = 2**17

_ROW_MASK = 2**32 - 1


class Piece(NamedTuple):
    """A chunk of the sorted suffixes, one row per suffix.

    Attributes:
        transform: the BWT symbol preceding each suffix, or the end marker if the suffix is a whole string.
        shared: the LCP length with the previous suffix, capped at the requested limit.
        positions: the start offset of the suffix in the concatenated symbols.
    """

    transform: np.ndarray
    shared: np.ndarray
    positions: np.ndarray

    def at(self, rows: np.ndarray | slice) -> "Piece":
        """Return the selected rows."""
        return Piece(*(column[rows] for column in self))

    def cut(self, max_rows: int) -> Iterator["Piece"]:
        """Split into the fewest evenly sized chunks of at most ``max_rows`` rows."""
        n_chunks = ceil(len(self.shared) / max_rows)
        return map(Piece, *(np.array_split(column, n_chunks) for column in self))


class RoundFiles:
    """Spill files, one Arrow IPC stream per round, in a temporary directory under ``base_uri``."""

    def __init__(self, base_uri: str, sample_chunk: Piece) -> None:
        self._system, base_dir = FileSystem.from_uri(base_uri)
        self._folder = f"{base_dir}/{uuid4().hex}"
        self._round = 0
        self._schema = pa.record_batch(sample_chunk._asdict()).schema

    def __enter__(self) -> "RoundFiles":
        self._system.create_dir(self._folder)
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._system.delete_dir(self._folder)

    def stored(self, chunks: Iterable[Piece]) -> Iterator[Piece]:
        """Eagerly write the chunks to the next round's file and return an iterator that reads, then deletes it."""
        self._round += 1
        path = f"{self._folder}/{self._round}"
        with self._system.open_output_stream(path, compression=None) as file:
            with pa.ipc.new_stream(file, self._schema) as writer:
                for chunk in chunks:
                    writer.write_batch(
                        pa.record_batch(list(chunk), schema=self._schema)
                    )
        return self._read_once(path)

    def _read_once(self, path: str) -> Iterator[Piece]:
        with self._system.open_input_stream(path, compression=None) as file:
            for batch in pa.ipc.open_stream(file):
                yield Piece(*(column.to_numpy() for column in batch.columns))
        self._system.delete_file(path)


def sort_suffixes(
    symbols: np.ndarray,
    offsets: np.ndarray,
    max_lcp: int,
    spill_uri: str,
    piece_rows: int = MAX_CHUNK_ROWS,
) -> Iterator[Piece]:
    """Sort the non-empty suffixes of the strings that ``offsets`` delimits in ``symbols``.

    Strings must be non-empty and symbols numbered from 1. Yields chunks of at most ``piece_rows`` rows.
    Equal suffixes are ordered by string index.
    """
    symbols = symbols.astype(np.uint32)
    ends = offsets[1:].astype(np.uint32)
    prev_symbols = np.roll(symbols, 1)
    prev_symbols[offsets[:-1]] = END_MARKER
    bucket_sizes = np.zeros(int(symbols.max()) + 1, np.int64)
    n_rows = bucket_sizes[END_MARKER] = len(ends)
    rows = np.arange(n_rows)
    new_suffixes = Piece(
        symbols[ends - 1], np.zeros(n_rows, np.min_scalar_type(max_lcp)), ends
    )
    with RoundFiles(spill_uri, new_suffixes) as spill_files:
        chunks = new_suffixes.cut(piece_rows)
        while (is_active := new_suffixes.transform != END_MARKER).any():
            new_symbols, _, positions = new_suffixes.at(is_active)
            scan = _RankScan(rows[is_active], new_symbols, len(bucket_sizes), max_lcp)
            chunks = spill_files.stored(map(scan.noted, chunks))
            np.add.at(bucket_sizes, new_symbols, 1)
            rows = np.cumsum(bucket_sizes)[new_symbols - 1] + scan.rank
            order = np.argsort(rows)
            rows, new_suffixes = rows[order], Piece(
                prev_symbols[positions - 1], scan.above, positions - 1
            ).at(order)
            merged = _merged(chunks, n_rows, rows, new_suffixes, scan.below[order])
            chunks, n_rows = (
                part for chunk in merged for part in chunk.cut(piece_rows)
            ), n_rows + len(rows)
        n_empty = len(ends)
        for chunk in chunks:
            yield chunk.at(slice(n_empty, None))
            n_empty = max(n_empty - len(chunk.shared), 0)


class _RankScan:
    """Single-pass rank and LCP computation for prepending ``symbols`` to the suffixes at the ascending ``rows``.

    Attributes:
        rank: the number of occurrences of each symbol before its row in the partial BWT.
        above: the LCP of each extended suffix with its predecessor, derived from the symbol's previous occurrence.
        below: the LCP with its successor, derived from the symbol's next occurrence.
    """

    def __init__(
        self, rows: np.ndarray, symbols: np.ndarray, alphabet_size: int, max_lcp: int
    ) -> None:
        distinct_symbols = np.flatnonzero(np.bincount(symbols))
        self._slots = np.full(alphabet_size, -1, np.int32)
        self._slots[distinct_symbols] = np.arange(len(distinct_symbols))
        self._rows = rows
        self._max_shared = max_lcp
        self._n_read = 0
        self._n_seen = np.zeros(len(distinct_symbols), np.int64)
        # For each symbol's latest occurrence: its index in ``rows`` and the minimum LCP since then; -1 if none.
        self._latest, self._least = np.full((2, len(distinct_symbols)), -1)
        self.rank, self.above, self.below = np.zeros((3, len(rows)), np.int64)

    def noted(self, chunk: Piece) -> Piece:
        """Update the scan state with the next chunk and return the chunk unchanged."""
        slots = self._slots.take(chunk.transform)
        entries = np.sort(_entries(slots, np.flatnonzero(slots >= 0)))
        slot_offsets = np.searchsorted(entries, np.arange(len(self._n_seen) + 1) << 32)
        present_slots = np.flatnonzero(np.diff(slot_offsets))
        pending_slots = present_slots[self._latest[present_slots] >= 0]
        target_idx = np.arange(
            *np.searchsorted(self._rows, [self._n_read, self._n_read + len(slots)])
        )
        entry_idx = np.searchsorted(
            entries, _entries(slots, self._rows[target_idx] - self._n_read)
        )
        target_slots = entries[entry_idx] >> 32
        is_last = entry_idx + 1 == slot_offsets[target_slots + 1]

        lookup_idx = np.concatenate(
            (entry_idx, entry_idx[~is_last] + 1, slot_offsets[pending_slots])
        )
        lcp = self._shared_with_previous(
            chunk.shared, entries, slot_offsets, lookup_idx
        )
        self.rank[target_idx] = (
            self._n_seen[target_slots] + entry_idx - slot_offsets[target_slots]
        )
        self.above[target_idx] = lcp[: len(target_idx)]
        self.below[
            np.concatenate((target_idx[~is_last], self._latest[pending_slots]))
        ] = lcp[len(target_idx) :]

        min_lcp_to_end = np.append(
            np.minimum.accumulate(chunk.shared[::-1])[::-1], self._max_shared
        )
        np.minimum(self._least, min_lcp_to_end[0], out=self._least)
        self._least[present_slots] = min_lcp_to_end[
            (entries[slot_offsets[present_slots + 1] - 1] & _ROW_MASK) + 1
        ]
        self._latest[present_slots] = -1
        self._latest[target_slots[is_last]] = target_idx[is_last]
        self._n_seen += np.diff(slot_offsets)
        self._n_read += len(slots)
        return chunk

    def _shared_with_previous(
        self,
        lcp: np.ndarray,
        entries: np.ndarray,
        slot_offsets: np.ndarray,
        entry_idx: np.ndarray,
    ) -> np.ndarray:
        """Return the LCP, after extension, of each selected entry's suffix and that of its symbol's previous occurrence."""
        slots = entries[entry_idx] >> 32
        rows = entries[entry_idx] & _ROW_MASK
        is_first = entry_idx == slot_offsets[slots]
        min_lcp = _range_minima(
            lcp, np.where(is_first, 0, (entries[entry_idx - 1] & _ROW_MASK) + 1), rows
        )
        min_lcp[is_first] = np.minimum(min_lcp, self._least[slots])[is_first]
        return np.minimum(min_lcp + 1, self._max_shared)


def _entries(slots: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Pack rows into ``slot << 32 | row`` keys, which sort by symbol and then by row."""
    return slots[rows].astype(np.int64) << 32 | rows


def _merged(
    old_chunks: Iterable[Piece],
    n_old: int,
    rows: np.ndarray,
    new_suffixes: Piece,
    next_lcp: np.ndarray,
) -> Iterator[Piece]:
    """Insert new suffixes at their ascending ``rows``, each into the chunk that holds the next existing suffix."""
    n_old_before = rows - np.arange(len(rows))
    n_read = 0
    n_inserted = 0
    for chunk in old_chunks:
        chunk_start = n_read + n_inserted
        n_read = n_read + len(chunk.shared)
        new_slice = slice(
            n_inserted,
            len(rows) if n_read == n_old else np.searchsorted(n_old_before, n_read),
        )
        insert_idx, n_inserted = rows[new_slice] - chunk_start, new_slice.stop
        is_old = np.ones(len(chunk.shared) + len(insert_idx), bool)
        is_old[insert_idx] = False
        merged = Piece(
            *(
                _interleave(old, is_old, insert_idx, new)
                for old, new in zip(chunk, new_suffixes.at(new_slice))
            )
        )
        has_next = insert_idx + 1 < len(is_old)
        merged.shared[insert_idx[has_next] + 1] = next_lcp[new_slice][has_next]
        yield merged


def _interleave(
    old: np.ndarray, is_old: np.ndarray, rows: np.ndarray, new: np.ndarray
) -> np.ndarray:
    merged = np.empty(len(is_old), old.dtype)
    merged[is_old], merged[rows] = old, new
    return merged


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each inclusive range from two overlapping power-of-two windows, as in a sparse table."""
    levels = np.frexp(ends - starts + 1)[1] - 1
    minima = np.zeros(len(starts), np.int64)
    for level in range(levels.max(initial=-1) + 1):
        width = 1 << level
        range_idx = np.flatnonzero(levels == level)
        minima[range_idx] = np.minimum(
            values[starts[range_idx]], values[ends[range_idx] - width + 1]
        )
        values = np.minimum(values[:-width], values[width:])
    return minima
