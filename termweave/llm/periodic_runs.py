"""Detect word-level tandem repeats, such as those produced by looping text generators and scrapers.

A *square* is a string followed by itself, and it is *branching* if the next word does not continue the
repetition. A square of period q at position i is branching if and only if suffixes i and i + q lie in
different children of an LCP interval of depth q (Stoye and Gusfield, 2002; Abouelhoda, Kurtz and
Ohlebusch, 2004). It is therefore enough to check the ranks at i + q and i - q for each suffix on the smaller
side, which takes O(n log n) checks and no suffix tree. Every run ends in a branching square, and
left-rotating it for as long as it remains a square finds the start of the run.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from termweave.functions.sql import identifier
from termweave.llm.suffix_array import EnhancedSuffixArray, longest_common_extension
from termweave.llm.tasks import (
    Batches,
    concat_ranges,
    map_in_arrow,
    lengths_to_offsets,
    iter_bounded_slices,
    utf8_bytes,
)
from termweave.llm.words import TokenizedTexts, chunk_batches
from termweave.operators.joins import spread

_TESTS_PER_STEP = 2**20


def collapse_periodic_runs(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_length: int = 12,
) -> DataFrame:
    """Find and collapse all periodic runs of at least ``min_length`` words in each text.

    Words are split on ASCII whitespace and compared exactly. A run is a span that repeats its smallest
    period at least twice and cannot be extended in either direction. Runs with different periods
    may overlap or nest.

    Returns each row's id, ``n_words``, ``runs`` (``start``, ``length`` and ``period`` in words, sorted by
    start and then period) and ``collapsed``: the words left after removing all but the first period of each
    run, joined by single spaces. A null or blank text has no words, no runs and an empty ``collapsed``.
    Long texts are not truncated, so memory use is linear in text length. Rows are processed independently
    with no grouping, so duplicate rows and null ids are treated like any other row. Other columns are
    ignored, and empty input produces an empty result.
    """

    def find_runs(batches: Batches) -> Batches:
        for chunk in chunk_batches(batches, "bytes"):
            words = TokenizedTexts.of(chunk["bytes"])
            starts, stops, periods = runs_of(words, min_length)
            yield pa.record_batch(
                {
                    "id": chunk["id"],
                    "n_words": words.counts,
                    "runs": _group_runs_by_text(words, starts, stops, periods),
                    "collapsed": words.joined(
                        ~_coverage_mask(starts + periods, stops, len(words.numbers))
                    ),
                }
            )

    texts = docs.selectExpr(
        f"{identifier(id_col)} AS id", f"{utf8_bytes(text_col)} AS bytes"
    )
    schema = f"""id {texts.schema["id"].dataType.simpleString()}, n_words bigint,
        runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed binary"""
    return map_in_arrow(spread(texts, "id"), find_runs, schema).selectExpr(
        f"id AS {identifier(id_col)}",
        "n_words",
        "runs",
        "string(collapsed) AS collapsed",
    )


def runs_of(
    words: TokenizedTexts, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each run's start, stop and period, sorted by start then period. Positions are global across all texts."""
    symbols, word_positions = _encode_symbols(words)
    squares = [
        np.zeros((2, 0), np.int64),
        *find_branching_squares(EnhancedSuffixArray.of(symbols)),
    ]
    starts, stops, periods = _extend_squares_to_runs(
        symbols, *np.concatenate(squares, axis=1)
    )
    selected = np.flatnonzero(stops - starts >= min_length)
    selected = selected[np.lexsort((periods[selected], starts[selected]))]
    return (
        word_positions[starts[selected]],
        word_positions[stops[selected]],
        periods[selected],
    )


def find_branching_squares(suffix_array: EnhancedSuffixArray) -> Iterator[np.ndarray]:
    """Yield every branching square exactly once, in chunks, as two-row arrays of starts and periods."""
    first, boundary, stop = suffix_array.child_boundaries()
    child_is_smaller = boundary - first <= stop - boundary
    smaller_first, smaller_stop = np.where(
        child_is_smaller, (first, boundary), (boundary, stop)
    )
    larger_first, larger_stop = np.where(
        child_is_smaller, (boundary, stop), (first, boundary)
    )
    sizes = smaller_stop - smaller_first
    for chunk in iter_bounded_slices(lengths_to_offsets(sizes), _TESTS_PER_STEP):
        positions = suffix_array.order[
            concat_ranges(smaller_first[chunk], sizes[chunk])
        ]
        depth, low, high = (
            np.repeat(arr, sizes[chunk])
            for arr in (
                suffix_array.lcp[boundary[chunk]],
                larger_first[chunk],
                larger_stop[chunk],
            )
        )
        for shifted_positions in (positions + depth, positions - depth):
            ranks = suffix_array.ranks[np.maximum(shifted_positions, 0)]
            is_square = (low <= ranks) & (ranks < high)
            yield np.stack(
                (np.minimum(positions, shifted_positions)[is_square], depth[is_square])
            )


def _encode_symbols(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Encode all texts as one symbol array, and return it with the number of words preceding each position.

    Each text uses a disjoint alphabet and is delimited by unique separators, so repeats cannot span texts.
    """
    alphabet_size = len(words.distinct) + 1
    separators = np.arange(len(words.offsets)) * alphabet_size
    symbols = np.insert(
        words.owners * alphabet_size + words.numbers + 1, words.offsets, separators
    )
    return symbols, lengths_to_offsets(
        np.insert(np.ones(len(words.numbers), bool), words.offsets, False)
    )


def _extend_squares_to_runs(
    symbols: np.ndarray, starts: np.ndarray, periods: np.ndarray
) -> np.ndarray:
    """Return a three-row array with the start, stop and smallest period of the runs that end in these squares.

    Among squares with the same stop, the shortest is extended first. Squares contained in the resulting run
    have a multiple of its period and are merged into it. At most O(log n) runs share a stop.
    """
    runs = [np.zeros((3, 0), np.int64)]
    stops = starts + 2 * periods
    pending = np.lexsort((periods, stops))
    while len(pending):
        is_shortest = np.diff(stops[pending], prepend=-1) != 0
        start, stop, period = (
            arr[pending[is_shortest]] for arr in (starts, stops, periods)
        )
        start = start - longest_common_extension(
            symbols, start - 1, start + period - 1, -1
        )
        runs.append(np.stack((start, stop, period)))
        pending = pending[starts[pending] < start[np.cumsum(is_shortest) - 1]]
    return np.concatenate(runs, axis=1)


def _coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any of the ranges."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(stops, minlength=size + 1)
        )[:size]
        > 0
    )


def _group_runs_by_text(
    words: TokenizedTexts, starts: np.ndarray, stops: np.ndarray, periods: np.ndarray
) -> pa.Array:
    run_offsets = np.searchsorted(starts, words.offsets)
    text_starts = np.repeat(words.offsets[:-1], np.diff(run_offsets))
    runs = pa.StructArray.from_arrays(
        [starts - text_starts, stops - starts, periods], ["start", "length", "period"]
    )
    return pa.ListArray.from_arrays(pa.array(run_offsets, pa.int32()), runs)
