"""Compute code lengths of byte strings under a static PPM model (Cleary and Witten, 1984; Moffat's method C).

An *n-gram* is a byte and its preceding context, packed into an integer: a leading 1, the context bytes,
then the byte itself. Dropping the last byte gives its context node in the tree; dropping the first byte
backs off to the next lower order.
"""

from collections.abc import Iterator

import numpy as np

MAX_ORDER = 6

_ROOT_CONTEXT = 1
_BYTES_PER_STEP = 2**21
_LENGTH_MARKERS = 1 << 8 * np.arange(MAX_ORDER + 2)


def iter_ngrams(
    data: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the longest n-gram ending at each byte of the texts, in chunks of (start position, n-grams).

    Contexts never cross text boundaries.
    """
    for start in range(0, len(data), _BYTES_PER_STEP):
        stop = min(start + _BYTES_PER_STEP, len(data))
        padded = np.concatenate(
            (np.zeros(max(7 - start, 0), np.uint8), data[max(start - 7, 0) : stop])
        )
        windows = np.ndarray(stop - start, ">i8", padded, strides=(1,)).astype(np.int64)
        ngrams = _last_bytes(windows, order + 1)
        for context_length in reversed(range(order)):
            positions = offsets[:-1] + context_length
            positions = positions[(positions >= start) & (positions < stop)] - start
            ngrams[positions] = _last_bytes(ngrams[positions], context_length + 1)
        yield start, ngrams


def drop_first_byte(ngrams: np.ndarray) -> np.ndarray:
    """Drop the first byte of each n-gram."""
    return _last_bytes(ngrams, np.searchsorted(_LENGTH_MARKERS, ngrams, "right") - 2)


def _last_bytes(ngrams: np.ndarray, n_bytes: int | np.ndarray) -> np.ndarray:
    marker = _LENGTH_MARKERS[n_bytes]
    return ngrams & (marker - 1) | marker


def expand_lower_order_counts(
    ngrams: np.ndarray, counts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the longest n-grams with their counts, followed by their contributions to each lower order."""
    while len(ngrams):
        yield ngrams, counts
        has_context = ngrams >> 8 != _ROOT_CONTEXT
        ngrams, inverse_idx = np.unique(
            drop_first_byte(ngrams[has_context]), return_inverse=True
        )
        counts = np.bincount(inverse_idx, counts[has_context]).astype(np.int64)


class ContextTree:
    """PPM contexts for one language, with the cost in bits of each byte and of the escape in every context.

    A context's escape count equals its number of distinct bytes. After an escape, those bytes are excluded
    from the lower-order context. Since the model is static, the excluded probability mass is precomputed
    and included in the escape cost. The probabilities given any context sum to 1.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray) -> None:
        """``ngrams`` must be distinct and include the lower-order suffix of every n-gram that has a context."""
        order = np.argsort(ngrams)
        self._grams = ngrams[order]
        counts = counts[order].astype(np.float64)
        self._contexts, context_idx, n_distinct = np.unique(
            self._grams >> 8, return_inverse=True, return_counts=True
        )
        totals = np.bincount(context_idx, counts) + n_distinct
        self._byte_bits = np.log2(totals[context_idx] / counts)

        non_root_idx = np.flatnonzero(self._grams >> 8 != _ROOT_CONTEXT)
        backoff_idx = np.searchsorted(
            self._grams, drop_first_byte(self._grams[non_root_idx])
        )
        excluded_mass = np.bincount(
            context_idx[non_root_idx],
            (counts / totals[context_idx])[backoff_idx],
            len(totals),
        )
        excluded_mass = np.where(
            self._contexts == _ROOT_CONTEXT,
            np.minimum(n_distinct, 255) / 256,
            excluded_mass,
        )
        self._escape_bits = np.log2(totals / n_distinct) + np.log2(1 - excluded_mass)

    def __len__(self) -> int:
        return len(self._grams)

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        while len(pending):
            ngram_idx, ngram_found = _search_sorted(self._grams, ngrams)
            bits[pending[ngram_found]] += self._byte_bits[ngram_idx[ngram_found]]
            pending = pending[~ngram_found]
            ngrams = ngrams[~ngram_found]
            context_idx, context_found = _search_sorted(self._contexts, ngrams >> 8)
            bits[pending[context_found]] += self._escape_bits[
                context_idx[context_found]
            ]
            is_unseen_byte = ngrams >> 8 == _ROOT_CONTEXT
            bits[pending[is_unseen_byte]] += 8
            pending = pending[~is_unseen_byte]
            ngrams = drop_first_byte(ngrams[~is_unseen_byte])
        return bits


def _search_sorted(
    table: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    position = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return position, table[position] == values
