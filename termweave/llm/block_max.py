"""Exact nearest-neighbour search by cosine similarity, using a block-max inverted index (Ding and Suel, 2011).

Examples are numbered and split into blocks. A term's postings are stored as one run per block, along with
the run's maximum weight. Summing those maxima gives an upper bound on every score in a block. A query first
scores the blocks with the highest bounds, then only those whose bound reaches the k-th best score so far.

Queries are processed in batches. Long runs are stored as dense, zero-filled rows, so one matrix product
scores a block's long runs for all the queries that need that block.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from termweave.llm.tasks import concat_ranges, lengths_to_offsets, iter_bounded_slices

# Scores are rounded before comparison so that floating-point summation order never breaks a tie.
SCORE_DECIMALS = 12

_N_INITIAL_BLOCKS = 4
# A run is stored densely if it covers more than 1 / _FILLED_FROM of its block's examples.
_FILLED_FROM = 12
_CELLS_PER_CHUNK = 2**19
_POSTINGS_PER_CHUNK = 2**14


class Entries(NamedTuple):
    """Sparse vectors in coordinate (COO) format: parallel arrays sorted by vector ID (``owners``)."""

    owners: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def only(self, selector: np.ndarray | slice) -> "Entries":
        """Return the entries selected by a boolean mask, index array or slice."""
        return Entries(*(column[selector] for column in self))


class BlockMaxIndex:
    """Block-max inverted index over example vectors with positive weights and term IDs below ``n_terms``."""

    def __init__(self, examples: Entries, n_terms: int, block_size: int = 256) -> None:
        example_ids, terms, weights = examples
        doc_freqs = np.bincount(terms, minlength=n_terms)
        # Cluster examples by the term that contributes most to their inner products, which tightens the bounds.
        impact_order = np.argsort(-(weights**2) * doc_freqs[terms])
        unique_ids, top_term_idx = np.unique(
            example_ids[impact_order], return_index=True
        )
        layout = np.lexsort((top_term_idx, terms[impact_order[top_term_idx]]))
        self._examples = unique_ids[layout]
        self._block_size = block_size
        self._n_blocks = max(-(-len(unique_ids) // block_size), 1)
        positions = np.argsort(layout).astype(np.int32)[
            np.searchsorted(unique_ids, example_ids)
        ]

        run_keys = terms.astype(np.int64) * self._n_blocks + positions // block_size
        order = np.argsort(run_keys)
        postings = Entries(positions, terms, weights).only(order)
        run_keys, run_lengths = np.unique(run_keys[order], return_counts=True)
        is_dense_run = run_lengths > max(block_size // _FILLED_FROM, 1)
        is_dense_posting = np.repeat(is_dense_run, run_lengths)
        self._fill(postings.only(is_dense_posting), n_terms)

        self._places, _, self._weights = postings.only(~is_dense_posting)
        self._run_offsets = lengths_to_offsets(run_lengths[~is_dense_run]).astype(
            np.int32
        )
        self._run_blocks = (run_keys[~is_dense_run] % self._n_blocks).astype(
            np.min_scalar_type(self._n_blocks)
        )
        self._run_maxima = np.maximum.reduceat(self._weights, self._run_offsets[:-1])
        self._first_runs = np.searchsorted(
            run_keys[~is_dense_run], np.arange(n_terms + 1) * self._n_blocks
        )

    def _fill(self, postings: Entries, n_terms: int) -> None:
        """Assign a column to each term with a long run, and build a dense matrix per block with a row per long run."""
        terms, posting_columns = np.unique(postings.terms, return_inverse=True)
        self._columns = np.full(n_terms, -1, np.int32)
        self._columns[terms] = np.arange(len(terms))
        self._filled, self._filled_maxima = [], np.zeros((len(terms), self._n_blocks))
        blocks, positions = np.divmod(postings.owners, self._block_size)
        for block in range(self._n_blocks):
            posting_idx = np.flatnonzero(blocks == block)
            columns, rows = np.unique(posting_columns[posting_idx], return_inverse=True)
            dense_block = np.zeros((len(columns), self._block_size))
            dense_block[rows, positions[posting_idx]] = postings.weights[posting_idx]
            self._filled.append((columns, dense_block))
            self._filled_maxima[columns, block] = dense_block.max(axis=1)

    def nearest(
        self, queries: Entries, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find up to ``k`` examples per query with the highest positive inner product, breaking ties by lowest ID.

        Returns parallel arrays of query IDs, example IDs and scores, sorted by query and then by descending score.
        """
        batch_size = max(_CELLS_PER_CHUNK // (self._n_blocks * self._block_size), 1)
        results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for start in range(0, queries.owners.max(initial=-1) + 1, batch_size):
            batch = queries.only(
                slice(*np.searchsorted(queries.owners, [start, start + batch_size]))
            )
            query_ids, example_ids, scores = self._best(
                self.scores(batch._replace(owners=batch.owners - start), k), k
            )
            results.append((query_ids + start, example_ids, scores))
        return tuple(map(np.concatenate, zip(*results)))

    def scores(self, queries: Entries, k: int) -> np.ndarray:
        """Compute a row of inner products per query, leaving zeros in blocks that cannot contain a top-``k`` result."""
        n_queries = queries.owners.max(initial=0) + 1
        query_ids, terms, weights = queries.only(self._columns[queries.terms] >= 0)
        dense_queries = np.zeros((len(self._filled_maxima), n_queries))
        dense_queries[self._columns[terms], query_ids] = weights
        query_ids, terms, weights = queries
        n_runs = self._first_runs[terms + 1] - self._first_runs[terms]
        runs = concat_ranges(self._first_runs[terms], n_runs)
        run_query_ids = np.repeat(query_ids, n_runs)
        query_weights = np.repeat(weights, n_runs)
        cells = run_query_ids * self._n_blocks + self._run_blocks[runs]
        upper_bounds = dense_queries.T @ self._filled_maxima
        np.add.at(
            upper_bounds.reshape(-1), cells, query_weights * self._run_maxima[runs]
        )
        scores = np.zeros((n_queries, self._n_blocks * self._block_size))

        def score_blocks(should_score: np.ndarray) -> None:
            for block in np.flatnonzero(should_score.any(axis=0)):
                query_mask = should_score[:, block]
                block_slice = slice(
                    block * self._block_size, (block + 1) * self._block_size
                )
                columns, dense_block = self._filled[block]
                scores[query_mask, block_slice] = (
                    dense_queries[columns].compress(query_mask, axis=1).T @ dense_block
                )
            run_idx = np.flatnonzero(should_score.reshape(-1)[cells])
            for score_idx, products in self._products(
                run_query_ids[run_idx] * scores.shape[1],
                runs[run_idx],
                query_weights[run_idx],
            ):
                np.add.at(scores.reshape(-1), score_idx, products)

        is_initial_block = np.argsort(np.argsort(-upper_bounds)) < _N_INITIAL_BLOCKS
        score_blocks(is_initial_block)
        score_blocks(~is_initial_block & (upper_bounds > self._below_kth(scores, k)))
        return scores

    def _products(
        self, row_offsets: np.ndarray, runs: np.ndarray, query_weights: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield, in chunks, the flat score-matrix indices and score contributions of the postings in ``runs``."""
        starts = self._run_offsets[runs]
        lengths = self._run_offsets[runs + 1] - starts
        for chunk in iter_bounded_slices(
            lengths_to_offsets(lengths), _POSTINGS_PER_CHUNK
        ):
            postings = concat_ranges(starts[chunk], lengths[chunk])
            score_idx = (
                np.repeat(row_offsets[chunk], lengths[chunk]) + self._places[postings]
            )
            yield score_idx, np.repeat(
                query_weights[chunk], lengths[chunk]
            ) * self._weights[postings]

    def _best(
        self, scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        query_ids, positions = np.nonzero(scores > self._below_kth(scores, k))
        example_ids = self._examples[positions]
        rounded_scores = scores[query_ids, positions].round(SCORE_DECIMALS)
        order = np.lexsort((example_ids, -rounded_scores, query_ids))
        top_k_idx = order[
            np.arange(len(order)) - np.searchsorted(query_ids, query_ids) < k
        ]
        return query_ids[top_k_idx], example_ids[top_k_idx], rounded_scores[top_k_idx]

    def _below_kth(self, scores: np.ndarray, k: int) -> np.ndarray:
        """Return a per-row pruning threshold below every positive score that rounds to at least the k-th highest.

        The maxima across blocks at each in-block position belong to distinct examples, so they suffice for small k.
        """
        if 4 * k <= self._block_size:
            scores = scores.reshape(len(scores), self._n_blocks, -1).max(axis=1)
        kth_idx = max(scores.shape[1] - k, 0)
        return np.maximum(
            np.partition(scores, kth_idx)[:, kth_idx, None] - 2 * 10.0**-SCORE_DECIMALS,
            0,
        )
