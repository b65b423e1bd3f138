"""Exact top-k inner-product search using the No Random Access (NRA) algorithm (Fagin, Lotem and Naor, 2003).

Each dimension has a list of candidates sorted by their value in that dimension. A query scans the list in
descending order if its own component is positive, and ascending otherwise. The scanned entries give lower and
upper bounds on every candidate's score. A candidate is pruned once its upper bound is below the k-th highest
lower bound, and a query terminates when only k remain. Exact scores are computed only for those candidates.

Early termination is data-dependent: it happens quickly when a few components dominate each vector, and only
near the end of the lists when all components are similar.
"""

from collections.abc import Iterator
from math import ceil, prod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.functions.sql import identifier, is_finite
from termweave.llm.tasks import (
    concat_ranges,
    settle,
    distribute_library,
    get_shuffle_partitions,
)
from termweave.operators.ordering import order_by_score_desc, with_row_numbers

# Cumulative fraction of each list scanned in each round. Bounds are updated after every round.
SCAN_FRACTIONS = (1 / 16, 3 / 4, 15 / 16, 63 / 64, 255 / 256, 1)

_QUERIES_PER_CHUNK = 16
_INT64_INFO = np.iinfo(np.int64)
_SORTED_LISTS_SCHEMA = (
    "id bigint, vector array<bigint>, block bigint, owners array<int>"
)


def quantize_vector(vector_col: str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``.

    Returns null if the vector is null or contains a null or non-finite component.
    """
    vector = identifier(vector_col)
    is_valid = f"forall({vector}, x -> coalesce({is_finite('double(x)')}, false))"
    return F.expr(
        f"if({is_valid}, transform({vector}, x -> floor({scale} * double(x))), NULL)"
    )


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    exclude_own: bool = True,
    block_rows: int = 4096,
) -> DataFrame:
    """Return up to ``k`` candidates with the highest inner product for each query.

    Both inputs need integer ids and integer array vectors; other columns are ignored. Returns
    ``query_id``, ``rank`` (1-based), the candidate id and ``score``. Ties are broken by ascending id.
    With ``exclude_own``, a query never matches the candidate with the same id.

    Rows with a null id, vector or component are dropped. Duplicate ids keep the lexicographically
    smallest vector. Shorter vectors are zero-padded, scores are clamped to the int64 range, and the
    result is empty if either input is empty.

    Both sides are hash-partitioned into blocks of about ``block_rows`` rows, and each candidate block is sorted
    once. Each tile (a query block paired with a candidate block) is searched independently and emits up to
    ``k`` rows per query.
    """
    if k < 1:
        raise ValueError("k must be positive")
    distribute_library(queries.sparkSession)
    (query_blocks_df, n_query_blocks), (candidate_blocks_df, n_candidate_blocks) = (
        _assign_blocks(df, id_col, vector_col, block_rows)
        for df in (queries, candidates)
    )
    sorted_lists_df = candidate_blocks_df.groupBy("block").applyInArrow(
        _with_sorted_lists, _SORTED_LISTS_SCHEMA
    )
    n_tiles = n_query_blocks * n_candidate_blocks
    n_partitions = min(n_tiles, get_shuffle_partitions(queries))
    query_tiles_expr = f"sequence(block * {n_candidate_blocks}, (block + 1) * {n_candidate_blocks} - 1)"
    candidate_tiles_expr = f"sequence(block, {n_tiles - 1}L, {n_candidate_blocks}L)"
    query_tiles, candidate_tiles = (
        df.selectExpr(f"explode({tiles_expr}) AS tile", "* EXCEPT (block)")
        .repartition(n_partitions, "tile")
        .groupBy("tile")
        for df, tiles_expr in (
            (query_blocks_df, query_tiles_expr),
            (sorted_lists_df, candidate_tiles_expr),
        )
    )

    def search_tile(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        return _search_tile(tile_queries, tile_candidates.sort_by("id"), k, exclude_own)

    tile_top_k_df = query_tiles.cogroup(candidate_tiles).applyInArrow(
        search_tile, "query_id bigint, id bigint, score bigint"
    )
    return with_row_numbers(
        tile_top_k_df, ["query_id"], order_by_score_desc("score", "id"), limit=k
    ).selectExpr(
        "query_id", "int(place) AS rank", f"id AS {identifier(id_col)}", "score"
    )


def _assign_blocks(
    df: DataFrame, id_col: str, vector_col: str, block_rows: int
) -> tuple[DataFrame, int]:
    vector_expr = f"CAST({identifier(vector_col)} AS array<bigint>) AS vector"
    vectors_df, metrics = settle(
        df.selectExpr(f"bigint({identifier(id_col)}) AS id", vector_expr)
        .where("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    n_blocks = max(-(-metrics["n_rows"] // block_rows), 1)
    return (
        vectors_df.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n_blocks))),
        n_blocks,
    )


def _with_sorted_lists(block: pa.Table) -> pa.Table:
    """Sort a block by id and add ``owners``, where row d holds the candidate index at depth d of each list."""
    block = block.sort_by("id")
    owners = argsort_by_dimension(_to_padded_matrix(block["vector"]))
    owner_lists = pa.FixedSizeListArray.from_arrays(owners.ravel(), owners.shape[1])
    return block.append_column("owners", owner_lists.cast(pa.list_(pa.int32())))


def argsort_by_dimension(vectors: np.ndarray) -> np.ndarray:
    """Return candidate indices sorted by descending component value, with one column per dimension."""
    return np.argsort(vectors, axis=0)[::-1]


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, exclude_own: bool
) -> pa.Table:
    results = [(np.zeros(0, np.int64),) * 3]
    if len(queries) and len(candidates):
        query_ids = queries["id"].to_numpy()
        candidate_ids = candidates["id"].to_numpy()
        query_vectors, candidate_vectors = _cast_to_exact_dtype(
            _to_padded_matrix(queries["vector"]),
            _to_padded_matrix(candidates["vector"]),
        )
        sorted_lists = SortedLists(
            candidate_vectors,
            _to_padded_matrix(candidates["owners"])[:, : candidate_vectors.shape[1]],
        )
        for start in range(0, len(query_ids), _QUERIES_PER_CHUNK):
            chunk = slice(start, start + _QUERIES_PER_CHUNK)
            is_eligible = (query_ids[chunk, None] != candidate_ids) | (not exclude_own)
            for query_idx, top_indices, scores, _ in sorted_lists.search(
                query_vectors[chunk], is_eligible, k
            ):
                results.append(
                    (
                        np.full(len(top_indices), query_ids[start + query_idx]),
                        candidate_ids[top_indices],
                        scores,
                    )
                )
    return pa.table(
        dict(zip(("query_id", "id", "score"), map(np.concatenate, zip(*results))))
    )


def _to_padded_matrix(arrays: pa.ChunkedArray) -> np.ndarray:
    """Convert integer arrays to a zero-padded matrix with one row per array."""
    lengths = pc.list_value_length(arrays).to_numpy()
    width = max(lengths.max(), 1)
    matrix = np.zeros((len(lengths), width), np.int64)
    matrix.flat[concat_ranges(np.arange(len(lengths)) * width, lengths)] = (
        pc.list_flatten(arrays).to_numpy()
    )
    return matrix


def _cast_to_exact_dtype(*matrices: np.ndarray) -> list[np.ndarray]:
    """Truncate matrices to their shared dimensions and cast to the fastest dtype that keeps inner products exact."""
    width = min(matrix.shape[1] for matrix in matrices)
    max_abs_score = width * prod(
        max(int(matrix.max()), -int(matrix.min()), 1) for matrix in matrices
    )
    exact_dtype = (
        np.float32
        if max_abs_score < 2**24
        else np.float64 if max_abs_score < 2**53 else object
    )
    return [matrix[:, :width].astype(exact_dtype) for matrix in matrices]


class SortedLists:
    """Per-dimension sorted lists for a candidate block, scanned lazily with results cached across queries.

    An ascending scan is equivalent to a descending scan of the negated components, so each dimension
    has two lists and all query weights are non-negative.
    """

    def __init__(self, vectors: np.ndarray, owners: np.ndarray) -> None:
        self._vectors, self._owners = vectors, owners
        self.n_entries_read = self._depth = 0
        # Lower and upper bounds on each (candidate, list) entry, cached for every completed scan round.
        self._knowledge: list[tuple[np.ndarray, np.ndarray]] = []
        _, self._last_entries = self._read(slice(-1, None))

    def search(
        self, queries: np.ndarray, is_eligible: np.ndarray, k: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, float]]:
        """Yield (query index, top-k candidate indices, scores, fraction of the lists scanned) for each query."""
        weights = np.maximum(np.hstack((queries, -queries)), 0)
        active_queries = np.arange(len(queries))
        active_candidates = np.arange(is_eligible.shape[1])
        is_viable = is_eligible
        for round_idx, scan_fraction in enumerate(SCAN_FRACTIONS):
            if len(active_candidates) > k:
                lower_bounds, upper_bounds = self._known_after(round_idx)
                active_rows = (
                    active_candidates
                    if len(active_candidates) < len(lower_bounds)
                    else slice(None)
                )
                min_scores = np.where(
                    is_viable,
                    weights[active_queries] @ lower_bounds[active_rows].T,
                    -np.inf,
                )
                threshold = np.partition(min_scores, -k, axis=1)[:, -k, None]
                is_viable = is_viable & (
                    weights[active_queries] @ upper_bounds[active_rows].T >= threshold
                )
            is_done = (np.count_nonzero(is_viable, axis=1) <= k) | (scan_fraction == 1)
            for query_idx, candidate_mask in zip(
                active_queries[is_done], is_viable[is_done]
            ):
                yield query_idx, *self._resolved(
                    queries[query_idx], active_candidates[candidate_mask], k
                ), scan_fraction
            active_queries = active_queries[~is_done]
            is_viable = is_viable[~is_done]
            keep_mask = is_viable.any(axis=0)
            if not keep_mask.all():
                active_candidates = active_candidates[keep_mask]
                is_viable = is_viable.compress(keep_mask, axis=1)

    def _known_after(self, round_idx: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper bounds on all entries after a scan round, running the scan if not cached."""
        if round_idx == len(self._knowledge):
            depth = ceil(SCAN_FRACTIONS[round_idx] * len(self._owners))
            owners, entries = self._read(slice(min(self._depth, depth - 1), depth))
            lower_bounds = (
                self._knowledge[-1][0].copy()
                if round_idx
                else np.tile(self._last_entries, (len(self._owners), 1))
            )
            np.put_along_axis(lower_bounds, owners, entries, axis=0)
            self._knowledge.append(
                (lower_bounds, np.maximum(lower_bounds, entries[-1]))
            )
            self._depth = depth
        return self._knowledge[round_idx]

    def _read(self, depths: slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate indices and entry values at the given depths of every list."""
        desc_indices = self._owners[depths]
        asc_indices = self._owners[::-1][depths]
        desc_values, asc_values = (
            np.take_along_axis(self._vectors, indices, axis=0)
            for indices in (desc_indices, asc_indices)
        )
        self.n_entries_read += 2 * desc_indices.size
        return np.hstack((desc_indices, asc_indices)), np.hstack(
            (desc_values, -asc_values)
        )

    def _resolved(
        self, query: np.ndarray, candidate_indices: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Rank the remaining candidates by exact score and return the top ``k``. Only ties leave more than ``k``."""
        scores = self._vectors[candidate_indices] @ query
        top_k = np.argsort(-scores, kind="stable")[:k]
        clamped = (
            np.clip(scores[top_k], _INT64_INFO.min, _INT64_INFO.max)
            if scores.dtype == object
            else scores[top_k]
        )
        return candidate_indices[top_k], clamped.astype(np.int64)
