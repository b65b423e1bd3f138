"""Match a batch of searches against the term entries in each search's scope.

A join would shuffle every entry of a common term once per search. Instead, probes and whole search vectors are
co-partitioned into tiles (see ``tiles``), and each tile emits only pairs that may match and can reach a result page.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from termweave.functions.ranking import term_value
from termweave.functions.sql import Sql
from termweave.operators import tiles
from termweave.operators.index import Index
from termweave.operators.joins import salt_expr
from termweave.operators.probes import Probes

_SEARCH_COLUMNS = ("depth", "is_certain", "conjunctive")
_PROBE_COLUMNS = (
    "truth",
    "bits",
    "completion_bits",
    "own_part",
    "completion_part",
    "prefix_is_unnamed",
    "is_required",
)
_RESULT_COLUMN_DEFAULTS = {
    "may_complete": "false",
    "n_found": "0L",
    "frequency": "0D",
    "stands_for": "0L",
}
_PROBE_SIZE = "10"


@dataclass(frozen=True)
class EarlyPruning:
    """Top-k pruning settings for pairs that can be ranked from their term entries alone.

    A pair that is certain to be outranked by ``depth`` competing rows is counted but not emitted.

    Attributes:
        depth: SQL expression for k, evaluated on a probe; null disables pruning for that search.
        slack: ranks that differ by more than this never get the same score.
        is_saturated: whether a frequency f is ranked as f / (f + 1).
        is_rival: predicate on the table's columns that selects the competing rows; None means all rows.
    """

    depth: Sql = "NULL"
    slack: float = 0.0
    is_saturated: bool = False
    is_rival: Sql | None = None


def find_scoped_pairs(
    index: Index, probes: Probes, weights: Sequence[float] | None, pruning: EarlyPruning
) -> DataFrame:
    """Return the candidate (search, row) pairs left after pruning. The sum of ``stands_for`` includes pruned pairs."""
    batch = probes.batch
    scope = probes.batch.scope_of()
    vectors = index.admitted(index.vectors)
    is_competitor = "true"
    if pruning.is_rival:
        competitors = (
            index.keyed_rows("*")
            .where(pruning.is_rival)
            .selectExpr("row_key", "true AS _is_rival")
            .distinct()
        )
        vectors = vectors.join(competitors.hint("merge"), "row_key", "left")
        is_competitor = "_is_rival IS NOT NULL"
    terms = "map_keys(search_vector)"
    values = f"transform(map_values(search_vector), codes -> {term_value('codes', weights) if weights else '0D'})"
    if batch.n_unanchored:
        terms = f"array_append({terms}, '')"
        values = f"array_append({values}, 0D)"
    else:
        vectors = vectors.where("size(search_vector) > 0")
    # Terms never contain spaces, and a single delimited string is far smaller to shuffle than an array of strings.
    payload = {
        "terms": f"array_join({terms}, ' ')",
        "term_values": values,
        "is_rival": is_competitor,
    }
    payload_exprs = (f"{expr} AS {name}" for name, expr in payload.items())
    row_df = vectors.selectExpr(
        "row_key AS id", *scope, "1 + size(search_vector) AS size", *payload_exprs
    )
    row_side = tiles.JoinSide(row_df, "size", list(payload))
    probe_columns = (*_SEARCH_COLUMNS, *_PROBE_COLUMNS, "wanted")
    top_k_expr = f"coalesce(bigint({pruning.depth}), 0) AS n_places"
    probe_df = probes.rows.selectExpr(
        "search_no AS id", *batch.scope_keys, *probe_columns, top_k_expr
    )
    result_exprs = (
        f"{default} AS {name}" for name, default in _RESULT_COLUMN_DEFAULTS.items()
    )
    search_exprs = "bigint(NULL) AS depth", "true AS is_certain", "true AS conjunctive"
    schema = vectors.selectExpr(
        "0L AS search_no", *search_exprs, "row_key", *result_exprs
    ).schema
    search_side = tiles.JoinSide(probe_df, _PROBE_SIZE, (*probe_columns, "n_places"))
    pairs = tiles.in_tiles(
        search_side,
        row_side,
        batch.scope_keys,
        _make_tile_matcher(pruning),
        schema,
        mixed=True,
    )
    return pairs.selectExpr("*", f"{salt_expr(index.rows, 'row_key')} AS share")


def _make_tile_matcher(pruning: EarlyPruning) -> tiles.TileFunction:
    """Build the function that matches probes against search vectors within one tile."""
    slack = pruning.slack
    is_saturated = pruning.is_saturated
    chunk_size = tiles.MEETINGS_PER_STEP

    def find_run_starts(values: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.diff(values, prepend=-1))

    def explode_ranges(
        ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand each range [start, end) into parallel arrays of its repeated ID and the integers it contains."""
        lengths = ends - starts
        return ids.repeat(lengths), np.arange(lengths.sum()) + (
            ends - np.cumsum(lengths)
        ).repeat(lengths)

    def encode_sort_keys(probes: pa.Table, entries: pa.Table) -> list[np.ndarray]:
        """Return integer (scope, term) sort keys for the entries, the probe terms and their prefix upper bounds."""
        probe_terms = probes["wanted"].combine_chunks()
        upper_bounds = pc.binary_join_element_wise(
            probe_terms, *pa.array([chr(sys.maxunicode), ""], probe_terms.type)
        )
        terms = pa.concat_arrays(
            [*entries["term"].chunks, probe_terms, upper_bounds]
        ).dictionary_encode()
        ranks = (
            pc.rank(terms.dictionary)
            .to_numpy()
            .astype(np.int64)[terms.indices.to_numpy()]
        )
        scopes = np.concatenate(
            [side["scope_no"].to_numpy() for side in (entries, probes, probes)]
        )
        return np.split(
            (scopes - scopes.min()) * len(terms) + ranks,
            [len(entries), len(entries) + len(probes)],
        )

    def iter_candidates(
        probes: pa.Table, entries: pa.Table, n_rows: int
    ) -> Iterator[list[np.ndarray]]:
        """Yield the search, row, ``may_complete``, ``n_found`` and ``frequency`` of candidate pairs in chunks."""
        probes = probes.sort_by("number")
        entry_keys, probe_keys, upper_keys = encode_sort_keys(probes, entries)
        row_ids = entries["number"].to_numpy()
        order = np.lexsort((row_ids, entry_keys))
        entry_keys, row_ids, values = (
            entry_keys[order],
            row_ids[order],
            entries["value"].to_numpy()[order],
        )
        (
            truth,
            bits,
            completion_bits,
            own_part,
            completion_part,
            is_unnamed,
            is_required,
        ) = (probes[name].to_numpy() for name in _PROBE_COLUMNS)
        start, exact_end, end = (
            np.searchsorted(entry_keys, *bound)
            for bound in ([probe_keys], [probe_keys, "right"], [upper_keys])
        )
        # Each probe reads two ranges of entries: exact matches of its term, and prefix completions.
        starts, ends, range_bits, contributions, may_complete = (
            np.column_stack(pair).ravel()
            for pair in (
                (start, exact_end),
                (exact_end, np.where(completion_bits, end, exact_end)),
                (bits | completion_bits, completion_bits),
                (own_part, completion_part),
                (is_unnamed, np.ones_like(is_unnamed)),
            )
        )
        search_ids = probes["number"].to_numpy().astype(np.int64).repeat(2)
        truth_tables = truth.repeat(2)
        weights = np.where(probes["conjunctive"].to_numpy().repeat(2), 0, contributions)
        # Only rows with a search's rarest required term can match, so look those up instead of scanning longer lists.
        required_lengths = np.where(is_required, end - start, len(entry_keys))
        rarest = np.lexsort((required_lengths, search_ids[::2]))[
            find_run_starts(search_ids[::2])
        ][search_ids]
        use_lookup = ends - starts > required_lengths[rarest]
        scan_starts, scan_ends = np.where(
            use_lookup, (start[rarest], end[rarest]), (starts, ends)
        )
        forward_index = np.sort(
            row_ids.astype(np.int64) * len(entry_keys) + np.arange(len(entry_keys))
        )
        chunk_ids = (
            np.cumsum(np.bincount(search_ids, scan_ends - scan_starts)) // chunk_size
        )[search_ids]
        for low, high in pairwise([*find_run_starts(chunk_ids), len(chunk_ids)]):
            range_ids, hits = explode_ranges(
                np.arange(low, high), scan_starts[low:high], scan_ends[low:high]
            )
            is_lookup = use_lookup[range_ids]
            lookup_ranges, row = np.divmod(
                np.unique(range_ids[is_lookup] * n_rows + row_ids[hits[is_lookup]]),
                n_rows,
            )
            bounds = (
                np.searchsorted(
                    forward_index, row * len(entry_keys) + bound[lookup_ranges]
                )
                for bound in (starts, ends)
            )
            hit_ranges, positions = explode_ranges(lookup_ranges, *bounds)
            lookup_hits = hit_ranges, forward_index[positions] % len(entry_keys)
            range_ids, hits = (
                np.concatenate([scanned[~is_lookup], extra])
                for scanned, extra in zip((range_ids, hits), lookup_hits)
            )
            pair_keys = search_ids[range_ids] * n_rows + row_ids[hits]
            order = np.lexsort((range_ids, pair_keys))
            range_ids, hits, pair_starts = (
                range_ids[order],
                hits[order],
                find_run_starts(pair_keys[order]),
            )
            is_match = (
                truth_tables[range_ids[pair_starts]]
                >> np.bitwise_or.reduceat(range_bits[range_ids], pair_starts)
                & 1
            ).astype(bool)
            yield [
                search_ids[range_ids[pair_starts[is_match]]],
                row_ids[hits[pair_starts[is_match]]],
                np.logical_or.reduceat(may_complete[range_ids], pair_starts)[is_match],
                np.add.reduceat(
                    contributions[range_ids] > 0, pair_starts, dtype=np.int64
                )[is_match],
                np.add.reduceat(values[hits] * weights[range_ids], pair_starts)[
                    is_match
                ],
            ]

    def prune_top_k(
        search: np.ndarray,
        frequency: np.ndarray,
        is_competitor: np.ndarray,
        depth: np.ndarray,
    ) -> np.ndarray:
        """Return ``stands_for`` for pairs sorted by search, descending frequency and row.

        Pruned pairs get 0 and retained pairs 1. The top pair of each search also carries the count of pruned pairs.
        """
        rank = frequency / (frequency + 1) if is_saturated else frequency
        position = np.arange(len(search))
        group_start = np.maximum.accumulate(
            np.where(np.diff(search, prepend=-1), position, 0)
        )
        tie_start = np.maximum.accumulate(
            np.where(np.diff(frequency, prepend=-1), position, group_start)
        )
        n_before = np.cumsum(is_competitor) - is_competitor
        group_ids = np.cumsum(position == group_start) - 1
        is_kth = is_competitor & (n_before - n_before[group_start] == depth - 1)
        cutoffs = np.full(group_ids[-1] + 1, -np.inf)
        cutoffs[group_ids[is_kth]] = rank[is_kth] - slack
        keep = (rank >= cutoffs[group_ids]) & (n_before - n_before[tie_start] < depth)
        return (
            keep
            + (position == group_start)
            * np.bincount(group_ids[~keep], minlength=len(cutoffs))[group_ids]
        )

    def match_tile(probes: pa.Table, vectors: pa.Table) -> pa.Table:
        searches, rows = (
            side.take(np.unique(side["number"].to_numpy(), return_index=True)[1])
            for side in (probes, vectors.select(["id", "number", "is_rival"]))
        )
        is_competitor = rows["is_rival"].to_numpy()
        values = vectors["term_values"].combine_chunks()
        terms = pc.split_pattern(vectors["terms"].combine_chunks(), " ")
        parent_rows = vectors.select(["scope_no", "number"]).take(
            pc.list_parent_indices(values)
        )
        entries = parent_rows.append_column("term", terms.flatten()).append_column(
            "value", values.flatten()
        )
        depth, is_certain, conjunctive = (
            searches[name].to_numpy() for name in ("n_places", *_SEARCH_COLUMNS[1:])
        )
        chunks = [
            [
                np.zeros(0, dtype)
                for dtype in (np.int64, np.int64, bool, np.int64, float, np.int64)
            ]
        ]
        for candidates in (
            iter_candidates(probes, entries, len(rows))
            if len(probes) and len(entries)
            else ()
        ):
            search, row, _, n_found, frequency = candidates
            pair_counts = np.ones(len(search), np.int64)
            ranked = np.flatnonzero(
                (depth[search] > 0)
                & is_certain[search]
                & (~conjunctive[search] | (n_found < 2))
            )
            if len(ranked):
                ranked = ranked[np.lexsort((-frequency[ranked], search[ranked]))]
                search_ids = search[ranked]
                pair_counts[ranked] = prune_top_k(
                    search_ids,
                    frequency[ranked],
                    is_competitor[row[ranked]],
                    depth[search_ids],
                )
            chunks.append(
                [column[pair_counts > 0] for column in (*candidates, pair_counts)]
            )
        search, row, *stats = map(np.concatenate, zip(*chunks))
        columns = [
            *searches.select(["id", *_SEARCH_COLUMNS]).take(search).columns,
            rows["id"].take(row),
            *stats,
        ]
        return pa.table(
            columns,
            names=["search_no", *_SEARCH_COLUMNS, "row_key", *_RESULT_COLUMN_DEFAULTS],
        )

    return match_tile
