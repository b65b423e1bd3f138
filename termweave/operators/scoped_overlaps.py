"""Count the trigram overlap between a batch of searches and the rows in each search's scope.

A join on trigrams would shuffle every posting, and then every pair with any trigram in common. Instead, only
the texts are shuffled into tiles (see ``tiles``), and each tile emits only the pairs with enough overlap.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from termweave.functions.trigrams import padded_words
from termweave.operators import tiles
from termweave.operators.batch import QueryBatch
from termweave.operators.trigram_lookup import OverlapRequirement

_TEXT_SIZE_EXPR = "2 + coalesce(length(text), 0) div 2"


def compute_scoped_overlaps(
    texts: DataFrame, batch: QueryBatch, requirement: OverlapRequirement
) -> DataFrame:
    """Return the (search, row) pairs whose trigram overlap meets ``requirement``.

    The columns are ``search_no``, ``row_key``, ``n_asked``, ``n_trigrams`` and the exact overlap ``n_shared``.
    """
    searches = batch.searches.selectExpr(
        "search_no AS id", *batch.scope_of("identity."), "trigram_text AS text"
    )
    rows = texts.selectExpr("row_key AS id", *batch.scope_of(), "search_text AS text")
    sides = (
        tiles.JoinSide(df, _TEXT_SIZE_EXPR, [f"{padded_words('text')} AS text"])
        for df in (searches, rows)
    )
    return tiles.in_tiles(
        *sides, batch.scope_keys, _make_tile_counter(requirement), _schema(texts)
    )


def compute_broadcast_overlaps(
    texts: DataFrame, batch: QueryBatch, requirement: OverlapRequirement
) -> DataFrame:
    """Like ``compute_scoped_overlaps``, for a small unscoped batch. Broadcasts the searches to avoid a shuffle."""
    search_df = batch.searches.selectExpr(
        "search_no AS id", f"{padded_words('trigram_text')} AS text"
    )
    searches = texts.sparkSession.sparkContext.broadcast(search_df.toArrow())
    counter = _make_tile_counter(requirement)
    chunk_size = tiles.SIZE_PER_SHARE

    def count_partition_overlaps(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            chunk_ids = np.cumsum(record_batch["size"].to_numpy()) // chunk_size
            for low, high in pairwise(
                [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(record_batch)]
            ):
                yield from counter(
                    searches.value, pa.table(record_batch[low:high])
                ).to_batches()

    rows = texts.selectExpr("row_key AS id", "search_text AS text")
    padded = rows.selectExpr(
        "id", f"{_TEXT_SIZE_EXPR} AS size", f"{padded_words('text')} AS text"
    )
    return padded.mapInArrow(count_partition_overlaps, _schema(texts))


def _schema(texts: DataFrame) -> StructType:
    count_columns = (f"0 AS {name}" for name in ("n_asked", "n_trigrams", "n_shared"))
    return texts.selectExpr(
        "0L AS search_no", "row_key", *count_columns
    ).schema.toNullable()


def _make_tile_counter(requirement: OverlapRequirement) -> tiles.TileFunction:
    threshold = requirement.threshold
    is_mutual = requirement.is_mutual
    cells_per_chunk = tiles.MEETINGS_PER_STEP

    def extract_trigrams(padded: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct trigrams, integer-encoded and sorted, and a parallel array of text indices."""
        texts = padded.to_pylist()
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(
            np.int64
        )
        is_space = code_points == ord(" ")
        starts = np.flatnonzero(~is_space[1:-1] | (is_space[:-2] & ~is_space[2:]))
        grams = (
            code_points[starts] << 42
            | code_points[starts + 1] << 21
            | code_points[starts + 2]
        )
        order = np.argsort(grams, kind="stable")
        grams = grams[order]
        text_ids = np.repeat(np.arange(len(texts)), list(map(len, texts)))[
            starts[order]
        ]
        is_first = (np.diff(grams, prepend=-1) != 0) | (
            np.diff(text_ids, prepend=-1) != 0
        )
        return grams[is_first], text_ids[is_first]

    def iter_overlaps(
        searches: pa.ChunkedArray, rows: pa.ChunkedArray
    ) -> Iterator[np.ndarray]:
        """Yield the qualifying pairs and their trigram counts in chunks.

        Rows are sorted by trigram set size, so each search is compared only with those small enough to match.
        """
        (search_grams, search_ids), (row_grams, row_ids) = extract_trigrams(
            searches
        ), extract_trigrams(rows)
        search_sizes = np.bincount(search_ids, minlength=len(searches))
        row_sizes = np.bincount(row_ids, minlength=len(rows))
        rows_by_size = np.argsort(row_sizes)
        n_eligible = np.searchsorted(
            row_sizes[rows_by_size] * threshold, search_sizes + 1e-9, "right"
        )
        postings = np.sort(
            np.searchsorted(row_grams, row_grams) * len(rows)
            + np.argsort(rows_by_size)[row_ids]
        )
        list_starts, list_ends = (
            np.searchsorted(row_grams, search_grams, side) for side in ("left", "right")
        )
        ends = np.minimum(
            np.searchsorted(postings, list_starts * len(rows) + n_eligible[search_ids]),
            list_ends,
        )
        by_search = np.argsort(search_ids, kind="stable")
        row_ranks = postings % len(rows)
        search_ids, ends, lengths = (
            search_ids[by_search],
            ends[by_search],
            (ends - list_starts)[by_search],
        )
        chunk_ids = (
            np.cumsum(np.bincount(search_ids, lengths, len(searches)) + n_eligible)
            // cells_per_chunk
        )
        offsets = np.cumsum(n_eligible) - n_eligible
        for low, high in pairwise(
            [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(searches)]
        ):
            chunk = slice(*np.searchsorted(search_ids, [low, high]))
            n_hits = lengths[chunk]
            hits = np.arange(n_hits.sum()) + np.repeat(
                ends[chunk] - np.cumsum(n_hits), n_hits
            )
            counts = np.bincount(
                np.repeat(offsets[search_ids[chunk]] - offsets[low], n_hits)
                + row_ranks[hits]
            )
            cells = np.flatnonzero(counts)
            search = np.repeat(np.arange(low, high), n_eligible[low:high])[cells]
            n_shared = counts[cells]
            row = rows_by_size[cells + offsets[low] - offsets[search]]
            denominator = (
                (search_sizes[search] + row_sizes[row]) / (1 + threshold)
                if is_mutual
                else row_sizes[row]
            )
            meets_threshold = n_shared >= denominator * threshold - 1e-9
            search = search[meets_threshold]
            row = row[meets_threshold]
            yield np.array(
                [
                    search,
                    row,
                    search_sizes[search],
                    row_sizes[row],
                    n_shared[meets_threshold],
                ],
                np.int32,
            )

    def count_overlaps(searches: pa.Table, rows: pa.Table) -> pa.Table:
        chunks = (
            iter_overlaps(searches["text"], rows["text"])
            if len(searches) and len(rows)
            else []
        )
        search, row, *counts = np.concatenate(
            [np.zeros((5, 0), np.int32), *chunks], axis=1
        )
        columns = [searches["id"].take(search), rows["id"].take(row), *counts]
        return pa.table(
            columns, names=["search_no", "row_key", "n_asked", "n_trigrams", "n_shared"]
        )

    return count_overlaps
