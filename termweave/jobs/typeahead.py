"""Jobs that compute book suggestions and word completions for typeahead search."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.functions.query_forms import SHORT_LENGTH
from termweave.functions.ranking import saturate_rank, term_value
from termweave.jobs.corpora import (
    PLACE_AS_INT,
    SHOP_SCOPE,
    load_active_books_index,
    get_result_table,
)
from termweave.jobs.query_parsing import read_deduplicated_requests
from termweave.operators.joins import get_task_count_by_bytes
from termweave.operators.ordering import order_by_score_desc, with_row_numbers
from termweave.plans.completion import completions
from termweave.plans.search import score
from termweave.settings import DEFAULT_SETTINGS

N_SUGGESTIONS = 5
# Text ranks that differ by more than this never round to the same score.
_ROUNDING_TOLERANCE = 2e-6 / DEFAULT_SETTINGS.fts_weight


def typeahead_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the top active books for every prefix on the short-query route, sorted by prefix for lookups."""
    vectors = load_active_books_index(spark, data_dir, out_dir).vectors
    hits = (
        _prefix_leaders(vectors)
        .repartition(*get_task_count_by_bytes(vectors), "prefix")
        .selectExpr(
            "*", f"{score(DEFAULT_SETTINGS, '0D', saturate_rank('value'))} AS score"
        )
        .selectExpr(
            "prefix",
            "book_id",
            "score",
            "sum(stands_for) OVER (PARTITION BY prefix) AS n_matches",
        )
    )
    top_hits = with_row_numbers(
        hits, ["prefix"], order_by_score_desc("score", "book_id"), N_SUGGESTIONS
    )
    suggestions = top_hits.selectExpr(
        "prefix", PLACE_AS_INT, "book_id", "score", "n_matches"
    )
    return get_result_table(spark, "typeahead", out_dir).replace(
        suggestions.sortWithinPartitions("prefix", "place")
    )


def _prefix_leaders(vectors: DataFrame) -> DataFrame:
    """Select the top-k candidate books per ``prefix`` in each Arrow batch, summing their matching terms as ``value``.

    Each row holds all of a book's terms, so no shuffle is needed. ``stands_for`` holds the batch's match
    count for the prefix on the top-ranked book, and zero on the others.
    """
    top_k = N_SUGGESTIONS
    tolerance = _ROUNDING_TOLERANCE
    prefix_lengths = range(1, SHORT_LENGTH)

    def select_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = batch["terms"].flatten().dictionary_encode()
            values = batch["values"].flatten().to_numpy()
            term_book_ids = (
                batch["row_key"].take(pc.list_parent_indices(batch["terms"])).to_numpy()
            )
            term_ids = terms.indices.to_numpy()
            for length in prefix_lengths:
                eligible_idx = np.flatnonzero(
                    pc.utf8_length(terms.dictionary).to_numpy()[term_ids] >= length
                )
                if not len(eligible_idx):
                    continue
                prefixes = pc.utf8_slice_codeunits(
                    terms.dictionary, 0, length
                ).dictionary_encode()
                prefix_id = prefixes.indices.to_numpy()[term_ids[eligible_idx]]
                book_id = term_book_ids[eligible_idx]
                # Search vectors are sorted by term, so terms with the same book and prefix are contiguous.
                run_starts = np.flatnonzero(
                    np.r_[
                        True,
                        (prefix_id[1:] != prefix_id[:-1])
                        | (book_id[1:] != book_id[:-1]),
                    ]
                )
                prefix_id = prefix_id[run_starts]
                book_id = book_id[run_starts]
                value = np.add.reduceat(values[eligible_idx], run_starts)
                order = np.lexsort((book_id, -value, prefix_id))
                prefix_id = prefix_id[order]
                book_id = book_id[order]
                value = value[order]
                row_idx = np.arange(len(order))
                prefix_counts = np.bincount(prefix_id)
                rank = value / (value + 1)
                group_start = (np.cumsum(prefix_counts) - prefix_counts)[prefix_id]
                group_size = prefix_counts[prefix_id]
                tie_start = np.maximum.accumulate(
                    np.where(np.diff(value, prepend=-1) != 0, row_idx, group_start)
                )
                mask = (
                    rank
                    >= rank[group_start + np.minimum(group_size, top_k) - 1] - tolerance
                ) & (row_idx - tie_start < top_k)
                columns = (
                    prefixes.dictionary.take(prefix_id[mask]),
                    book_id[mask],
                    value[mask],
                    (group_size * (row_idx == group_start))[mask],
                )
                yield pa.record_batch(
                    list(columns), names=["prefix", "book_id", "value", "stands_for"]
                )

    weighted_terms = vectors.selectExpr(
        "row_key",
        "map_keys(search_vector) AS terms",
        f"transform(map_values(search_vector), codes -> {term_value('codes')}) AS `values`",
    )
    return weighted_terms.mapInArrow(
        select_candidates,
        "prefix string, book_id bigint, value double, stands_for bigint",
    )


def complete_words(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Autocomplete each logged request's last word, ranking by document frequency in its shop's active books."""
    requests = read_deduplicated_requests(spark, data_dir, "shop_id", "query_text")
    suggestions = completions(
        load_active_books_index(spark, data_dir, out_dir),
        requests,
        N_SUGGESTIONS,
        scope=SHOP_SCOPE,
    )
    return suggestions.selectExpr(
        "request_id", "prefix", PLACE_AS_INT, "completion", "n_rows AS n_books"
    )


JOBS = (typeahead_table, complete_words)
