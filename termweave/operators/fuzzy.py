"""Typo-tolerant matching by trigram overlap."""

from pyspark.sql import DataFrame

from termweave.functions import trigrams
from termweave.functions.sql import double, force_eager_eval, string_literals
from termweave.operators.batch import QueryBatch
from termweave.operators.index import IndexBacking, Index
from termweave.operators.joins import broadcast_if_few
from termweave.operators.scoped_overlaps import (
    compute_broadcast_overlaps,
    compute_scoped_overlaps,
)
from termweave.operators.trigram_lookup import (
    OverlapRequirement,
    get_query_trigram_sets,
    is_dense_batch,
    overlaps,
)
from termweave.settings import Settings
from termweave.sources.workspace import materialize_with_metrics

# Once long queries total this many characters, materialized texts without stored entries are scanned in place.
MIN_PASSAGE_CHARACTERS = 10_000


def find_fuzzy_hits(index: Index, batch: QueryBatch, settings: Settings) -> DataFrame:
    """Return ``search_no``, ``row_key`` and ``similarity`` for every pair that reaches the threshold.

    Plain similarity is derived from the count of shared index entries. For the word similarity functions, and for
    dense batches, which count only their rarer trigrams, that count only gives an upper bound, so
    the pairs that could reach the threshold are then scored exactly. A large batch of scoped searches would read
    nearly all entries in those scopes, so it counts overlaps against the much smaller texts instead. The same goes
    for many long queries when the entries would first have to be derived from the texts.
    """
    threshold = settings.trigram_threshold
    is_plain_similarity = settings.trigram_function == "similarity"
    if batch.is_tiled:
        requirement = OverlapRequirement(threshold, is_plain_similarity)
        overlap_counts = compute_scoped_overlaps(index.texts, batch, requirement)
    elif _should_scan_texts(index, batch):
        requirement = OverlapRequirement(threshold, is_plain_similarity)
        overlap_counts = compute_broadcast_overlaps(index.texts, batch, requirement)
    else:
        requirement = OverlapRequirement(
            threshold,
            is_plain_similarity,
            index.trigram_order() if is_dense_batch(batch) else None,
        )
        overlap_counts = index.looked_up(
            lambda stored_index: overlaps(
                _read_trigram_entries(stored_index, batch, requirement),
                batch,
                requirement,
            )
        )
    candidates = index.admitted(overlap_counts)
    if is_plain_similarity and not requirement.order:
        return _similarity_from_counts(candidates, threshold)
    pairs, metrics = materialize_with_metrics(
        candidates.select("search_no", "row_key"), n_pairs="count(*)"
    )
    scored_pairs = with_similarity(
        pairs, metrics["n_pairs"], index, batch, settings, at_least=threshold
    )
    return scored_pairs.where(f"similarity >= {double(threshold)}")


def _should_scan_texts(index: Index, batch: QueryBatch) -> bool:
    has_long_queries = (
        min(batch.n_long_characters, batch.n_characters) >= MIN_PASSAGE_CHARACTERS
    )
    return (
        has_long_queries
        and batch.is_small
        and not batch.scope
        and index.backing is IndexBacking.COLUMNS
    )


def _read_trigram_entries(
    index: Index, batch: QueryBatch, requirement: OverlapRequirement
) -> DataFrame:
    """Return the trigram entries. For a tiny batch, read only the pages that contain its trigrams."""
    columns = ("row_key", *index.layer, *batch.scope_of(), "trigram", "n_trigrams")
    if requirement.order:
        return index.positional_entries().selectExpr(*columns, "n_commoner")
    entries = index.trigrams.selectExpr(*columns)
    if not (index.backing is IndexBacking.SORTED_ENTRIES and batch.is_tiny):
        return entries
    query_trigrams = sorted(
        {
            trigram
            for search in get_query_trigram_sets(batch).collect()
            for trigram in search.trigrams
        }
    )
    return entries.where(
        f"trigram IN ({string_literals(query_trigrams)})" if query_trigrams else "false"
    )


def find_similar_entries(
    entries: DataFrame, batch: QueryBatch, threshold: float
) -> DataFrame:
    """Return ``search_no``, the trigram set's key columns and ``similarity`` for pairs that reach the threshold."""
    return _similarity_from_counts(
        overlaps(entries, batch, OverlapRequirement(threshold)), threshold
    )


def _similarity_from_counts(overlap_counts: DataFrame, threshold: float) -> DataFrame:
    similarity = trigrams.jaccard("n_shared", "n_trigrams", "n_asked")
    scored_pairs = overlap_counts.selectExpr(
        "* EXCEPT (n_shared, n_trigrams, n_asked)", f"{similarity} AS similarity"
    )
    return scored_pairs.where(f"similarity >= {double(threshold)}")


def with_similarity(
    pairs: DataFrame,
    n_pairs: int,
    index: Index,
    batch: QueryBatch,
    settings: Settings,
    at_least: float = 0,
) -> DataFrame:
    """Add ``similarity`` to at most ``n_pairs`` pairs of ``search_no`` and ``row_key``.

    Values below ``at_least`` may be reported as 0, which lets word similarity skip the search for the best extent.
    """
    row_keys = broadcast_if_few(pairs.select("row_key").distinct(), n_pairs)
    row_set = force_eager_eval(
        trigrams.hash_trigrams(trigrams.trigram_list("search_text"))
    )
    texts = index.partners(
        pairs, n_pairs, lambda stored_index: stored_index.texts
    ).join(row_keys, "row_key", "left_semi")
    rows = texts.selectExpr("row_key", f"{row_set} AS row_set")
    query_trigrams = trigrams.trigram_list("trigram_text")
    query_exprs = (
        f"{query_trigrams} AS asked_list",
        f"{trigrams.hash_trigrams(query_trigrams)} AS asked_set",
    )
    if settings.trigram_function == "similarity":
        similarity = trigrams.set_similarity("row_set", "asked_set")
    else:
        extent_similarity = trigrams.best_extent_similarity(
            "row_set",
            "asked_list",
            settings.trigram_function == "strict_word_similarity",
        )
        min_overlap = f"greatest({trigrams.min_overlap_for_fraction('size(row_set)', at_least)}, 1)"
        similarity = f"if({trigrams.intersection_size('row_set', 'asked_set')} >= {min_overlap}, {extent_similarity}, 0D)"
    joined = batch.with_both_sides(
        broadcast_if_few(pairs, n_pairs), rows, *query_exprs, n_pairs=n_pairs
    )
    return joined.selectExpr(*pairs.columns, f"{similarity} AS similarity")
