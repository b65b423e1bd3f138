"""Compute similarity only for the full-text hits whose position on a hybrid page depends on it.

The similarity of a row with n trigrams to a query with m is at most m / n, and is below the threshold unless the
row is a fuzzy match. Hits are scored in order of that upper bound, in two passes: first enough to fill the page
twice, then all whose bound still reaches the resulting page cutoff (after Fagin, Lotem and Naor, 2003).
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions.sql import Sql, double
from termweave.functions.trigrams import trigram_set
from termweave.operators.batch import QueryBatch
from termweave.operators.fuzzy import with_similarity
from termweave.operators.index import Index
from termweave.operators.ordering import (
    MAX_PARTIAL_LIMIT,
    order_by,
    score_sort_key,
    with_row_numbers,
)
from termweave.settings import Settings
from termweave.sources.workspace import materialize

CANDIDATES_PER_RESULT = 2
MAX_DEPTH = MAX_PARTIAL_LIMIT // CANDIDATES_PER_RESULT


def with_similarity_upper_bound(
    hits: DataFrame, index: Index, batch: QueryBatch, threshold: float
) -> DataFrame:
    """Replace ``similarity``, set only for fuzzy matches, with ``is_similar`` and an upper bound, ``ceiling``."""
    query_size = f"size({trigram_set('trigram_text')}) AS n_asked"
    hits_with_sizes = batch.with_both_sides(
        hits, index.sizes.select("row_key", "n_trigrams"), query_size
    )
    upper_bound = f"coalesce(similarity, least(n_asked / greatest(n_trigrams, 1), {double(threshold)}))"
    other_columns = [column for column in hits.columns if column != "similarity"]
    return hits_with_sizes.selectExpr(
        *other_columns,
        "similarity IS NOT NULL AS is_similar",
        f"{upper_bound} AS ceiling",
    )


def score_top_candidates(
    hits: DataFrame,
    n_hits: int,
    depth: int,
    index: Index,
    batch: QueryBatch,
    settings: Settings,
    score: Callable[[Sql], Sql],
) -> DataFrame:
    """Add ``similarity`` to the hits that can rank in the top ``depth``; ``score`` maps a similarity to a hit's score.

    Fuzzy matches are always kept. The remaining hits of each search are collapsed into one placeholder row
    that ranks after the page and holds their count in ``stands_for``.
    """
    hits = hits.selectExpr(
        "* EXCEPT (ceiling)", f"{score_sort_key(score('ceiling'), 'row_key')} AS reach"
    )
    n_candidates = CANDIDATES_PER_RESULT * depth
    first_pass = with_row_numbers(
        hits, ["search_no"], [order_by("reach")], n_candidates
    ).drop("place")
    first_pass = materialize(
        with_similarity(
            first_pass,
            min(n_hits, batch.n_requests * n_candidates),
            index,
            batch,
            settings,
        )
    )
    cutoffs = first_pass.groupBy("search_no").agg(
        F.expr("max(reach) AS last_measured"),
        F.expr(
            f"get(sort_array(collect_list({score_sort_key(score('similarity'), 'row_key')})), {depth - 1}) AS last"
        ),
    )
    remaining = batch.with_facts(hits, n_hits, cutoffs).where("reach > last_measured")
    is_candidate = "NOT is_similar AND reach <= last"
    second_pass = with_similarity(
        remaining.where(is_candidate).select(hits.columns),
        n_hits,
        index,
        batch,
        settings,
    )
    pruned = (
        remaining.where(f"NOT ({is_candidate})")
        .groupBy("search_no", F.expr("if(is_similar, row_key, NULL)"))
        .agg(
            *map(
                F.expr,
                (
                    "max(row_key) AS row_key",
                    "min(text_rank) AS text_rank",
                    "sum(stands_for) AS stands_for",
                ),
            )
        )
    )
    merged = first_pass.unionByName(second_pass).unionByName(
        pruned, allowMissingColumns=True
    )
    return merged.select(
        "search_no", "row_key", "text_rank", "stands_for", "similarity"
    )
