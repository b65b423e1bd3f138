"""Select the blocks of a stored index that each search must read, using only the term dictionary.

All terms of a row are stored in its block, so a block's posting lists determine what its rows can match. A block
is a *candidate* if it has the terms needed for a match and the row bitmasks (``marks``) of its required terms
intersect; the rarest term thus limits which postings of the more frequent ones are used. For top-k searches, stored
maxima also bound each block's best score (block-max pruning; Turtle and Flood, 1995; Ding and Suel, 2011).
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions.ranking import DEFAULT_WEIGHTS, letter_weight, proximity_bound
from termweave.functions.sql import Sql, double
from termweave.operators.batch import QueryBatch
from termweave.operators.ordering import (
    MAX_PARTIAL_LIMIT,
    order_by,
    score_sort_key,
    with_row_numbers,
)
from termweave.sources.workspace import materialize_with_metrics

# Blocks read initially per requested result. If any single term matches, a block is guaranteed to contain its
# expected hit unless a filter or a later write removes it. Other searches only have an upper bound.
CERTAIN_BLOCKS_PER_RESULT = 2
LIKELY_BLOCKS_PER_RESULT = 16
# For indexes with up to this many blocks, a single task sorts all of a search's blocks with their posting lists.
MAX_WINDOW_BLOCKS = 5_000


@dataclass(frozen=True)
class TopKGoal:
    """Top-k pruning settings: searches that need no total count only require their best ``depth`` hits.

    Attributes:
        score: maps an unnormalized rank to a score; must be monotonically non-decreasing.
        is_ranked: a predicate on a probe that is true if its search can be ranked from index entries alone.
    """

    weights: Sequence[float]
    score: Callable[[Sql], Sql]
    is_ranked: Sql

    @staticmethod
    def suits(weights: Sequence[float]) -> bool:
        """Return whether stored values can be rescaled to these weights, which must be strictly increasing."""
        return all(lower < higher for lower, higher in pairwise(weights))


def select_blocks(
    posting_lists: DataFrame,
    batch: QueryBatch,
    goal: TopKGoal | None,
    n_stored_blocks: int,
) -> DataFrame:
    """Aggregate posting lists joined with probes into one row per ``search_no`` and candidate ``segment`` and ``block``.

    Each row has the ``lists`` to read and the ``marks`` bitmask that their rows must match. ``is_deferred`` flags
    blocks that will probably not be needed: their ``reach``, the best ``score_sort_key`` that any of their rows
    could have, ranks below the expected best hit (``promise``) of enough other blocks.
    """
    is_exact = "completion_bits = 0"
    aggregates = {
        "line": "bit_or(line)",
        "marks": f"""bit_and(if(is_required AND {is_exact}, marks, -1L))
            & coalesce(bit_or(if(is_required AND NOT {is_exact}, marks, NULL)), -1L)""",
        "lists": "collect_list(struct(wanted, term, bucket, n_rows))",
    }
    blocks = (
        posting_lists.groupBy("search_no", "segment", "block", "possible")
        .agg(
            *(
                F.expr(f"{expr} AS {name}")
                for name, expr in (
                    aggregates | (_score_bound_aggregates(goal) if goal else {})
                ).items()
            )
        )
        .where(
            "getbit(possible, line) = 1 AND shiftleft(marks, 32) != 0 AND shiftright(marks, 32) != 0"
        )
        .drop("possible", "line")
    )
    if not goal:
        return blocks.selectExpr("*", "false AS is_deferred")
    with_floor = _with_score_floor(blocks, batch, n_stored_blocks)
    return with_floor.selectExpr(
        "* EXCEPT (promise, n_first, floor)",
        "coalesce(reach > floor, false) AS is_deferred",
    )


def _score_bound_aggregates(goal: TopKGoal) -> dict[str, Sql]:
    """Return the ``reach``, ``promise`` and ``n_first`` aggregates over the posting lists of one search and block."""
    scales = [
        weight / default for weight, default in zip(goal.weights, DEFAULT_WEIGHTS)
    ]
    is_ranking_term = "term = wanted AND own_part > 0"
    n_occurrences = f"if({is_ranking_term}, most_occurrences, 0)"
    log_weight = f"ln({letter_weight('best_letter', goal.weights)})"
    log_weight = f"if({is_ranking_term}, {log_weight}, NULL)"
    top_weights_product = f"exp(coalesce(sum({log_weight}) - if(count({log_weight}) > 2, min({log_weight}), 0), 0D))"
    max_proximity = proximity_bound(
        f"(pow(sum({n_occurrences}), 2) - sum(pow({n_occurrences}, 2))) / 2",
        top_weights_product,
    )
    upper_bound = f"(if(bool_or(conjunctive), {max_proximity}, sum(best_value * part) * {double(max(scales))}) + 1e-12D)"
    lower_bound = f"(max(best_value * part) * {double(min(scales))})"
    best_case_key = score_sort_key(goal.score(upper_bound), "min(first_key)")
    guaranteed_key = score_sort_key(
        goal.score(lower_bound), "max_by(best_key, best_value * part)"
    )
    blocks_per_result = (
        f"if(any_term, {CERTAIN_BLOCKS_PER_RESULT}, {LIKELY_BLOCKS_PER_RESULT})"
    )
    can_defer = f"{goal.is_ranked} AND NOT is_counted AND depth <= {MAX_PARTIAL_LIMIT // CERTAIN_BLOCKS_PER_RESULT}"
    return {
        "reach": best_case_key,
        "promise": f"if(bool_or(any_term), {guaranteed_key}, {best_case_key})",
        "n_first": f"max(if({can_defer}, least(depth * {blocks_per_result}, {MAX_PARTIAL_LIMIT}), NULL))",
    }


def _with_score_floor(
    blocks: DataFrame, batch: QueryBatch, n_stored_blocks: int
) -> DataFrame:
    """Add ``floor``, the ``n_first``-th best ``promise`` of each block's search, without rescanning the dictionary."""
    if n_stored_blocks <= MAX_WINDOW_BLOCKS:
        ranked = blocks.selectExpr(
            "*", "row_number() OVER (PARTITION BY search_no ORDER BY promise) AS place"
        )
        floor_expr = "max(if(place = n_first, promise, NULL)) OVER (PARTITION BY search_no) AS floor"
        return ranked.selectExpr("* EXCEPT (place)", floor_expr)
    blocks, metrics = materialize_with_metrics(blocks, n_blocks="count(*)")
    estimates = blocks.where("n_first IS NOT NULL").select(
        "search_no", "promise", "n_first"
    )
    top_estimates = with_row_numbers(
        estimates, ["search_no"], [order_by("promise")], MAX_PARTIAL_LIMIT
    )
    floors = top_estimates.where("place = n_first").selectExpr(
        "search_no", "promise AS floor"
    )
    return batch.with_facts(blocks, metrics["n_blocks"], floors)
