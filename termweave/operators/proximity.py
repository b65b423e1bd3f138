"""Rank matches by the proximity of their query terms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions.ranking import (
    DEFAULT_WEIGHTS,
    MAX_DISTANCE,
    pair_proximity_score,
)
from termweave.functions.vectors import position


def with_proximity(
    matches: DataFrame, weights: Sequence[float] = DEFAULT_WEIGHTS
) -> DataFrame:
    """Replace ``lists``, one occurrence list per term, with ``n_pairs`` and ``proximity``.

    Each pair of nearby occurrences of different terms gets a score, and the scores are combined as
    independent probabilities (noisy-OR). The other columns must uniquely identify each row. Occurrences are
    paired only within their own row, in code-generated loops, and are aggregated before any shuffle.
    """
    is_near = f"distance BETWEEN 1 AND {MAX_DISTANCE}"
    score_complement = F.expr(
        f"if({is_near}, 1 - {pair_proximity_score('a', 'b', 'distance', weights)}, 1D)"
    )
    return (
        matches.selectExpr("*", "posexplode_outer(lists) AS (list_no, own)")
        .selectExpr(
            "*", "explode_outer(slice(lists, list_no + 2, size(lists))) AS other"
        )
        .selectExpr("*", "explode_outer(if(other IS NULL, NULL, own)) AS a")
        .selectExpr("*", "posexplode_outer(other) AS (b_no, b)")
        .selectExpr("*", f"abs({position('a')} - {position('b')}) AS distance")
        .where(f"{is_near} OR coalesce(b_no, 0) = 0")
        .groupBy(*(column for column in matches.columns if column != "lists"))
        .agg(
            F.expr(f"count_if({is_near}) AS n_pairs"),
            (1 - F.product(score_complement)).alias("proximity"),
        )
    )
