"""Top-k pruning of each search's hits to those that can appear on its result pages, before materialization.

Hits have ``search_no``, ``row_key``, ``share`` (the salt bucket that assigns the row to a task) and ``depth``
(the number of top hits the search needs, or null for all). Retained hits get ``stands_for``, a count that also
includes the pruned hits, so the sum of that column is still the exact total.
"""

from pyspark.sql import DataFrame

from termweave.functions.sql import Sql
from termweave.operators.ordering import MAX_PARTIAL_LIMIT

_SALT_PARTITION_CLAUSE = "PARTITION BY search_no, share"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def leading(hits: DataFrame, score: Sql) -> DataFrame:
    """Keep the top ``depth`` hits per salt bucket, then per search unless ``depth`` exceeds ``MAX_PARTIAL_LIMIT``."""
    counted_hits = (
        hits
        if "stands_for" in hits.columns
        else hits.selectExpr("*", "1L AS stands_for")
    )
    top_hits = counted_hits.selectExpr("*", f"{score} AS score")
    for partition_expr in ("share", f"if(depth <= {MAX_PARTIAL_LIMIT}, -1, share)"):
        window_spec = (
            f"PARTITION BY search_no, {partition_expr} ORDER BY score DESC, row_key"
        )
        n_hits = f"sum(if(depth IS NULL, 0, stands_for)) OVER ({window_spec} {_UNBOUNDED_FRAME})"
        n_pruned = f"{n_hits} - least(count(depth) OVER ({window_spec} {_UNBOUNDED_FRAME}), depth)"
        ranked_hits = top_hits.selectExpr(
            "*", f"row_number() OVER ({window_spec}) AS turn", f"{n_pruned} AS n_cut"
        )
        top_hits = _drop_pruned_hits(
            ranked_hits, "turn > depth", [*hits.drop("stands_for").columns, "score"]
        )
    return top_hits.drop("score")


def prune_to_top_candidates(
    hits: DataFrame, score: Sql, margin: Sql, is_exempt: Sql
) -> DataFrame:
    """Keep exempt hits and those that score within ``margin`` of the top ``depth`` hits in their salt bucket.

    Hits that have already been pruned can be pruned again with a narrower margin.
    """
    should_prune = f"{score} < last_score - ({margin}) AND NOT {is_exempt}"
    n_already_pruned = "stands_for - 1" if "stands_for" in hits.columns else "0L"
    ranked_hits = (
        hits.selectExpr(
            "*",
            f"row_number() OVER ({_SALT_PARTITION_CLAUSE} ORDER BY {score} DESC, row_key) AS turn",
        )
        .selectExpr(
            "*",
            f"max(if(turn = depth, {score}, NULL)) OVER ({_SALT_PARTITION_CLAUSE}) AS last_score",
        )
        .selectExpr(
            "*",
            f"sum({n_already_pruned} + if({should_prune}, 1, 0)) OVER ({_SALT_PARTITION_CLAUSE}) AS n_cut",
        )
    )
    return _drop_pruned_hits(ranked_hits, should_prune, hits.drop("stands_for").columns)


def _drop_pruned_hits(
    ranked_hits: DataFrame, should_prune: Sql, columns: list[str]
) -> DataFrame:
    return ranked_hits.where(f"({should_prune}) IS NOT TRUE").selectExpr(
        *columns, "1 + if(turn = 1, n_cut, 0) AS stands_for"
    )
