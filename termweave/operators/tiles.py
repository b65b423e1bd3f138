"""Cogroup many searches with the rows in their scopes, without shuffling the resulting pairs.

A *tile* pairs a bounded shard of one scope's searches with a bounded shard of its rows. A small scope fits in one
tile, and a large one is spread over many tasks. Each (search, row) pair of a scope occurs in exactly one tile.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termweave.functions.sql import Sql
from termweave.operators.joins import broadcast_or_salted_join, get_task_count
from termweave.sources.workspace import materialize_with_metrics

# Approximate maximum size of either side of a tile, and of all tiles in a task.
SIZE_PER_SHARE = 500_000
SIZE_PER_TASK = 1_000_000
# A tile is processed in chunks of about this many (search, row) pairs.
MEETINGS_PER_STEP = 250_000
# When scopes may be mixed, up to this many small scopes share a tile.
SCOPES_PER_TILE = 64

TileFunction = Callable[[pa.Table, pa.Table], pa.Table]


@dataclass(frozen=True)
class JoinSide:
    """One side of a tiled join: the searches or the rows.

    Attributes:
        parts: input records with the scope keys and an ``id``. Records with the same id go to the same shard.
        size: the size of a record, in units of one narrow index entry.
        columns: the expressions passed to the tile function, computed after the shuffle.
    """

    parts: DataFrame
    size: Sql
    columns: Sequence[Sql]


def in_tiles(
    searches: JoinSide,
    rows: JoinSide,
    scope: Sequence[str],
    function: TileFunction,
    schema: StructType,
    mixed: bool = False,
) -> DataFrame:
    """Apply ``function`` to both sides of every tile. Records carry ``id`` and its zero-based dense rank, ``number``.

    With ``mixed``, small scopes share a call, and the function must separate them by ``scope_no``.
    The function should be self-contained, so that executors do not need this package installed.
    """

    def compute_shard_counts(side: JoinSide, name: str) -> DataFrame:
        size_exprs = (
            f"sum({side.size}) AS {name}_size",
            f"int(ceil(sum({side.size}) / {SIZE_PER_SHARE})) AS n_{name}_shares",
        )
        return side.parts.groupBy(*scope).agg(*map(F.expr, size_exprs))

    scopes, metrics = materialize_with_metrics(
        compute_shard_counts(searches, "search")
        .join(compute_shard_counts(rows, "row").hint("merge"), list(scope))
        .withColumn("_scope", F.monotonically_increasing_id()),
        n_scopes="count(*)",
        size="coalesce(sum(search_size * n_row_shares + row_size * n_search_shares), 0)",
    )
    tile_keys = ["tile_scope", "search_share", "row_share"]
    n_tasks = get_task_count(scopes, metrics["size"], SIZE_PER_TASK)
    is_small = (
        f"greatest(search_size, row_size) <= {SIZE_PER_SHARE // SCOPES_PER_TILE}"
        if mixed
        else "false"
    )

    def partition_by_tile(side: JoinSide, name: str, other_name: str) -> DataFrame:
        replicated = broadcast_or_salted_join(
            side.parts, scopes, scope, metrics["n_scopes"]
        ).selectExpr(
            *side.parts.drop(*scope).columns,
            "_scope AS scope_no",
            f"if({is_small}, -1 - _scope div {SCOPES_PER_TILE}, _scope) AS tile_scope",
            f"pmod(hash(id), n_{name}_shares) AS {name}_share",
            f"explode(sequence(0, n_{other_name}_shares - 1)) AS {other_name}_share",
        )
        rank_expr = f"dense_rank() OVER (PARTITION BY {', '.join(tile_keys)} ORDER BY id) - 1 AS number"
        ranked = replicated.repartition(n_tasks, *tile_keys).selectExpr("*", rank_expr)
        return ranked.selectExpr(*tile_keys, "scope_no", "id", "number", *side.columns)

    tiled_searches = partition_by_tile(searches, "search", "row")
    tiled_rows = partition_by_tile(rows, "row", "search")
    return (
        tiled_searches.groupBy(*tile_keys)
        .cogroup(tiled_rows.groupBy(*tile_keys))
        .applyInArrow(function, schema)
    )
