"""Skew-tolerant row numbering within ordered groups."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termweave.functions.sql import Sql, identifier
from termweave.sources.workspace import materialize

# Spark applies limits up to this value to each group before the shuffle, so no task receives an entire large group.
MAX_PARTIAL_LIMIT = 1_000
# A group known to have at most this many rows is sorted by a single task.
MAX_WINDOW_ROWS = 100_000


@dataclass(frozen=True)
class SortKey:
    """A sort expression and its direction. Nulls compare greater than every value."""

    expression: Sql
    descending: bool = False

    def column(self) -> Column:
        """Return this key as a column for ``orderBy``."""
        value = F.expr(self.expression)
        return value.desc_nulls_first() if self.descending else value.asc_nulls_last()


def order_by(column: str, direction: str = "asc") -> SortKey:
    """Return a sort key for a column, with direction 'asc' or 'desc'."""
    if direction not in ("asc", "desc"):
        raise ValueError(f"direction must be 'asc' or 'desc', not {direction!r}")
    return SortKey(identifier(column), descending=direction == "desc")


def order_by_score_desc(score: str, key: str) -> list[SortKey]:
    """Return sort keys for descending score, breaking ties by ascending key."""
    return [order_by(score, "desc"), order_by(key)]


def score_sort_key(score: Sql, key: Sql) -> Sql:
    """Build a single struct whose ascending order matches ``order_by_score_desc``."""
    return f"named_struct('cost', -{score}, 'key', {key})"


def get_group_size_bound(rows: DataFrame, group: Sequence[str], n_rows: int) -> int:
    """Return an upper bound on group size, to pass as ``largest_group`` to ``with_row_numbers``.

    Groups are counted only if ``n_rows`` exceeds ``MAX_WINDOW_ROWS``.
    """
    if n_rows <= MAX_WINDOW_ROWS:
        return n_rows
    return rows.groupBy(*group).count().agg(F.max("count")).first()[0]


def with_row_numbers(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[SortKey],
    limit: int | None = None,
    largest_group: int | None = None,
) -> DataFrame:
    """Add ``place``, the 1-based row number (a long) within each group, and keep rows up to ``limit``.

    ``order`` must have no ties and the group columns must not be null. Uses a window function if the
    limit or the known ``largest_group`` bounds the rows sorted per task, and a range-partitioned sort otherwise.
    """
    sort_columns = [key.column() for key in order]
    can_push_down_limit = limit is not None and limit <= MAX_PARTIAL_LIMIT
    if can_push_down_limit or (
        largest_group is not None and largest_group <= MAX_WINDOW_ROWS
    ):
        numbered = rows.withColumn(
            "place",
            F.row_number().over(Window.partitionBy(*group).orderBy(*sort_columns)),
        )
    else:
        numbered = _number_rows_by_range(rows, group, sort_columns)
    limited = numbered if limit is None else numbered.where(f"place <= {limit}")
    return limited.withColumn("place", F.col("place").cast("bigint"))


def _number_rows_by_range(
    rows: DataFrame, group: Sequence[str], order: list[Column]
) -> DataFrame:
    """Sort globally, then offset each partition-local row number by the group's row count in earlier partitions."""
    sorted_rows = materialize(
        rows.repartitionByRange(*group, *order)
        .sortWithinPartitions(*group, *order)
        .selectExpr(
            "*",
            "spark_partition_id() AS slice_no",
            "monotonically_increasing_id() AS serial",
        )
    )
    cumulative_count = F.sum("slice_size").over(
        Window.partitionBy(*group).orderBy("slice_no")
    )
    offsets = (
        sorted_rows.groupBy(*group, "slice_no")
        .agg(F.expr("count(*) AS slice_size"), F.expr("max(serial) AS last_serial"))
        .select(
            *group, "slice_no", (cumulative_count - F.col("last_serial")).alias("shift")
        )
    )
    return sorted_rows.join(offsets, [*group, "slice_no"]).selectExpr(
        "* EXCEPT (slice_no, serial, shift)", "serial + shift AS place"
    )
