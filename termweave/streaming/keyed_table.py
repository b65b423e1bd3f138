"""Keyed tables that support upserts from micro-batches.

Each batch appends only its own rows, so write cost does not grow with the table. Rows with the same
key are merged on read, and compacted on disk once enough batches have accumulated.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.operators.changes import get_latest_per_key
from termweave.sources.result_table import ResultTable


class RunningAggregateTable:
    """Running aggregates by ``key``. ``aggregations`` maps each column to a function such as 'sum' or 'min'."""

    def __init__(
        self, storage: ResultTable, key: Sequence[str], aggregations: Mapping[str, str]
    ) -> None:
        self._storage = storage
        self._key = key
        self._combiners = aggregations

    def read(self) -> DataFrame:
        """Return one aggregated row per key."""
        return self._combined(self._storage.read())

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Merge ``rows`` into the running aggregates. Replaying a batch is a no-op."""
        self._storage.append_batch(
            self._combined(rows), batch_id, compact=self._combined
        )

    def _combined(self, rows: DataFrame) -> DataFrame:
        aggregates = (
            F.expr(f"{func}({name}) AS {name}")
            for name, func in self._combiners.items()
        )
        return rows.groupBy(*self._key).agg(*aggregates)


class UpsertTable:
    """A table keyed by ``key`` with last-write-wins semantics."""

    def __init__(self, storage: ResultTable, key: Sequence[str]) -> None:
        self._storage, self._key = storage, key

    @property
    def exists(self) -> bool:
        """Whether any batch has been written."""
        return self._storage.exists

    def read(
        self, prefilter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return the current rows.

        ``prefilter`` runs before deduplication. If it keeps a version of a row, it must keep all later versions too.
        """
        versions = self._storage.read()
        return self._current(prefilter(versions) if prefilter else versions).drop(
            "_batch_id", "_is_removed"
        )

    def upsert(
        self, rows: DataFrame, batch_id: int, deletes: DataFrame | None = None
    ) -> None:
        """Upsert ``rows`` and write tombstones for ``deletes``. Replaying a batch is a no-op."""
        versions = rows.selectExpr("*", "false AS _is_removed")
        if deletes is not None:
            versions = versions.unionByName(
                deletes.selectExpr("*", "true AS _is_removed")
            )
        versions = versions.selectExpr("*", f"{batch_id}L AS _batch_id")
        self._storage.append_batch(versions, batch_id, compact=self._current)

    def _current(self, versions: DataFrame) -> DataFrame:
        return get_latest_per_key(versions, self._key, "_batch_id").where(
            "NOT _is_removed"
        )
