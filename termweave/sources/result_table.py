"""Parquet output tables that support full overwrites and micro-batch appends."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from termweave.sources.files import unique_folder_path
from termweave.sources.manifest import Manifest

MAX_PARTS = 200


class ResultTable:
    """A result table stored at ``path``. Every write is atomic."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path.rstrip("/")
        self._manifest = Manifest(spark, self._path)

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit."""
        return self._manifest.read()["version"] > 0

    def folders(self) -> list[str]:
        """Return the table's Parquet folders, for use by external readers."""
        return self._folders(self._manifest.read())

    def read(self) -> DataFrame:
        """Read the latest committed version of the table."""
        state = self._manifest.read()
        if not state["version"]:
            raise FileNotFoundError(f"nothing has been written to {self._path}")
        return self._rows(state)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return a DataFrame that reads the stored data."""
        return self._replace(self._manifest.read(), rows)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the micro-batch has already been appended."""
        return batch_id <= self._manifest.read().get("last_batch_id", -1)

    def append_batch(
        self,
        rows: DataFrame,
        batch_id: int,
        compact: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append a micro-batch idempotently; replayed batches are skipped.

        Compaction runs once the part count exceeds ``MAX_PARTS``. If ``compact`` is given, it is applied to
        the rows of all parts to produce a single new part. Otherwise, only parts that have not been compacted
        yet are counted and merged, so each row is rewritten at most once.
        """
        state = self._manifest.read()
        if batch_id <= state.get("last_batch_id", -1):
            return
        parts = [*state.get("parts", []), self._write(rows)]
        state = self._manifest.commit(
            state, parts=parts, schema=rows.schema.jsonValue(), last_batch_id=batch_id
        )
        n_retained = 0 if compact else state.get("n_merged", 0)
        if len(parts) - n_retained > MAX_PARTS:
            to_compact_df = self._rows(state | {"parts": parts[n_retained:]})
            self._replace(
                state, compact(to_compact_df) if compact else to_compact_df, n_retained
            )

    def _replace(
        self, state: dict[str, Any], rows: DataFrame, n_retained: int = 0
    ) -> DataFrame:
        """Keep the first ``n_retained`` parts and replace the rest with ``rows``."""
        parts = [*state.get("parts", [])[:n_retained], self._write(rows)]
        new_state = self._manifest.commit(
            state, parts=parts, n_merged=len(parts), schema=rows.schema.jsonValue()
        )
        for folder in self._folders(state)[n_retained:]:
            self._manifest.files.discard(folder)
        return self._rows(new_state)

    def _write(self, rows: DataFrame) -> str:
        folder = unique_folder_path(f"{self._path}/part-")
        rows.write.parquet(folder, compression="zstd")
        return folder.rpartition("/")[2]

    def _folders(self, state: dict[str, Any]) -> list[str]:
        return [f"{self._path}/{part}" for part in state.get("parts", [])]

    def _rows(self, state: dict[str, Any]) -> DataFrame:
        return self._spark.read.schema(StructType.fromJson(state["schema"])).parquet(
            *self._folders(state)
        )
