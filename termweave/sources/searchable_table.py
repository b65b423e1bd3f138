"""A stored table together with its derived columns and its two inverted indexes."""

from __future__ import annotations

import logging
from dataclasses import asdict, replace
from itertools import takewhile
from math import log
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termweave.errors import NotSearchableError
from termweave.functions.sql import Sql, identifier
from termweave.operators.changes import get_latest_per_key
from termweave.operators.index import (
    DERIVED_COLUMNS,
    Index,
    analyze_in_key_order,
    has_int_or_string_key,
    in_key_order,
)
from termweave.operators.joins import broadcast_if_few
from termweave.settings import DEFAULT_SETTINGS, Dictionary, IndexSpec
from termweave.sources.files import unique_folder_path
from termweave.sources.manifest import Manifest
from termweave.sources.segments import KeyRange, Segments, in_range
from termweave.sources.workspace import materialize_with_metrics, scratch_scope

logger = logging.getLogger(__name__)

# Recent patches in the same size tier are merged once their count exceeds this limit. Rewrites per row and
# folders read per search therefore grow logarithmically (base MAX_PATCHES + 1) with the number of changes.
MAX_PATCHES = 3
# Patches are compacted into the base segments once they touch more than this fraction of the rows, which
# keeps the amortized number of rewritten rows per change constant.
MAX_PATCHED_FRACTION = 0.5
# Compaction runs over this many key ranges, one per write. Small tables use fewer, based on MIN_RANGE_ROWS.
COMPACTION_RANGES = 8
MIN_RANGE_ROWS = 25
_SAMPLED_KEYS_PER_RANGE = 100

TableState = dict[str, Any]


class SearchableTable:
    """A table stored at ``path`` on any file system Spark can write to. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._spark = spark
        self._manifest = Manifest(spark, self.path)

    @property
    def exists(self) -> bool:
        """Whether a table exists at this path."""
        return self._manifest.read()["version"] > 0

    @property
    def spec(self) -> IndexSpec:
        """The stored index spec; raises ``NotSearchableError`` if there is none."""
        return self._searchable(self._complete_state()).spec

    @property
    def overrides(self) -> dict[str, Any]:
        """Table-level settings, which take precedence over the settings passed to a search."""
        return self._complete_state()["overrides"]

    def rows(self) -> DataFrame:
        """Return the current rows, with ``search_vector`` and ``search_text`` if the table is searchable."""
        return self._segments(self._complete_state()).rows()

    def versions(self) -> DataFrame:
        """Return the key and ``version`` of the latest merged change to each row, including deleted rows."""
        segments = self._searchable(self._complete_state())
        return segments.versions().toDF(segments.spec.key, "version")

    def index(self) -> Index:
        """Return the index used by ``search``; raises ``NotSearchableError`` if it is missing or incomplete."""
        state = self._complete_state()
        n_stored = state["n_rows"] + sum(state["patches"].values())
        return replace(
            self._searchable(state).index(),
            overrides=state["overrides"],
            n_stored=n_stored,
        )

    def create(
        self, table: DataFrame, spec: IndexSpec | None, **overrides: Any
    ) -> SearchableTable:
        """Write ``table`` and its overrides, replacing any existing table, and index it if ``spec`` is given."""
        DEFAULT_SETTINGS.override(**overrides)
        self._replace(self._manifest.read() | {"overrides": overrides}, table, spec)
        return self

    def retune(self, **overrides: Any) -> SearchableTable:
        """Replace all table-level overrides without rewriting rows or indexes."""
        DEFAULT_SETTINGS.override(**overrides)
        self._manifest.commit(self._complete_state(), overrides=overrides)
        return self

    def backfill(
        self,
        table: DataFrame,
        spec: IndexSpec,
        n_ranges: int,
        stop_after: int | None = None,
    ) -> bool:
        """Write ``table`` like ``create``, committing one key range at a time; return True once complete.

        Each call resumes with the pending ranges and processes at most ``stop_after`` of them. The
        backfill restarts if the source rows or the spec have changed. Splitting by key range enables
        file skipping when the source table is clustered by its key.
        """
        state = {"overrides": {}} | self._manifest.read()
        checksum = _compute_checksum(table)
        if state.get("source") != checksum or self._segments(state).spec != spec:
            bounds = _sample_key_bounds(table, spec.key, n_ranges)
            plan = {
                "source": checksum,
                "bounds": bounds,
                "pending": list(range(len(bounds) + 1)),
            }
            state = self._manifest.commit(
                state, **self._empty_state(table, spec) | plan
            )
        for range_id in state["pending"][:stop_after]:
            rows = analyze_in_key_order(
                table.where(
                    in_range(spec.key, _get_key_range(state["bounds"], range_id))
                ),
                spec,
            )
            name, n_rows = self._segments(state).write(rows)
            progress = {
                "segments": [*state["segments"], name],
                "pending": state["pending"][1:],
            }
            state = self._manifest.commit(
                state, n_rows=state["n_rows"] + n_rows, **progress
            )
        return not state["pending"]

    def make_searchable(self, spec: IndexSpec) -> SearchableTable:
        """Reindex the stored rows with ``spec``. The old index serves queries until the new one is committed."""
        state = self._complete_state()
        current = self._segments(state)
        preserve_versions = (
            current.patches or current.history
        ) and current.spec.key == spec.key
        self._replace(
            state,
            current.rows(),
            spec,
            current.versions() if preserve_versions else None,
        )
        return self

    def compact(self) -> SearchableTable:
        """Run a full compaction of all patches and recompute the trigram order.

        Writes also compact incrementally once patches cover enough of the rows, but reuse the existing order.
        """
        self._fold_next_range(self._complete_state() | {"folding": None}, n_ranges=1)
        return self

    def drop_searchable(self) -> SearchableTable:
        """Drop the derived columns and indexes, if present, and keep the rows.

        Files written by this run are deleted immediately. Those from earlier runs are only logged; see ``vacuum``.
        """
        state = self._complete_state()
        if state["spec"]:
            self._replace(state, self._segments(state).rows(), None)
            if orphaned := self.vacuum():
                logger.warning(
                    "%s no longer uses these folders of earlier runs: %s",
                    self.path,
                    ", ".join(orphaned),
                )
        return self

    def vacuum(self) -> list[str]:
        """Delete folders written by this run that the table no longer references.

        Returns the unreferenced folders from earlier runs, which are left to the storage retention policy.
        """
        fs = self._manifest.files
        segments = self._segments(self._complete_state())
        referenced = {*segments.names, *segments.patches, *segments.history}
        unreferenced = [
            f"{segments.folder}/{name}"
            for name in fs.names(segments.folder)
            if name not in referenced
        ]
        for folder in unreferenced:
            fs.discard(folder)
        return [folder for folder in unreferenced if fs.is_folder(folder)]

    def upsert(self, rows: DataFrame) -> int:
        """Insert or replace ``rows``, which must have unique keys, and return the row count."""
        return self._patch(
            rows.selectExpr("*", "bigint(NULL) AS _version", "false AS _is_delete")
        )

    def merge(
        self, changes: DataFrame, version_col: str, is_delete: Sql = "false"
    ) -> int:
        """Apply full-row upserts and deletes that may be late, duplicated or out of order.

        For each key, only the change with the highest ``version_col`` is applied, and only if it is
        newer than every previously applied version. Returns the number of keys written.
        """
        segments = self._searchable(self._complete_state())
        latest = get_latest_per_key(
            changes, [segments.spec.key], version_col
        ).selectExpr(
            "*",
            f"bigint({identifier(version_col)}) AS _version",
            f"coalesce({is_delete}, false) AS _is_delete",
        )
        if segments.patches or segments.history:
            key = identifier(segments.spec.key)
            changed_keys = broadcast_if_few(
                latest.selectExpr(f"{key} AS row_key"), changes.count()
            )
            applied = (
                segments.versions()
                .join(changed_keys, "row_key", "left_semi")
                .toDF("_applied_key", "_applied")
            )
            latest = latest.join(
                applied,
                F.expr(f"{key} = _applied_key AND _version <= _applied"),
                "left_anti",
            )
        return self._patch(latest)

    def _patch(self, changes: DataFrame) -> int:
        state = self._complete_state()
        segments = self._searchable(state)
        with scratch_scope(self._spark):
            changes, metrics = materialize_with_metrics(changes, n_keys="count(*)")
            if not metrics["n_keys"]:
                return 0
            columns = [
                F.col(identifier(field.name)).cast(field.dataType)
                for field in segments.schema
            ]
            rows = analyze_in_key_order(
                changes.where("NOT _is_delete").select(columns), segments.spec
            )
            touched_keys = changes.selectExpr(
                f"{identifier(segments.spec.key)} AS row_key", "_version AS version"
            )
            name, _ = segments.write(rows, touched_keys)
        self._consolidate(
            self._manifest.commit(
                state, patches=state["patches"] | {name: metrics["n_keys"]}
            )
        )
        return metrics["n_keys"]

    def _consolidate(self, state: TableState) -> None:
        n_patched = sum(state["patches"].values())
        if state.get("folding") or n_patched > MAX_PATCHED_FRACTION * state["n_rows"]:
            self._fold_next_range(
                state,
                min(
                    COMPACTION_RANGES,
                    1 + (state["n_rows"] + n_patched) // MIN_RANGE_ROWS,
                ),
            )
            return
        while (
            len(recent_patches := _select_patches_to_merge(state["patches"]))
            > MAX_PATCHES
        ):
            to_merge = replace(self._segments(state), patches=recent_patches)
            merged_name, _ = to_merge.write(
                to_merge.patched_rows(), to_merge.patched_keys()
            )
            older_patches = {
                name: n_keys
                for name, n_keys in state["patches"].items()
                if name not in recent_patches
            }
            state = self._manifest.commit(
                state,
                patches=older_patches | {merged_name: sum(recent_patches.values())},
            )

    def _fold_next_range(self, state: TableState, n_ranges: int) -> None:
        """Compact the next key range, reusing its search vectors, and mask that range in older folders.

        A compaction pass starts by splitting the keys into ``n_ranges`` ranges. When it finishes, its
        input folders are fully masked and are dropped from the manifest. A single-range pass inherits
        nothing from those folders, so it recomputes the trigram order.
        """
        current = self._searchable(state)
        key, rows = current.spec.key, current.rows()
        compaction = state.get("folding") or {
            "bounds": _sample_key_bounds(
                rows, key, n_ranges if has_int_or_string_key(rows, key) else 1
            ),
            "outgoing": [*current.names, *current.patches, *current.history],
            "n_done": 0,
            "n_rows": 0,
        }
        key_range = _get_key_range(compaction["bounds"], compaction["n_done"])
        range_rows = in_key_order(rows.where(in_range(key, key_range)), key)
        target = current if compaction["bounds"] else replace(current, names=[])
        name, n_rows = target.write(
            range_rows, current.versions().where(in_range("row_key", key_range))
        )
        compaction = compaction | {
            "n_done": compaction["n_done"] + 1,
            "n_rows": compaction["n_rows"] + n_rows,
        }
        is_complete = compaction["n_done"] > len(compaction["bounds"])
        obsolete = set(compaction["outgoing"]) if is_complete else set()
        to_mask = {*compaction["outgoing"], *current.patches} - obsolete
        self._manifest.commit(
            state,
            segments=[
                segment for segment in (*current.names, name) if segment not in obsolete
            ],
            history=[
                folder for folder in (*current.history, name) if folder not in obsolete
            ],
            patches={
                patch: n_keys
                for patch, n_keys in current.patches.items()
                if patch not in obsolete
            },
            hidden={
                folder: _append_key_range(current.hidden.get(folder, []), key_range)
                for folder in to_mask
            },
            n_rows=compaction["n_rows"] if is_complete else state["n_rows"],
            folding=None if is_complete else compaction,
        )

    def _replace(
        self,
        state: TableState,
        table: DataFrame,
        spec: IndexSpec | None,
        versions: DataFrame | None = None,
    ) -> None:
        empty_state = self._empty_state(table, spec)
        rows = (
            analyze_in_key_order(table, spec) if spec else table.drop(*DERIVED_COLUMNS)
        )
        name, n_rows = self._segments(empty_state).write(rows, versions)
        updates = {
            "segments": [name],
            "n_rows": n_rows,
            "history": [] if versions is None else [name],
        }
        self._manifest.commit(state, **empty_state | updates)

    def _empty_state(self, table: DataFrame, spec: IndexSpec | None) -> TableState:
        schema = table.drop(*DERIVED_COLUMNS).schema.toNullable()
        if spec:
            spec.check(schema)
        return {
            "schema": schema.jsonValue(),
            "spec": spec
            and asdict(
                replace(
                    spec, dictionary=spec.dictionary and self._kept(spec.dictionary)
                )
            ),
            "segments": [],
            "n_rows": 0,
            "patches": {},
            "history": [],
            "hidden": {},
            "folding": None,
            "source": None,
            "bounds": None,
            "pending": [],
        }

    def _kept(self, dictionary: Dictionary) -> Dictionary:
        """Copy a dictionary into the table's folder if needed, and return it with a table-relative path."""
        folder = dictionary.folder
        dictionaries_dir = f"{self.path}/dictionaries/"
        if not folder.startswith(dictionaries_dir):
            folder = unique_folder_path(dictionaries_dir)
            dictionary.entries(self._spark).write.parquet(folder)
        return replace(dictionary, folder=folder.removeprefix(f"{self.path}/"))

    def _spec(self, raw_spec: dict[str, Any]) -> IndexSpec:
        if config := raw_spec["dictionary"]:
            raw_spec = raw_spec | {
                "dictionary": Dictionary(
                    **config | {"folder": f"{self.path}/{config['folder']}"}
                )
            }
        return IndexSpec(**raw_spec)

    def _complete_state(self) -> TableState:
        state = self._manifest.read()
        if not state["version"]:
            raise NotSearchableError(
                f"the table at {self.path} is not searchable: nothing has been stored there"
            )
        if state["pending"]:
            raise NotSearchableError(
                f"the table at {self.path} is not searchable until its backfill is complete"
            )
        return state

    def _searchable(self, state: TableState) -> Segments:
        if not state["spec"]:
            raise NotSearchableError(
                f"the table at {self.path} is not searchable: call make_searchable first"
            )
        return self._segments(state)

    def _segments(self, state: TableState) -> Segments:
        return Segments(
            self._spark,
            f"{self.path}/segments",
            StructType.fromJson(state["schema"]),
            state["spec"] and self._spec(state["spec"]),
            state["segments"],
            state["patches"],
            state["history"],
            state.get("hidden", {}),
        )


def _select_patches_to_merge(patches: dict[str, int]) -> dict[str, int]:
    """Return the latest patch and the consecutive patches before it in the same or a lower size tier."""
    tiers = [
        int(log(n_keys, MAX_PATCHES + 1) + 1e-9)
        for n_keys in reversed(patches.values())
    ]
    n_selected = len(list(takewhile(lambda tier: tier <= tiers[0], tiers)))
    return dict(list(patches.items())[-n_selected:])


def _compute_checksum(table: DataFrame) -> list[int]:
    """Return the row count and an order-independent hash of the table's contents."""
    return list(
        table.selectExpr("count(*)", "bit_xor(xxhash64(to_json(struct(*))))").first()
    )


def _sample_key_bounds(table: DataFrame, key: str, n_ranges: int) -> list[Any]:
    """Sample the keys and return boundaries that split the table into ranges of roughly equal size."""
    if n_ranges == 1:
        return []
    keys = table.select(identifier(key))
    sample = keys.orderBy(F.xxhash64(identifier(key))).limit(
        _SAMPLED_KEYS_PER_RANGE * n_ranges
    )
    sorted_keys = sorted(row[0] for row in sample.collect())
    return sorted(
        {
            sorted_keys[len(sorted_keys) * i // n_ranges]
            for i in range(1, n_ranges)
            if sorted_keys
        }
    )


def _get_key_range(bounds: list[Any], range_id: int) -> KeyRange:
    return [None, *bounds, None][range_id : range_id + 2]


def _append_key_range(ranges: list[KeyRange], new_range: KeyRange) -> list[KeyRange]:
    """Return ``ranges`` with ``new_range`` appended, merging it into the last range if they are adjacent."""
    if ranges and new_range[0] is not None and ranges[-1][1] == new_range[0]:
        return [*ranges[:-1], [ranges[-1][0], new_range[1]]]
    return [*ranges, new_range]
