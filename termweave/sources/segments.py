"""Parquet storage layout of a searchable table.

A *segment* consists of four folders. ``rows`` is sorted by key. ``terms`` holds the bucketed posting lists and
``dictionary`` holds their metadata (see ``operators.postings``); each dictionary file covers a range of terms, and
``dictionary.json`` records its first term. ``trigrams`` (see ``build_stored_trigram_entries``) stores each entry's
position under ``trigram_order``. A table's first segment computes that order, and later segments reuse it.

A *patch* is a segment of changed rows plus the keys it ``touched``, which mask those keys in
all earlier data. The cost of a write therefore scales with the change, not with the table size.
"""

from __future__ import annotations

import json
import sys
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial, reduce
from itertools import pairwise
from math import ceil
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termweave.concurrency import run_concurrently
from termweave.functions.sql import identifier
from termweave.operators.changes import LAYER_COLUMN, Patches
from termweave.operators.index import (
    DERIVED_COLUMNS,
    IndexBacking,
    Index,
    in_key_order,
    select_index_columns,
    build_stored_trigram_entries,
    explode_term_entries,
)
from termweave.operators.postings import (
    POSTING_LIST_KEYS,
    Postings,
    described_lists,
    dictionary_schema,
    with_blocks,
    with_empty_terms,
)
from termweave.operators.trigram_order import TrigramOrder
from termweave.settings import IndexSpec
from termweave.sources.buckets import (
    get_bucket_file_patterns,
    read_bucketed,
    write_buckets,
)
from termweave.sources.files import FileSystemClient, unique_folder_path

# Target (min, max) entries per bucket. A segment gets one bucket per core if each would reach the minimum, and more
# buckets if they would exceed the maximum, which is what one task can still sort in memory.
ENTRIES_PER_BUCKET = (50_000, 750_000)
MAX_BUCKETS = 100_000
# Small row groups and pages let lookups of a few keys or posting lists skip most of the data.
ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.row.count.limit": "128",
}
ENTRY_WRITE_OPTIONS = {"compression": "zstd", "parquet.page.row.count.limit": "1024"}

# A half-open key range [low, high); None means unbounded.
KeyRange = Sequence[Any]

_DERIVED_SCHEMA = "search_vector map<string, array<int>>, search_text string"
_ENTRY_SCHEMAS = {
    "terms": "block string, term string, occurrences array<int>",
    "trigrams": "n_trigrams int, trigram string, n_commoner int",
}
# Each file's first term is truncated to this many characters for storage and comparison.
_RANGE_PREFIX_LENGTH = 32
_MAX_STRING_SENTINEL = chr(sys.maxunicode) * (_RANGE_PREFIX_LENGTH + 1)


@dataclass(frozen=True)
class Segments:
    """A snapshot of a table's data.

    Attributes:
        schema: the table schema, excluding derived columns.
        names: the base segments, whose keys do not overlap.
        patches: the number of keys touched by each patch, ordered from oldest to newest.
        history: folders holding the ``touched`` keys of patches that have been compacted into the segments.
        hidden: the key ranges masked in each folder because they have been compacted into a newer segment.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    spec: IndexSpec | None
    names: Sequence[str]
    patches: Mapping[str, int]
    history: Sequence[str]
    hidden: Mapping[str, Sequence[KeyRange]]

    def rows(self) -> DataFrame:
        """Return the current rows."""
        return self._current_rows(self.names)

    def index(self) -> Index:
        """Return the index DataFrames used by a search."""
        parts = ("rows", "terms", "trigrams")
        rows, terms, trigrams = (
            self._layered(part, self._read(part, self.names)) for part in parts
        )
        layer_cols = [LAYER_COLUMN] if self.patches else []
        positional = trigrams.where("trigram != ''")
        stored_index = Index(
            self.spec,
            rows=rows.drop(*DERIVED_COLUMNS),
            vectors=select_index_columns(rows, self.spec, "search_vector", *layer_cols),
            texts=select_index_columns(rows, self.spec, "search_text", *layer_cols),
            terms=terms.where("term != ''").drop("block"),
            trigrams=positional.drop("n_commoner"),
            sizes=trigrams.where("trigram = ''").drop("trigram", "n_commoner"),
            backing=IndexBacking.SORTED_ENTRIES,
            trigram_order=cache(self._trigram_order),
            positional=positional,
            postings=tuple(map(self._postings, [*self.names, *self.patches])),
        )
        return stored_index.under(self._patches()) if self.patches else stored_index

    def _trigram_order(self) -> TrigramOrder:
        return TrigramOrder(
            FileSystemClient(self.spark, self.folder).read_bytes(
                f"{self.folder}/{self.names[0]}/trigram_order"
            )
        )

    def _postings(self, name: str) -> Postings:
        fs = FileSystemClient(self.spark, self.folder)
        folder = f"{self.folder}/{name}"
        load_layout = cache(
            lambda: json.loads(fs.read_text(f"{folder}/dictionary.json"))
        )
        layer = [*self.patches].index(name) + 1 if name in self.patches else 0

        def read_dictionary(prefixes: Sequence[str] | None) -> DataFrame:
            first_terms = load_layout()["first_terms"]
            matching_files = (
                first_terms
                if prefixes is None
                else _filter_files_by_prefix(first_terms, prefixes)
            )
            paths = [""] if len(matching_files) == len(first_terms) else matching_files
            return self._scan(
                "dictionary", *(f"{folder}/dictionary/{path}" for path in paths)
            )

        def read_entries(buckets: Collection[int] | None) -> DataFrame:
            path = f"{folder}/terms"
            n_buckets = load_layout()["n_buckets"]
            if buckets is None:
                stored = read_bucketed(
                    self.spark,
                    fs.qualified(path),
                    self._schema_of("terms"),
                    POSTING_LIST_KEYS,
                    n_buckets,
                )
            else:
                stored = self._scan(
                    "terms",
                    *(
                        [path]
                        if len(buckets) == n_buckets
                        else get_bucket_file_patterns(path, buckets)
                    ),
                )
            visible = self._shown(stored, "terms", name)
            return (
                visible.selectExpr("*", f"{layer} AS {LAYER_COLUMN}")
                if self.patches
                else visible
            )

        def get_block_count() -> int:
            return load_layout().get("n_blocks", sys.maxsize)

        return Postings(
            read_dictionary,
            read_entries,
            get_block_count,
            is_exact=not self.patches and name not in self.hidden,
        )

    def patched_rows(self) -> DataFrame:
        """Return the current rows stored in patches, in key order."""
        return in_key_order(self._current_rows([]), self.spec.key)

    def versions(self) -> DataFrame:
        """Return ``row_key`` and the highest ``version`` for every key that was ever touched."""
        return _get_max_version_per_key(
            self._read("touched", [*self.history, *self.patches])
        )

    def patched_keys(self) -> DataFrame:
        """Like ``versions``, but limited to the current patches."""
        return _get_max_version_per_key(self._read("touched", list(self.patches)))

    def write(
        self, rows: DataFrame, touched_keys: DataFrame | None = None
    ) -> tuple[str, int]:
        """Write a new segment or patch and return its name and row count.

        If the table is searchable, ``rows`` must include the derived columns and be sorted with ``in_key_order``.
        """
        folder = unique_folder_path(f"{self.folder}/")
        observation = Observation()
        name = folder.rpartition("/")[2]
        metrics = ["count(*) AS n_rows"]
        options = {}
        if self.spec:
            metrics.append("coalesce(sum(size(search_vector)), 0) AS n_entries")
            options = ROW_WRITE_OPTIONS | {
                f"parquet.bloom.filter.enabled#{self.spec.key}": "true",
                "parquet.bloom.filter.adaptive.enabled": "true",
            }
        rows.observe(observation, *map(F.expr, metrics)).write.options(
            **options
        ).parquet(f"{folder}/rows")
        jobs = self._index_jobs(name, **observation.get) if self.spec else []
        if touched_keys is not None:
            jobs.append(partial(touched_keys.write.parquet, f"{folder}/touched"))
        run_concurrently(self.spark, *jobs)
        return name, observation.get["n_rows"]

    def _index_jobs(
        self, name: str, n_rows: int, n_entries: int
    ) -> list[Callable[[], None]]:
        """Return the jobs that build a segment's indexes from its written rows."""
        fs = FileSystemClient(self.spark, self.folder)
        folder = f"{self.folder}/{name}"
        rows = self._read("rows", [name])
        min_buckets, max_buckets = (
            ceil(n_entries / size) for size in reversed(ENTRIES_PER_BUCKET)
        )
        n_buckets = min(
            max(
                1,
                min_buckets,
                min(max_buckets, self.spark.sparkContext.defaultParallelism),
            ),
            MAX_BUCKETS,
        )
        vectors = with_blocks(
            select_index_columns(rows, self.spec, "search_vector"),
            n_rows,
            self.spec.cluster_by,
        )

        def write_dictionary(entries: DataFrame) -> None:
            dictionary = described_lists(
                entries, self.spec.cluster_by, n_buckets, n_entries
            )
            observation = Observation()
            dictionary = dictionary.observe(
                observation, F.expr("count_if(term = '') AS n_blocks")
            )
            dictionary.write.options(**ENTRY_WRITE_OPTIONS).parquet(
                f"{folder}/dictionary"
            )
            first_rows = self._scan("dictionary", f"{folder}/dictionary").where(
                "_metadata.row_index = 0"
            )
            first_terms = first_rows.selectExpr(
                "_metadata.file_name", f"left(term, {_RANGE_PREFIX_LENGTH})"
            )
            layout = {
                "n_buckets": n_buckets,
                "first_terms": dict(first_terms.collect()),
                **observation.get,
            }
            fs.create(f"{folder}/dictionary.json", json.dumps(layout).encode())

        def write_trigrams() -> None:
            texts = select_index_columns(rows, self.spec, "search_text")
            order = (
                self._trigram_order() if self.names else TrigramOrder.of_texts(texts)
            )
            fs.create(f"{folder}/trigram_order", order.grades)
            positional = build_stored_trigram_entries(texts, order.text_entries)
            positional.write.parquet(f"{folder}/trigrams", compression="zstd")

        def write_terms() -> None:
            path = fs.qualified(f"{folder}/terms")
            entries = with_empty_terms(explode_term_entries(vectors), vectors)
            write_buckets(
                entries,
                path,
                POSTING_LIST_KEYS,
                n_buckets,
                n_entries,
                **ENTRY_WRITE_OPTIONS,
            )
            write_dictionary(
                read_bucketed(
                    self.spark,
                    path,
                    self._schema_of("terms"),
                    POSTING_LIST_KEYS,
                    n_buckets,
                )
            )

        return [write_terms, write_trigrams]

    def _current_rows(self, names: Sequence[str]) -> DataFrame:
        rows = self._layered("rows", self._read("rows", names))
        return (
            self._patches().current_stored(rows, self.spec.key)
            if self.patches
            else rows
        )

    def _layered(self, part: str, base: DataFrame) -> DataFrame:
        return (
            self._stacked(part, LAYER_COLUMN).unionByName(
                base.selectExpr("*", f"0 AS {LAYER_COLUMN}")
            )
            if self.patches
            else base
        )

    def _patches(self) -> Patches:
        touched_keys = self._stacked("touched", "_touched_in").selectExpr(
            "row_key AS _touched_key", "_touched_in"
        )
        return Patches(touched_keys, sum(self.patches.values()))

    def _stacked(self, part: str, layer_col: str) -> DataFrame:
        layers = (
            self._read(part, [name]).selectExpr("*", f"{layer} AS {layer_col}")
            for layer, name in enumerate(self.patches, start=1)
        )
        return reduce(DataFrame.unionByName, layers)

    def _read(self, part: str, names: Sequence[str]) -> DataFrame:
        paths = {name: f"{self.folder}/{name}/{part}" for name in names}
        unmasked_paths = [paths[name] for name in names if name not in self.hidden]
        masked_dfs = [
            self._shown(self._scan(part, paths[name]), part, name)
            for name in names
            if name in self.hidden
        ]
        return reduce(
            DataFrame.union,
            (
                [self._scan(part, *unmasked_paths), *masked_dfs]
                if unmasked_paths or not masked_dfs
                else masked_dfs
            ),
        )

    def _scan(self, part: str, *paths: str) -> DataFrame:
        return self.spark.read.schema(self._schema_of(part)).parquet(*paths)

    def _shown(self, stored: DataFrame, part: str, name: str) -> DataFrame:
        if name not in self.hidden:
            return stored
        key = self.spec.key if part == "rows" else "row_key"
        return stored.where(
            ~reduce(or_, (in_range(key, key_range) for key_range in self.hidden[name]))
        )

    def _schema_of(self, part: str) -> str:
        if part == "rows":
            return (
                f"{self.schema.toDDL()}, {_DERIVED_SCHEMA}"
                if self.spec
                else self.schema.toDDL()
            )
        key_schema = StructType().add("row_key", self.schema[self.spec.key].dataType)
        if part == "touched":
            return f"{key_schema.toDDL()}, version bigint"
        if part == "dictionary":
            cluster_ddl = (
                [StructType([self.schema[self.spec.cluster_by]]).toDDL()]
                if self.spec.cluster_by
                else []
            )
            return ", ".join(
                [dictionary_schema(key_schema[0].dataType.simpleString()), *cluster_ddl]
            )
        return f"{StructType([*key_schema, *(self.schema[c] for c in self.spec.include)]).toDDL()}, {_ENTRY_SCHEMAS[part]}"


def in_range(key: str, keys: KeyRange) -> Column:
    """Return a predicate that checks whether the ``key`` column is in the half-open range ``keys``."""
    column, (low, high) = F.col(identifier(key)), keys
    return (F.lit(True) if low is None else column >= low) & (
        F.lit(True) if high is None else column < high
    )


def _filter_files_by_prefix(
    first_terms: Mapping[str, str], prefixes: Sequence[str]
) -> list[str]:
    """Return the dictionary files that may contain a term starting with one of the sorted ``prefixes``."""
    truncated = [prefix[:_RANGE_PREFIX_LENGTH] for prefix in prefixes]
    upper_bounds = dict(
        pairwise([*sorted(set(first_terms.values())), _MAX_STRING_SENTINEL])
    )
    return [
        file
        for file, first in first_terms.items()
        if _range_overlaps_prefixes(first, upper_bounds[first], truncated)
    ]


def _range_overlaps_prefixes(first: str, last: str, prefixes: Sequence[str]) -> bool:
    """Check whether a string between ``first`` and ``last`` can start with one of the sorted ``prefixes``."""

    def find_next_prefix(text: str) -> Sequence[str]:
        position = bisect_left(prefixes, text)
        return prefixes[position : position + 1]

    first_has_prefix = any(
        first[:length] in find_next_prefix(first[:length])
        for length in range(1, len(first))
    )
    return first_has_prefix or any(prefix <= last for prefix in find_next_prefix(first))


def _get_max_version_per_key(touched_keys: DataFrame) -> DataFrame:
    return touched_keys.groupBy("row_key").agg(F.expr("max(version) AS version"))
