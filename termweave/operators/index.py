"""Deriving search columns and inverted index entries from a table."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from enum import Enum
from functools import cache, partial, reduce
from operator import and_
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from termweave.functions.analyzers import terms
from termweave.functions.sql import Sql, force_eager_eval, identifier, struct
from termweave.functions.trigrams import encode_trigram, trigram_set
from termweave.functions.vectors import (
    build_vectors_batched,
    search_text,
    search_vector,
    sorted_tokens,
)
from termweave.operators import parcels
from termweave.operators.changes import LAYER_COLUMN, Patches
from termweave.operators.filters import Filter, build_pushdown_filter
from termweave.operators.joins import (
    broadcast_if_few,
    is_binary_comparable,
    spread,
    get_task_count_by_bytes,
)
from termweave.operators.lexicon import Lexicon, can_change_words, with_final_terms
from termweave.operators.postings import Postings
from termweave.operators.trigram_order import TrigramOrder
from termweave.settings import IndexSpec
from termweave.sources.files import estimate_input_size
from termweave.sources.workspace import materialize

DERIVED_COLUMNS = ("search_vector", "search_text")
# Up to this many keys are pushed down into the scan of a stored table, provided it has enough rows per key.
MAX_PUSHDOWN_KEYS = 5_000
ROWS_PER_PUSHDOWN_KEY = 50
# The trigram entries of shorter texts are stored in trigram order; see ``build_stored_trigram_entries``.
LONG_TEXT_CHARACTERS = 200

_KEYED_FRAMES = ("vectors", "texts", "terms", "trigrams", "sizes")


def with_search_columns(table: DataFrame, spec: IndexSpec) -> DataFrame:
    """Add ``search_vector`` and ``search_text``. Spark computes only those that are used downstream."""
    spec.check(table.schema)
    return _analyze_table(spread(table, spec.key), spec)


def analyze_in_key_order(table: DataFrame, spec: IndexSpec) -> DataFrame:
    """Like ``with_search_columns``, but sorted by key. The rows are sorted first, while they are still narrow."""
    return _analyze_for_write(table, spec, in_key_order)


def in_key_order(rows: DataFrame, key: str) -> DataFrame:
    """Range-partition and sort rows by key, in partitions that fit in memory. Large inputs are shuffled packed."""
    key_column = F.col(identifier(key))
    n_tasks = get_task_count_by_bytes(rows)
    (n_ranges,) = n_tasks or [rows.sparkSession.sparkContext.defaultParallelism]
    is_large = estimate_input_size(rows)[1] >= parcels.MIN_PACKED_BYTES
    if not (
        is_large
        and is_binary_comparable(rows, key)
        and parcels.can_pack(rows, n_ranges)
    ):
        return rows.repartitionByRange(*n_tasks, key_column).sortWithinPartitions(
            key_column
        )
    range_key = key_column.cast(
        "binary" if isinstance(rows.schema[key].dataType, StringType) else "bigint"
    )
    bounds = parcels.sample_range_bounds(rows, range_key, rows.count(), n_ranges)
    return parcels.partition_by_range(rows, range_key, bounds).sortWithinPartitions(
        key_column
    )


def _analyze_for_write(
    table: DataFrame,
    spec: IndexSpec,
    partitioner: Callable[[DataFrame, str], DataFrame],
) -> DataFrame:
    """Analyze a table that is about to be written. If the terms depend on a vocabulary, it is computed eagerly."""
    table = table.drop(*DERIVED_COLUMNS)
    if not can_change_words(spec.analyzer, spec.dictionary):
        return _analyze_table(partitioner(table, spec.key), spec, in_bulk=True)
    words = f"concat({', '.join(terms(identifier(column), spec.analyzer) for column in spec.weights)})"
    row_id = struct(
        {
            "key": identifier(spec.key),
            "text": f"xxhash64({search_text(spec.weights, 0)})",
        }
    )
    lexicon = Lexicon.of(
        spread(table, spec.key), row_id, words, spec.analyzer, spec.dictionary
    )
    analyzed = _analyze_table(
        partitioner(lexicon.prepared(table), spec.key), spec, lexicon, in_bulk=True
    )
    return analyzed.select(*map(identifier, table.columns), *DERIVED_COLUMNS)


def has_int_or_string_key(table: DataFrame, key: str) -> bool:
    """Return whether the key is an integer or a string, and so can be serialized in a filter or a manifest."""
    return isinstance(table.schema[key].dataType, IntegralType | StringType)


def _analyze_table(
    table: DataFrame,
    spec: IndexSpec,
    lexicon: Lexicon | None = None,
    in_bulk: bool = False,
) -> DataFrame:
    """Add the derived columns. Analysis and sorting are separate projections, as Spark has no codegen under lambdas."""
    term_arrays = {
        f"_terms_{i}": weight for i, weight in enumerate(spec.weights.values())
    }
    term_exprs = (
        f"{terms(identifier(c), spec.analyzer)} AS {name}"
        for c, name in zip(spec.weights, term_arrays)
    )
    rows = table.drop(*DERIVED_COLUMNS).selectExpr("*", *term_exprs)
    final_terms = f"concat({', '.join(term_arrays)})"
    vector = search_vector("_tokens")
    if can_change_words(spec.analyzer, spec.dictionary):
        if lexicon:
            rows = rows.withColumn("_final_terms", lexicon.final_terms(final_terms))
        else:
            rows = with_final_terms(
                rows, spec.key, final_terms, spec.analyzer, spec.dictionary
            )
        final_terms = "_final_terms"
        vector = f"map_filter({vector}, (term, codes) -> term != '')"
    if in_bulk:
        rows = rows.withColumn(
            "_vector", build_vectors_batched(term_arrays, final_terms)
        )
        vector = "_vector"
    else:
        rows = rows.selectExpr(
            "*", f"{sorted_tokens(term_arrays, final_terms)} AS _tokens"
        )
    return rows.selectExpr(
        *(
            identifier(column)
            for column in table.columns
            if column not in DERIVED_COLUMNS
        ),
        f"{vector} AS search_vector",
        f"{search_text(spec.weights, spec.max_length)} AS search_text",
    )


def select_index_columns(rows: DataFrame, spec: IndexSpec, *columns: Sql) -> DataFrame:
    """Select ``row_key``, the included columns and ``columns``: the common schema of all index DataFrames."""
    return rows.selectExpr(
        f"{identifier(spec.key)} AS row_key", *map(identifier, spec.include), *columns
    )


def select_search_vectors(table: DataFrame, spec: IndexSpec) -> DataFrame:
    """Select each row's ``search_vector``."""
    return select_index_columns(with_search_columns(table, spec), spec, "search_vector")


def select_search_texts(table: DataFrame, spec: IndexSpec) -> DataFrame:
    """Select each row's ``search_text``."""
    return select_index_columns(
        spread(table, spec.key),
        spec,
        f"{search_text(spec.weights, spec.max_length)} AS search_text",
    )


def explode_term_entries(vectors: DataFrame) -> DataFrame:
    """Explode ``search_vector`` into one row per ``term`` with its ``occurrences``.

    A plain explode would make Spark compute each vector a second time to test it for emptiness.
    """
    entries = vectors.selectExpr(
        "* EXCEPT (search_vector)",
        "explode_outer(search_vector) AS (term, occurrences)",
    )
    return entries.where("term IS NOT NULL")


def to_trigram_sets(texts: DataFrame) -> DataFrame:
    """Replace ``search_text`` with its set of ``trigrams``."""
    return texts.selectExpr(
        "* EXCEPT (search_text)", f"{trigram_set('search_text')} AS trigrams"
    )


def explode_trigram_sets(trigram_sets: DataFrame) -> DataFrame:
    """Explode ``trigrams`` into one row per ``trigram``, with the size of its set as ``n_trigrams``."""
    return (
        trigram_sets.selectExpr("*", "size(trigrams) AS n_trigrams")
        .selectExpr("* EXCEPT (trigrams)", "explode_outer(trigrams) AS trigram")
        .where("trigram IS NOT NULL")
    )


def trigram_entries(texts: DataFrame) -> DataFrame:
    """Explode ``search_text`` into one entry per distinct trigram."""
    return explode_trigram_sets(to_trigram_sets(texts))


def build_sorted_term_entries(vectors: DataFrame) -> DataFrame:
    """Build term entries in storage order: each file holds a range of terms, and a frequent term spans several."""
    return (
        explode_term_entries(vectors)
        .repartitionByRange("term", "row_key")
        .sortWithinPartitions("term")
    )


def sort_trigram_entries(entries: DataFrame) -> DataFrame:
    """Sort trigram entries within each partition. Even a few queries need most trigrams, so there is no shuffle.

    Sets of under 64, 128 and 256 trigrams come first, in that order. Only small sets can be similar to a short
    query, so its scan skips the pages of all other sets.
    """
    size_class = "bigint(int(n_trigrams >= 64) + int(n_trigrams >= 128) + int(n_trigrams >= 256))"
    return entries.sortWithinPartitions(
        F.expr(f"shiftleft({size_class}, 60) | {encode_trigram('trigram')}")
    )


def build_stored_trigram_entries(
    texts: DataFrame, build_entries: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Build all trigram entries for ``texts`` in storage order.

    Entries of short texts, which short queries look up, are sorted by trigram. Entries of long texts are the vast
    majority, and only long queries read them. They stay grouped by row, which needs no sort and lets
    Parquet store their repeated values once. In a large table the short texts are repartitioned first, so that each
    partition's entries can be sorted in memory regardless of the input split size.
    """
    is_long = f"length(search_text) >= {LONG_TEXT_CHARACTERS}"
    short_texts = texts.where(f"NOT {is_long}")
    if n_tasks := get_task_count_by_bytes(texts):
        short_texts = short_texts.repartition(*n_tasks, "row_key")
    return build_entries(texts.where(is_long)).union(
        sort_trigram_entries(build_entries(short_texts))
    )


class IndexBacking(Enum):
    """How much of an index is read from files instead of being computed."""

    NONE = "nothing"
    COLUMNS = "the derived columns"
    SORTED_ENTRIES = (
        "also the entries, sorted so that a filter on them skips most of the data"
    )


@dataclass(frozen=True)
class Index:
    """The DataFrames that a search reads. All except ``rows`` have ``row_key`` and the included columns.

    Attributes:
        rows: the source table's columns.
        vectors: ``search_vector`` per row.
        texts: ``search_text`` per row.
        terms: see ``explode_term_entries``.
        trigrams: see ``trigram_entries``.
        sizes: ``n_trigrams`` per row.
        trigram_order: loads the stored order or, if the index has none, computes one on the first call.
        positional: for a stored index, ``trigrams`` with their positions in that order; see ``positional_entries``.
        has_row_filter: whether a filter could only be applied to ``rows``; see ``admitted``.
        overrides: table-level settings, which take precedence over those passed to a search.
        postings: for a stored index, the posting lists of its segments and patches, including stale rows.
        n_stored: the approximate row count of a stored index.
        layered: for a table with ``patches``, its DataFrames as stored, including stale rows.
    """

    spec: IndexSpec
    rows: DataFrame
    vectors: DataFrame
    texts: DataFrame
    terms: DataFrame
    trigrams: DataFrame
    sizes: DataFrame
    backing: IndexBacking
    trigram_order: Callable[[], TrigramOrder]
    positional: DataFrame | None = None
    has_row_filter: bool = False
    overrides: Mapping[str, Any] = field(default_factory=dict)
    postings: tuple[Postings, ...] = ()
    n_stored: int = 0
    layered: Index | None = None
    patches: Patches | None = None

    @classmethod
    def of(cls, table: DataFrame, spec: IndexSpec, **overrides: Any) -> Index:
        """Index a table without storing it. Nothing is computed until it is searched."""
        index = cls._around(
            table,
            spec,
            select_search_vectors(table, spec),
            select_search_texts(table, spec),
            IndexBacking.NONE,
        )
        return replace(index, overrides=overrides)

    @classmethod
    def _around(
        cls,
        rows: DataFrame,
        spec: IndexSpec,
        vectors: DataFrame,
        texts: DataFrame,
        backing: IndexBacking,
    ) -> Index:
        n_trigrams = force_eager_eval(f"size({trigram_set('search_text')})")
        sizes = texts.selectExpr(
            "* EXCEPT (search_text)", f"{n_trigrams} AS n_trigrams"
        )
        get_trigram_order = cache(partial(TrigramOrder.of_texts, texts))
        return cls(
            spec,
            rows,
            vectors,
            texts,
            explode_term_entries(vectors),
            trigram_entries(texts),
            sizes,
            backing,
            get_trigram_order,
        )

    def positional_entries(self) -> DataFrame:
        """Return ``trigrams`` with ``n_commoner``, the number of the row's trigrams earlier in ``trigram_order``."""
        return (
            self.trigram_order().entries(to_trigram_sets(self.texts))
            if self.positional is None
            else self.positional
        )

    def _each_frame(
        self, transform: Callable[[DataFrame], DataFrame]
    ) -> dict[str, DataFrame]:
        frames = {name: getattr(self, name) for name in (*_KEYED_FRAMES, "positional")}
        return {name: transform(df) for name, df in frames.items() if df is not None}

    def materialized(self) -> Index:
        """Return this index with the derived columns of its remaining rows materialized for repeated reads."""
        if self.backing is not IndexBacking.NONE:
            return self
        derived = materialize(
            select_index_columns(
                _analyze_for_write(self.rows, self.spec, spread),
                self.spec,
                *DERIVED_COLUMNS,
            )
        )
        vectors = derived.drop("search_text")
        texts = derived.drop("search_vector")
        materialized_index = self._around(
            self.rows, self.spec, vectors, texts, IndexBacking.COLUMNS
        )
        return replace(
            materialized_index,
            overrides=self.overrides,
            trigram_order=self.trigram_order,
        )

    def patched(self, upserted_rows: DataFrame, changed_keys: DataFrame) -> Index:
        """Return a preview of this index with ``changed_keys`` removed and ``upserted_rows`` added."""
        keys = changed_keys.selectExpr(f"{identifier(self.spec.key)} AS row_key")
        patch = Index.of(
            upserted_rows.select(*map(identifier, self.rows.columns)), self.spec
        ).materialized()
        frames = {
            name: getattr(self, name)
            .join(keys, "row_key", "left_anti")
            .unionByName(getattr(patch, name))
            for name in _KEYED_FRAMES
        }
        rows = patch.rows.unionByName(
            self.rows.join(changed_keys, self.spec.key, "left_anti")
        )
        return replace(
            self,
            rows=rows,
            positional=None,
            postings=(),
            layered=None,
            patches=None,
            **frames,
        )

    def under(self, patches: Patches) -> Index:
        """Return the current state of an index whose DataFrames record each row's layer."""
        rows = patches.current_stored(self.rows, self.spec.key)
        return replace(
            self,
            rows=rows,
            layered=self,
            patches=patches,
            **self._each_frame(patches.current_stored),
        )

    @property
    def layer(self) -> list[str]:
        """The column that distinguishes the stored versions of a row, if these DataFrames include stale ones."""
        return [LAYER_COLUMN] if LAYER_COLUMN in self.texts.columns else []

    def looked_up(self, lookup: Callable[[Index], DataFrame]) -> DataFrame:
        """Run ``lookup`` against the index entries. It must preserve the ``layer`` column of the index it receives.

        In a table with patches, only the lookup results are checked for staleness, not all entries.
        """
        return (
            self.patches.current(lookup(self.layered)) if self.patches else lookup(self)
        )

    def partners(
        self, pairs: DataFrame, n_pairs: int, get_frame: Callable[[Index], DataFrame]
    ) -> DataFrame:
        """Return a keyed DataFrame to join with ``pairs``, which has at most ``n_pairs`` rows.

        Stored rows are sorted by key and have Bloom filters, so pushing down a few keys skips nearly all
        row groups and pages. If there are fewer pairs than patched keys, only their rows are checked for staleness.
        """
        is_selective = (
            n_pairs <= MAX_PUSHDOWN_KEYS
            and n_pairs * ROWS_PER_PUSHDOWN_KEY < self.n_stored
        )
        if is_selective and has_int_or_string_key(self.rows, self.spec.key):
            key_filter = build_pushdown_filter(
                "row_key", (row.row_key for row in pairs.select("row_key").collect())
            )
            return self.looked_up(
                lambda stored_index: get_frame(stored_index).where(key_filter)
            )
        if not self.patches or self.patches.n_keys <= n_pairs:
            return get_frame(self)
        keys = broadcast_if_few(pairs.select("row_key"), n_pairs)
        return self.looked_up(
            lambda stored_index: get_frame(stored_index).join(
                keys, "row_key", "left_semi"
            )
        )

    def where(self, *filters: Filter) -> Index:
        """Restrict this index to the rows that pass all filters. Rows that are filtered out are never analyzed."""
        if filters and self.backing is IndexBacking.NONE:
            filtered_rows = self.rows.where(
                reduce(and_, (row_filter.condition for row_filter in filters))
            )
            return Index.of(filtered_rows, self.spec, **self.overrides)
        index = self
        for row_filter in filters:
            index = replace(index, rows=index.rows.where(row_filter.condition))
            if set(row_filter.columns) <= set(self.spec.include):
                index = index._with_entries_where(row_filter)
            else:
                index = replace(index, has_row_filter=True)
        return index

    def _with_entries_where(self, row_filter: Filter) -> Index:
        frames = self._each_frame(lambda df: df.where(row_filter.condition))
        is_cluster_filter = set(row_filter.columns) <= {self.spec.cluster_by}
        postings = tuple(
            segment.where(row_filter.condition, is_cluster_filter)
            for segment in self.postings
        )
        layered = self.layered and self.layered._with_entries_where(row_filter)
        return replace(self, postings=postings, layered=layered, **frames)

    def keyed_rows(self, *columns: Sql) -> DataFrame:
        """Select ``row_key`` and the given expressions over the source table's columns."""
        return self.rows.selectExpr(f"{identifier(self.spec.key)} AS row_key", *columns)

    def admitted(self, pairs: DataFrame) -> DataFrame:
        """Drop pairs whose row fails a filter that could not be applied to the index entries."""
        return (
            pairs.join(self.keyed_rows(), "row_key", "left_semi")
            if self.has_row_filter
            else pairs
        )
