"""Index configuration (``IndexSpec``) and query-time configuration (``Settings``)."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, fields, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from termweave.functions.analyzers import ANALYZERS, DEFAULT_ANALYZER
from termweave.functions.query_forms import SHORT_LENGTH
from termweave.functions.ranking import DEFAULT_WEIGHTS
from termweave.functions.vectors import WEIGHT_LABELS

DEFAULT_MAX_LENGTH = 1000
RANK_FUNCTIONS = ("frequency", "cover_density")
STRATEGIES = ("adaptive", "fts_only", "hybrid")
TRIGRAM_FUNCTIONS = ("similarity", "word_similarity", "strict_word_similarity")
_ENTRY_COLUMNS = frozenset(
    "row_key term block occurrences trigram trigrams n_trigrams n_commoner".split()
)
_POSTING_LIST_COLUMNS = frozenset(
    "bucket n_rows marks first_key best_value best_key best_letter most_occurrences".split()
)


def _require_one_of(name: str, value: object, allowed: Collection[str]) -> None:
    if value not in allowed:
        raise ValueError(f"{name} must be one of {', '.join(allowed)}, not {value!r}")


@dataclass(frozen=True)
class Dictionary:
    """Persisted stop words and synonyms, from ``dictionary_of`` or ``stop_list``. Equality is based on content."""

    folder: str = field(compare=False)
    n_entries: int
    digest: int

    def entries(self, spark: SparkSession) -> DataFrame:
        """Read the mapping from each ``word`` to its replacement ``term``, which is empty for stop words."""
        return spark.read.schema("word string, term string").parquet(self.folder)


@dataclass(frozen=True)
class IndexSpec:
    """The search index definition for a table.

    Attributes:
        key: the primary key column; must be unique and non-null.
        weights: the searchable columns in order, each mapped to a weight label from A (highest) to D.
        analyzer: 'simple_unaccent' ignores case and accents, 'simple' only case. 'english', 'german',
            'french' and 'spanish' ignore case and apply stemming. 'token_classes' keeps addresses and
            numbers as single tokens.
        max_length: the maximum number of characters of search text used for fuzzy matching; 0 means
            no limit. Full-text matching always uses the whole text.
        include: columns copied into every index entry. Filters on them are pushed down to the index
            scan, and a search can be scoped by one of them.
        dictionary: stop words and synonyms, applied to rows and queries before stemming.
        cluster_by: the included column that searches are usually scoped or filtered by, such as a shop.
            A stored index is clustered by this column, so such searches skip entries with other values.
    """

    key: str
    weights: Mapping[str, str]
    analyzer: str = DEFAULT_ANALYZER
    max_length: int = DEFAULT_MAX_LENGTH
    include: tuple[str, ...] = ()
    dictionary: Dictionary | None = None
    cluster_by: str | None = None

    def __post_init__(self) -> None:
        if not self.weights:
            raise ValueError("an index needs at least one column with a weight")
        for column, weight in self.weights.items():
            _require_one_of(f"the weight of {column!r}", weight, sorted(WEIGHT_LABELS))
        _require_one_of("analyzer", self.analyzer, ANALYZERS)
        if self.cluster_by is not None and self.cluster_by not in self.include:
            raise ValueError(
                f"the cluster column {self.cluster_by!r} must be included in the index"
            )
        if conflicts := _ENTRY_COLUMNS.intersection(
            self.include
        ) | _POSTING_LIST_COLUMNS.intersection([self.cluster_by]):
            raise ValueError(
                f"index entries have columns of their own named {', '.join(sorted(conflicts))}"
            )
        object.__setattr__(self, "weights", dict(self.weights))
        object.__setattr__(self, "include", tuple(self.include))

    def check(self, schema: StructType) -> None:
        """Raise ``ValueError`` if ``schema`` lacks a required column or a searchable column is not a string."""
        for column in (self.key, *self.weights, *self.include):
            if column not in schema.names:
                raise ValueError(f"the table has no column {column!r}")
        for column in self.weights:
            if not isinstance(schema[column].dataType, StringType):
                raise ValueError(
                    f"column {column!r} is not text and cannot be searched"
                )


@dataclass(frozen=True)
class Settings:
    """Query-time settings for matching and scoring.

    Attributes:
        query_strategy: 'fts_only' matches terms, 'hybrid' also matches by trigrams, and 'adaptive'
            runs 'fts_only' and falls back to 'hybrid' for queries with too few hits.
        prefix_fast_path: use only prefix matching for single words shorter than
            ``prefix_fast_path_max_length``, regardless of the strategy.
        fts_weight: the weight of the text rank in the score.
        trigram_weight: the weight of the trigram similarity in the score.
        trigram_function: the trigram similarity function; a row matches at or above ``trigram_threshold``.
        rank_function: 'frequency' (which ranks multiple required words by proximity) or
            'cover_density'.
        rank_weights: the multipliers for the weight labels D, C, B and A.
        rank_normalization: a bit mask, see ``functions.ranking.normalize_rank``.
        total_count: report the total hit count instead of the number of hits returned.
    """

    query_strategy: str = "adaptive"
    prefix_fast_path: bool = True
    prefix_fast_path_max_length: int = SHORT_LENGTH
    fts_weight: float = 2.0
    trigram_weight: float = 1.0
    trigram_function: str = "similarity"
    trigram_threshold: float = 0.3
    rank_function: str = "frequency"
    rank_weights: tuple[float, ...] = DEFAULT_WEIGHTS
    rank_normalization: int = 32
    total_count: bool = False

    def __post_init__(self) -> None:
        _require_one_of("query_strategy", self.query_strategy, STRATEGIES)
        _require_one_of("trigram_function", self.trigram_function, TRIGRAM_FUNCTIONS)
        _require_one_of("rank_function", self.rank_function, RANK_FUNCTIONS)
        if not 0 < self.trigram_threshold <= 1:
            raise ValueError("trigram_threshold must be above 0 and at most 1")
        if len(self.rank_weights) != len(WEIGHT_LABELS) or not all(
            0 < weight <= 1 for weight in self.rank_weights
        ):
            raise ValueError("rank_weights must be four numbers above 0 and at most 1")
        if self.rank_normalization not in range(64):
            raise ValueError("rank_normalization must be a whole number from 0 to 63")
        object.__setattr__(self, "rank_weights", tuple(self.rank_weights))

    def override(self, **overrides: Any) -> Settings:
        """Return a copy with the given fields replaced, e.g. to apply table-level overrides to global settings."""
        for name in overrides:
            _require_one_of(
                "a setting", name, [setting.name for setting in fields(self)]
            )
        return replace(self, **overrides)

    @property
    def short_length(self) -> int:
        """The exclusive upper bound on query length for the prefix fast path, or 0 if it is disabled."""
        return self.prefix_fast_path_max_length if self.prefix_fast_path else 0


DEFAULT_SETTINGS = Settings()
FTS_ONLY = Settings(query_strategy="fts_only", prefix_fast_path=False)
HYBRID = Settings(query_strategy="hybrid", prefix_fast_path=False)
