"""Ranked, typo-tolerant text search over Spark tables."""

from termweave.errors import ConcurrentWriteError, NotSearchableError
from termweave.operators.filters import (
    Filter,
    compare,
    equals,
    none_of,
    one_of,
    trashed,
)
from termweave.operators.index import Index, with_search_columns
from termweave.operators.lexicon import dictionary_of, stop_list
from termweave.operators.ordering import SortKey, order_by
from termweave.plans.completion import completions
from termweave.plans.facets import facet_counts
from termweave.plans.paging import Paging
from termweave.plans.results import Results
from termweave.plans.search import search
from termweave.settings import IndexSpec, Settings
from termweave.sources.result_table import ResultTable
from termweave.sources.searchable_table import SearchableTable

__all__ = [
    "ConcurrentWriteError",
    "Filter",
    "Index",
    "IndexSpec",
    "NotSearchableError",
    "Paging",
    "ResultTable",
    "Results",
    "SearchableTable",
    "Settings",
    "SortKey",
    "compare",
    "completions",
    "dictionary_of",
    "equals",
    "facet_counts",
    "none_of",
    "one_of",
    "order_by",
    "search",
    "stop_list",
    "trashed",
    "with_search_columns",
]
