"""Compute the document frequency of each term in an index.

A stored index's dictionary records the length of every posting list, so no entries need to be read as long as it
describes exactly the visible rows. After a patch, with a filter, or with a scope on any column other than the
cluster column, the entries are counted instead, without reading their positions.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions.sql import string
from termweave.operators.batch import QueryBatch
from termweave.operators.index import Index


def get_term_counts(
    index: Index, batch: QueryBatch, prefixes: Sequence[str] | None = None
) -> DataFrame:
    """Return the scope keys, ``term`` and ``n_rows`` for at least every term with one of the sorted ``prefixes``."""
    term_filter = "term != ''"
    if prefixes is not None and batch.is_tiny:
        term_filter = (
            " OR ".join(f"startswith(term, {string(prefix)})" for prefix in prefixes)
            or "false"
        )
    if _can_count_from_dictionary(index, batch.scope):
        dictionary = reduce(
            DataFrame.union,
            (postings.dictionary(prefixes) for postings in index.postings),
        )
        counts = dictionary.where(term_filter).selectExpr(
            *batch.scope_of(), "term", "n_rows"
        )
    else:
        counts = index.admitted(index.terms.where(term_filter)).selectExpr(
            *batch.scope_of(), "term", "1 AS n_rows"
        )
    return counts.groupBy(*batch.scope_keys, "term").agg(
        F.expr("sum(n_rows) AS n_rows")
    )


def _can_count_from_dictionary(index: Index, scope: Sequence[str]) -> bool:
    is_current = bool(index.postings) and all(
        postings.is_exact for postings in index.postings
    )
    return (
        is_current
        and not index.has_row_filter
        and set(scope) <= {index.spec.cluster_by}
    )
