"""Autocomplete the last word of a query from the terms of an index.

Terms are aggregated before they are joined to prefixes, and prefixes are deduplicated before the lookup.
The cost therefore scales with the vocabulary size plus the number of requests, rather than their product.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions.query_forms import get_prefix_term
from termweave.functions.sql import identifier
from termweave.operators.batch import QueryBatch
from termweave.operators.filters import Filter
from termweave.operators.index import Index
from termweave.operators.ordering import order_by_score_desc, with_row_numbers
from termweave.operators.vocabulary import get_term_counts
from termweave.plans.search import to_requests_df, validate_scope
from termweave.sources.workspace import materialize_with_metrics

_OUTPUT_COLUMNS = ("prefix", "place", "completion", "n_rows")
# Prefixes and terms are joined on at most this many characters, which bounds the number of join keys per term.
_TERM_PREFIX_LENGTH = 8


def completions(
    index: Index,
    queries: str | DataFrame,
    limit: int = 5,
    *,
    where: Sequence[Filter] = (),
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return each request's columns, its last word as ``prefix``, and up to ``limit`` terms that start with it.

    Each ``completion`` is ranked (``place``) by ``n_rows``, the number of rows containing it, with ties broken by
    code point order. A word is a valid completion of itself. Earlier words are ignored, and a request with no
    last word or no completions produces no rows. ``where`` and ``scope`` restrict the rows that are counted, as
    in ``search``. With a stemmer or synonyms, prefixes and completions are terms in their indexed form.
    """
    if limit < 1:
        raise ValueError("the limit must be at least 1")
    validate_scope(index, scope)
    requests = to_requests_df(index, queries, _OUTPUT_COLUMNS)
    batch = QueryBatch.of(
        requests, index.spec.analyzer, scope=scope, dictionary=index.spec.dictionary
    )
    search_prefixes = batch.searches.selectExpr(
        "search_no",
        *batch.scope_of("identity."),
        f"{get_prefix_term('prefix_form')} AS prefix",
    ).where("prefix IS NOT NULL")
    top_terms = _find_most_frequent_terms(
        index.where(*where), batch, search_prefixes, limit
    )
    matches = batch.look_up(top_terms, search_prefixes, "prefix").select(
        "search_no", *_OUTPUT_COLUMNS
    )
    return batch.for_requests(matches, *requests.columns).select(
        *map(identifier, requests.columns), *_OUTPUT_COLUMNS
    )


def _find_most_frequent_terms(
    index: Index, batch: QueryBatch, search_prefixes: DataFrame, limit: int
) -> DataFrame:
    """Return the top completions for each distinct scope and prefix, using its lowest ``search_no`` as the key."""
    distinct_prefixes, metrics = materialize_with_metrics(
        search_prefixes.groupBy(*batch.scope_keys, "prefix").agg(
            F.expr("min(search_no) AS search_no")
        ),
        n_asked="count(*)",
    )
    prefix_values = None
    if batch.is_small and index.postings:
        prefix_values = sorted(
            set(distinct_prefixes.select("prefix").toArrow()["prefix"].to_pylist())
        )
    term_prefixes = (
        get_term_counts(index, batch, prefix_values)
        .selectExpr(
            "*",
            f"explode(sequence(1, least(length(term), {_TERM_PREFIX_LENGTH}))) AS head_length",
        )
        .selectExpr("* EXCEPT (head_length)", "left(term, head_length) AS head")
    )
    probes = distinct_prefixes.selectExpr(
        "*", f"left(prefix, {_TERM_PREFIX_LENGTH}) AS head"
    )
    matches = batch.look_up(
        term_prefixes, probes, "head", n_probes=metrics["n_asked"]
    ).where("startswith(term, prefix)")
    ranked = with_row_numbers(
        matches, ["search_no"], order_by_score_desc("n_rows", "term"), limit
    )
    return ranked.selectExpr(
        *batch.scope_keys, "prefix", "place", "term AS completion", "n_rows"
    )
