"""Deduplicate and parse requests into the searches that are run against an index."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from termweave.functions import query_forms
from termweave.functions.analyzers import DEFAULT_ANALYZER
from termweave.functions.sql import Sql, identifier, struct
from termweave.operators.joins import (
    BROADCAST_ROWS,
    lookup_join,
    salted_join,
    repartition_after_grouping,
)
from termweave.operators.lexicon import can_change_words, with_final_terms
from termweave.settings import Dictionary
from termweave.sources.workspace import materialize_with_metrics

# All data derived from a search is linear in its text length, so a batch's character count bounds its
# size. This per-search overhead accounts for the fixed-size columns.
CHARACTERS_PER_SEARCH = 8
# Batches up to this size are broadcast, so that the index is scanned but not shuffled.
BROADCAST_CHARACTERS = 1_200_000
# Batches up to this size filter index entries with an inline list of term heads.
LISTED_CHARACTERS = 20_000
# Batches up to this size are pushed down as page filters on a stored index.
PUSHDOWN_CHARACTERS = 300
# Hand-typed queries are shorter than this, which bounds their trigram count; pasted text can be longer.
LONG_QUERY_CHARACTERS = 36
_IS_LONG_QUERY = f"length(trigram_text) >= {LONG_QUERY_CHARACTERS}"
# Maximum number of terms looked up in the index for each group of a query.
MAX_PROBE_TERMS_PER_GROUP = 3
# Searches that index entries alone cannot evaluate: too many terms, or a phrase in the prefix form.
IS_COMPLEX_QUERY = f"(size(all_terms) > {MAX_PROBE_TERMS_PER_GROUP} OR exists(flatten(prefix_form).terms, words -> size(words) > 1))"

PARSED_COLUMNS = (
    "route",
    "web_form",
    "prefix_form",
    "terms",
    "all_terms",
    "prefix",
    "conjunctive",
)
_EMPTY_FORM = (
    "CAST(array() AS array<array<struct<terms: array<string>, negated: boolean>>>)"
)


def parsed(
    queries: DataFrame,
    analyzer: str = DEFAULT_ANALYZER,
    short_length: int = 0,
    dictionary: Dictionary | None = None,
    any_word: bool = False,
) -> DataFrame:
    """Parse ``query_text`` and add ``PARSED_COLUMNS`` and ``trigram_text``.

    The short route has no web form and ranks by the prefix form. ``terms`` and ``prefix`` come from the form
    used for ranking, and ``all_terms`` from both forms. With a dictionary or a stemmer, an ``identity`` column
    must uniquely identify each query. With ``any_word``, the text is treated as a bag of words with no prefix.
    """
    web_form = query_forms.web_form("query_text", analyzer)
    prefix_form = query_forms.prefix_form("query_text", analyzer)
    if any_word:
        web_form = query_forms.any_word_form("query_text", analyzer)
        prefix_form = _EMPTY_FORM
        short_length = 0
    forms = queries.selectExpr(
        "*", f"{query_forms.route('query_text', short_length)} AS route"
    ).selectExpr(
        "*",
        f"if(route = 'short', array(), {web_form}) AS web_form",
        f"{prefix_form} AS prefix_form",
        f"{query_forms.trigram_text('query_text')} AS trigram_text",
    )
    all_terms = query_forms.distinct_terms("concat(web_form, prefix_form)")
    if can_change_words(analyzer, dictionary):
        forms = (
            with_final_terms(forms, "identity", all_terms, analyzer, dictionary)
            .withColumn(
                "_final_terms", F.expr(f"map_from_arrays({all_terms}, _final_terms)")
            )
            .withColumns(
                {
                    f: F.expr(query_forms.map_form_terms(f, "_final_terms"))
                    for f in ("web_form", "prefix_form")
                }
            )
            .drop("_final_terms")
        )
    return forms.selectExpr(
        "*",
        query_forms.distinct_terms("if(route = 'short', prefix_form, web_form)")
        + " AS terms",
        f"{all_terms} AS all_terms",
        f"if(route = 'short', {query_forms.get_prefix_term('prefix_form')}, NULL) AS prefix",
        f"{query_forms.is_conjunctive('web_form')} AS conjunctive",
    )


def _search_identity_expr(scope: Sequence[str], options: Sequence[str]) -> Sql:
    return f"struct({', '.join(map(identifier, dict.fromkeys(('query_text', *scope, *options))))}) AS identity"


def _batch_size_aggregates(n_characters: Sql, length: Sql) -> dict[str, Sql]:
    """Return aggregates for a batch's size metrics, given each search's size and ``trigram_text`` length."""
    is_long = f"{length} >= {LONG_QUERY_CHARACTERS}"
    return {
        "n_characters": f"coalesce(sum({n_characters}), 0)",
        "n_long": f"count_if({is_long})",
        "n_long_characters": f"coalesce(sum(if({is_long}, {n_characters}, 0)), 0)",
        "longest": f"coalesce(max({length}), 0)",
    }


@dataclass(frozen=True)
class QueryBatch:
    """The deduplicated searches for a set of requests; identical requests share one search.

    Attributes:
        searches: ``search_no``, ``n_characters``, the columns added by ``parsed``, ``identity`` (a struct of
            the text, scope and options), ``depth`` (the number of top hits needed, or null for all), and
            ``is_counted`` (whether the total hit count is also needed).
        scope: columns on which a row must equal the search, such as the shop.
        options: additional request columns used by a search's own filter or sort order.
        most_requests: the maximum number of requests that share one search.
        n_characters: the total size of all searches. This and the following metrics are upper bounds.
        n_long: the number of long searches, whose total size is ``n_long_characters``.
        longest: the length of the longest ``trigram_text``.
        n_unanchored: the number of searches with a group that has only negated clauses.
        n_wordy: the number of searches that satisfy ``IS_COMPLEX_QUERY``.
        texts: the same batch without its options, if it has any; see ``by_text``.
    """

    requests: DataFrame
    searches: DataFrame
    scope: tuple[str, ...]
    options: tuple[str, ...]
    n_requests: int
    most_requests: int
    n_characters: int
    n_long: int
    n_long_characters: int
    longest: int
    n_unanchored: int
    n_wordy: int
    texts: QueryBatch | None

    @classmethod
    def of(
        cls,
        requests: DataFrame,
        analyzer: str = DEFAULT_ANALYZER,
        short_length: int = 0,
        scope: Sequence[str] = (),
        options: Sequence[str] = (),
        dictionary: Dictionary | None = None,
        depth: Sql = "bigint(NULL)",
        is_counted: Sql = "true",
        any_word: bool = False,
    ) -> QueryBatch:
        """Deduplicate requests with a ``query_text`` column into parsed searches, each with a unique ID."""
        lengths = (
            f"length(coalesce(string(identity.{identifier(name)}), ''))"
            for name in ("query_text", *options)
        )
        distinct_searches = requests.groupBy(
            F.expr(_search_identity_expr(scope, options))
        ).agg(
            F.expr("count(*) AS n_requests"),
            F.expr(
                f"if(count({depth}) = count(*), greatest(max({depth}), 1), NULL) AS depth"
            ),
            F.expr(f"bool_or({is_counted}) AS is_counted"),
        )
        size_expr = f"{CHARACTERS_PER_SEARCH} + {' + '.join(lengths)} AS n_characters"
        if options:
            text_batch = cls.of(
                requests,
                analyzer,
                short_length,
                scope,
                (),
                dictionary,
                depth,
                is_counted,
                any_word,
            )
            parsed_searches = text_batch._with_parsed_text(
                distinct_searches.selectExpr(size_expr, "*")
            )
        else:
            with_size = repartition_after_grouping(distinct_searches).selectExpr(
                size_expr, "identity.query_text", "*"
            )
            text_batch = None
            parsed_searches = parsed(
                with_size, analyzer, short_length, dictionary, any_word
            )
        searches, metrics = materialize_with_metrics(
            parsed_searches.withColumn("search_no", F.monotonically_increasing_id()),
            n_requests="coalesce(sum(n_requests), 0)",
            most_requests="coalesce(max(n_requests), 0)",
            **_batch_size_aggregates("n_characters", "length(trigram_text)"),
            n_unanchored="count_if(exists(web_form, clauses -> NOT array_contains(clauses.negated, false)))",
            n_wordy=f"count_if({IS_COMPLEX_QUERY})",
        )
        return cls(
            requests,
            searches,
            tuple(scope),
            tuple(options),
            **metrics,
            texts=text_batch,
        )

    def _with_parsed_text(self, variants: DataFrame) -> DataFrame:
        """Join this batch's parsed columns, and its ``search_no`` as ``text_no``, onto searches with extra options."""
        key_fields = ", ".join(
            f"identity.{identifier(name)}"
            for name in dict.fromkeys(("query_text", *self.scope))
        )
        parsed_texts = self.searches.selectExpr(
            "identity AS text",
            "search_no AS text_no",
            "query_text",
            "trigram_text",
            *PARSED_COLUMNS,
        )
        keyed = variants.selectExpr("*", f"struct({key_fields}) AS text")
        if self.is_small:
            return keyed.join(F.broadcast(parsed_texts), "text").drop("text")
        return lookup_join(keyed, parsed_texts, ["text"], self.most_requests).drop(
            "text"
        )

    @property
    def by_text(self) -> QueryBatch:
        """The batch with one search per text and scope, so that each is matched only once regardless of options."""
        return self.texts or self

    @property
    def text_no(self) -> Sql:
        """The column of ``searches`` that references ``search_no`` in ``by_text``."""
        return "text_no" if self.texts else "search_no"

    @property
    def is_small(self) -> bool:
        """Whether the searches and their probes are small enough to broadcast."""
        return self.n_characters <= BROADCAST_CHARACTERS

    @property
    def is_listed(self) -> bool:
        """Whether there are few enough probes to inline their term heads in an expression."""
        return self.is_small and self.n_characters <= LISTED_CHARACTERS

    @property
    def is_tiled(self) -> bool:
        """Whether the searches read so much of their scopes that it pays to co-locate them; see ``tiles``."""
        return bool(self.scope) and not self.is_listed

    @property
    def is_tiny(self) -> bool:
        """Whether there are few enough probes to push them down as a literal filter."""
        return self.n_characters <= PUSHDOWN_CHARACTERS

    @property
    def scope_keys(self) -> list[str]:
        """The generic aliases of the scope columns, used as join keys in ``look_up``."""
        return [f"scope_{i}" for i in range(len(self.scope))]

    def scope_of(self, qualifier: str = "") -> list[Sql]:
        """Return expressions selecting ``scope_keys`` from index entries, or from searches if qualified by 'identity.'."""
        return [
            f"{qualifier}{identifier(column)} AS {key}"
            for column, key in zip(self.scope, self.scope_keys)
        ]

    @property
    def outline(self) -> Sql:
        """A struct expression over ``searches`` with the per-search fields that ``summary`` needs."""
        return f"struct(search_no, {self.text_no} AS text_no, n_characters, length(trigram_text) AS length)"

    def summary(self, outline: Sql) -> Sql:
        """Return the aggregate for ``part``, given the ``outline`` of selected searches and null for the rest.

        It holds their size metrics and, if ``is_listed`` guarantees that there are few of them, their IDs.
        """
        listed_outline = outline if self.is_listed else f"if(false, {outline}, NULL)"
        id_sets = {
            name: f"collect_set({listed_outline}.{name})"
            for name in ("search_no", "text_no")
        }
        return struct(
            {
                "sizes": struct(
                    _batch_size_aggregates(
                        f"{outline}.n_characters", f"{outline}.length"
                    )
                )
            }
            | id_sets
        )

    def part(self, selected: DataFrame, summary: Row) -> QueryBatch:
        """Return the searches whose ``search_no`` is in ``selected``, with their own size metrics for planning."""
        subset = self._narrowed(selected, summary.search_no, summary.sizes)
        if not self.texts:
            return subset
        selected_texts = subset.searches.selectExpr("text_no AS search_no")
        return replace(
            subset,
            texts=self.texts._narrowed(selected_texts, summary.text_no, summary.sizes),
        )

    def _narrowed(
        self, selected: DataFrame, numbers: Sequence[int], sizes: Row
    ) -> QueryBatch:
        """Restrict the batch to ``selected``, filtering on the IDs in ``numbers`` if known to avoid a join in later plans."""
        subset = replace(
            self,
            **{
                name: min(getattr(self, name), size)
                for name, size in sizes.asDict().items()
            },
        )
        if numbers:
            return replace(
                subset,
                searches=self.searches.where(
                    f"search_no IN ({', '.join(map(str, sorted(numbers)))})"
                ),
            )
        selected_ids = subset.per_search(selected.select("search_no").distinct())
        return replace(
            subset, searches=self.searches.join(selected_ids, "search_no", "left_semi")
        )

    def without(self, found: DataFrame) -> QueryBatch:
        """Return the searches whose ``search_no`` is not in ``found``."""
        found_ids = self.per_search(found.select("search_no").distinct())
        return replace(
            self, searches=self.searches.join(found_ids, "search_no", "left_anti")
        )

    def where(self, condition: Sql) -> QueryBatch:
        """Filter the searches by a condition on their parsed text."""
        return replace(
            self,
            searches=self.searches.where(condition),
            texts=self.texts and self.texts.where(condition),
        )

    def split_by_length(self) -> tuple[QueryBatch, QueryBatch]:
        """Split the batch into short searches and long searches."""
        long_size = min(self.n_characters, self.n_long_characters)
        short_batch = replace(
            self,
            searches=self.searches.where(f"NOT {_IS_LONG_QUERY}"),
            n_long=0,
            n_long_characters=0,
        )
        return short_batch, replace(
            self, searches=self.searches.where(_IS_LONG_QUERY), n_characters=long_size
        )

    def per_search(self, df: DataFrame) -> DataFrame:
        """Add a broadcast hint to a DataFrame with a few rows per search if the batch is small."""
        return F.broadcast(df) if self.is_small else df

    def requests_with(self, search_attributes: DataFrame) -> DataFrame:
        """Join each request with the row of ``search_attributes`` that has the ``identity`` of its search."""
        keyed_requests = self.requests.selectExpr(
            "*", _search_identity_expr(self.scope, self.options)
        )
        if self.is_small:
            return keyed_requests.join(F.broadcast(search_attributes), "identity").drop(
                "identity"
            )
        return lookup_join(
            keyed_requests, search_attributes, ["identity"], self.most_requests
        ).drop("identity")

    def for_requests(self, results: DataFrame, *request_columns: str) -> DataFrame:
        """Fan out any number of results per ``search_no`` to all its requests, with ``request_columns`` first."""
        requests_with_ids = self.requests_with(
            self.searches.select("identity", "search_no")
        )
        requests = requests_with_ids.select(
            "search_no", *map(identifier, request_columns)
        )
        if self.is_small and self.n_requests <= BROADCAST_ROWS:
            return F.broadcast(requests).join(results, "search_no").drop("search_no")
        return salted_join(requests, results, ["search_no"], request_columns).drop(
            "search_no"
        )

    def look_up(
        self,
        entries: DataFrame,
        probes: DataFrame,
        *key: str,
        n_probes: int | None = None,
    ) -> DataFrame:
        """Join index entries with the searches' probes on ``key`` and any ``scope_keys`` present in the entries.

        If the probes are already materialized, pass their row count as ``n_probes``.
        """
        join_keys = [
            *(name for name in self.scope_keys if name in entries.columns),
            *key,
        ]
        if self.is_small:
            return entries.join(F.broadcast(probes), join_keys)
        if n_probes is None:
            probes, metrics = materialize_with_metrics(probes, n_probes="count(*)")
            n_probes = metrics["n_probes"]
        if n_probes <= BROADCAST_ROWS:
            entries = entries.join(
                F.broadcast(probes.select(join_keys)), join_keys, "left_semi"
            )
        return salted_join(probes, entries, join_keys, ["search_no"])

    def with_facts(
        self, rows: DataFrame, n_rows: int | None, search_attributes: DataFrame
    ) -> DataFrame:
        """Left-join ``search_attributes`` onto the rows by ``search_no``, spreading skewed searches across tasks."""
        if self.is_small:
            return rows.join(F.broadcast(search_attributes), "search_no", "left")
        return lookup_join(rows, search_attributes, ["search_no"], n_rows, "left")

    def with_search(
        self, pairs: DataFrame, n_pairs: int | None, *search_columns: Sql
    ) -> DataFrame:
        """Inner-join pairs with this batch's searches to add ``search_columns``, spreading skewed searches across tasks."""
        searches = self.searches.selectExpr("search_no", *search_columns)
        if self.is_small:
            return pairs.join(F.broadcast(searches), "search_no")
        return lookup_join(pairs, searches.hint("shuffle_hash"), ["search_no"], n_pairs)

    def with_both_sides(
        self,
        pairs: DataFrame,
        rows: DataFrame,
        *search_columns: Sql,
        n_pairs: int | None = None,
    ) -> DataFrame:
        """Add ``search_columns`` and all columns of ``rows`` to materialized (``search_no``, ``row_key``) pairs.

        The wide side, ``rows``, is joined after the last shuffle so that it is never shuffled once per pair.
        """
        if self.is_small:
            return self.with_search(
                pairs.join(rows, "row_key"), n_pairs, *search_columns
            )
        return self.with_search(pairs, n_pairs, *search_columns).join(rows, "row_key")
