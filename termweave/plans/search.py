"""Search entry point: query routing, the full-text pass and the fuzzy fallback."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.concurrency import run_concurrently
from termweave.functions.sql import Sql, double, round_half_up
from termweave.operators import thresholds
from termweave.operators.batch import QueryBatch
from termweave.operators.filters import Filter
from termweave.operators.fulltext import text_hits
from termweave.operators.fuzzy import find_fuzzy_hits, with_similarity
from termweave.operators.index import Index
from termweave.operators.joins import broadcast_if_few
from termweave.operators.leaders import prune_to_top_candidates, leading
from termweave.operators.ordering import SortKey, get_group_size_bound
from termweave.operators.pairs import accepted
from termweave.plans.paging import NO_PAGING, Paging
from termweave.plans.results import RESERVED_COLUMNS, ResultSizeBounds, Results
from termweave.settings import DEFAULT_SETTINGS, Settings
from termweave.sources.workspace import (
    gathered_scratch,
    materialize,
    materialize_with_metrics,
)

# Per-strategy SQL predicate that sends a query on the full route to the hybrid pass. The adaptive strategy
# keeps the full-text hits if they fill the requested page or, without pagination, if there is at least one.
_NEEDS_HYBRID = {
    "fts_only": "false",
    "hybrid": "true",
    "adaptive": "n_text_hits < if(paging.is_paged, paging.last_place, 1)",
}
# Exceeds the worst-case error in the difference of two scores rounded before and after adding their similarity.
_ROUNDING_TOLERANCE = 3e-6
_TEXT_HIT_COLUMNS = ("search_no", "row_key", "text_rank", "stands_for")


def search(
    index: Index,
    queries: str | DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    where: Sequence[Filter] = (),
    order: Sequence[SortKey] = (),
    paging: Paging = NO_PAGING,
    scope: Sequence[str] = (),
    options: Sequence[str] = (),
    accept: Column | Sql | None = None,
    always_accepted: Sql | None = None,
    ranked: bool = True,
    any_word: bool = False,
) -> Results:
    """Search the index with a single query string or a DataFrame of requests with a ``query_text`` column.

    Matching runs eagerly, and hits that can appear on the requested pages are materialized to shared storage.
    Rows are fetched lazily when the results are read. Identical requests are evaluated only once.

    Args:
        index: the index to search, from ``SearchableTable.index()`` or ``Index.of``.
        queries: a query string or a DataFrame of requests. Extra columns are passed through to the results.
        settings: the search strategy and scoring settings. Table-level overrides take precedence.
        where: filters applied to all requests in every pass.
        order: sort keys that replace the default ordering by score, available as ``hit.score``. The row key
            breaks ties.
        paging: the limit or page for each request.
        scope: included columns whose values must match between row and request, such as a shop or tenant.
        options: request columns referenced by ``accept`` or ``order``.
        accept: a per-request predicate over the request's options and the row's columns. Requests that
            differ only in their options are matched together, and each ranks only the rows it accepts.
        always_accepted: a row-only predicate that implies ``accept`` for every request. It does not affect results,
            but within a scope, a heavily duplicated text then yields only about one page of hits per request.
        ranked: set to False to skip ranking when only the hits or their count matter; all scores are then 0.
        any_word: treat each query as plain words and match rows containing any of them, as in "more like this".
    """
    queries = to_requests_df(index, queries, [index.spec.key])
    validate_scope(index, scope)
    spark = queries.sparkSession
    spec = index.spec
    settings = settings.override(**index.overrides)
    requests = paging.applied(queries, settings.total_count)
    is_top_k = not order and (paging.limit is not None or paging.per_page is not None)
    depth = "paging.last_place" if is_top_k else "bigint(NULL)"
    parse_args = (
        spec.analyzer,
        settings.short_length,
        scope,
        options,
        spec.dictionary,
        depth,
        "paging.exact_total",
    )
    with gathered_scratch(spark) as cleanup:
        parse = partial(QueryBatch.of, requests, *parse_args, any_word=any_word)
        index, batch = run_concurrently(spark, index.where(*where).materialized, parse)
        routed_df, hits, bounds = _SearchPasses(
            index, batch, settings, accept, always_accepted, ranked, is_top_k
        ).run()
    scored_df = hits.selectExpr(
        "* EXCEPT (text_rank)",
        "text_rank IS NOT NULL AS by_text",
        "coalesce(text_rank, 0D) AS text_rank",
    ).selectExpr("*", f"{score(settings) if ranked else '0D'} AS score")
    return Results(
        index,
        batch,
        tuple(queries.columns),
        routed_df,
        scored_df,
        tuple(order),
        bounds,
        cleanup,
    )


def to_requests_df(
    index: Index, queries: str | DataFrame, reserved_columns: Sequence[str]
) -> DataFrame:
    """Wrap a query string in a single-row DataFrame, or check that a DataFrame uses no reserved column names."""
    if isinstance(queries, str):
        return index.rows.sparkSession.range(0, 1, 1, 1).select(
            F.lit(queries).alias("query_text")
        )
    if conflicts := {*RESERVED_COLUMNS, *reserved_columns}.intersection(
        queries.columns
    ):
        raise ValueError(
            f"rename these columns of the requests: {', '.join(sorted(conflicts))}"
        )
    return queries


def validate_scope(index: Index, scope: Sequence[str]) -> None:
    """Raise ``ValueError`` if any scope column is not included in the index."""
    if missing := set(scope).difference(index.spec.include):
        raise ValueError(
            f"a scope must be included in the index: {', '.join(sorted(missing))}"
        )


def score(
    settings: Settings, similarity: Sql = "similarity", text_rank: Sql = "text_rank"
) -> Sql:
    """Build the SQL for the weighted sum of text rank and similarity, rounded so that equal hits tie exactly."""
    fuzzy_score = f"{double(settings.trigram_weight)} * coalesce({similarity}, 0D)"
    return round_half_up(f"{double(settings.fts_weight)} * {text_rank} + {fuzzy_score}")


@dataclass(frozen=True)
class _SearchPasses:
    """Runs the full-text pass and, where needed, the hybrid pass. ``is_cut`` enables top-k pruning of hits."""

    index: Index
    batch: QueryBatch
    settings: Settings
    accept: Column | Sql | None
    always_accepted: Sql | None
    ranked: bool
    is_cut: bool

    def run(self) -> tuple[DataFrame, DataFrame, ResultSizeBounds]:
        """Return the requests tagged with their search mode, the hits from both passes, and the result size bounds."""
        batch = self.batch
        is_all_hybrid = self.settings.query_strategy == "hybrid"
        fuzzy_df, fts_df = (
            self._both_passes() if is_all_hybrid else (None, self._text_pass())
        )
        routed_df, metrics = materialize_with_metrics(
            self._with_modes(fts_df),
            depth="if(count(paging.last_place) = count(*), max(paging.last_place), NULL)",
            same_paging="min(paging) <=> max(paging)",
            most_text_hits="coalesce(max(n_kept), 0)",
            all_text_hits="coalesce(sum(double(n_kept)), 0)",
            hybrid_searches=batch.summary("if(is_hybrid, search_outline, NULL)"),
            hybrid_text_hits="sum(if(is_hybrid, n_kept, 0D))",
        )
        n_hits = int(metrics["all_text_hits"])
        max_hits = metrics["most_text_hits"]
        hits = fts_df.selectExpr(
            *_TEXT_HIT_COLUMNS, "false AS is_hybrid", "double(NULL) AS similarity"
        )
        if is_all_hybrid:
            hits = batch.where("route = 'short'").with_search(hits, max_hits)
        if metrics["hybrid_searches"].sizes.n_characters:
            hybrid_batch = batch.part(
                routed_df.where("is_hybrid"), metrics["hybrid_searches"]
            )
            fuzzy_df = fuzzy_df if is_all_hybrid else self._similar(hybrid_batch)
            hybrid_fts_df = hybrid_batch.with_search(fts_df, max_hits)
            merged_df = self._merged(
                hybrid_batch,
                fuzzy_df,
                hybrid_fts_df,
                int(metrics["hybrid_text_hits"]),
                metrics["depth"],
            )
            hybrid_df, hybrid_metrics = materialize_with_metrics(
                merged_df, n_hits="count(*)"
            )
            hits = hits.unionByName(hybrid_df.selectExpr("*", "true AS is_hybrid"))
            n_hits += hybrid_metrics["n_hits"]
            max_hits = max(
                max_hits,
                get_group_size_bound(
                    hybrid_df, ["search_no"], hybrid_metrics["n_hits"]
                ),
            )
        bounds = ResultSizeBounds(
            batch.n_requests,
            n_hits,
            max_hits,
            metrics["depth"],
            metrics["same_paging"],
            self.is_cut,
        )
        return routed_df, hits, bounds

    def _text_pass(self) -> DataFrame:
        """Return the full-text hits for searches that may not need the fuzzy fallback."""
        text_score = partial(score, self.settings, "0D")
        prune = partial(leading, score=text_score("text_rank")) if self.is_cut else None
        monotonic_score = (
            text_score if self.is_cut and self.settings.fts_weight > 0 else None
        )
        filters = {"accept": self.accept, "always_accepted": self.always_accepted}
        return text_hits(
            self.index,
            self.batch,
            self._ranking,
            prune,
            score=monotonic_score,
            **filters,
        )

    def _both_passes(self) -> tuple[DataFrame, DataFrame]:
        """Return the fuzzy hits and the full-text hits for the 'hybrid' strategy, which always needs both."""
        fuzzy_df, metrics = materialize_with_metrics(
            self._similar(self.batch.where("route = 'full'")), n_pairs="count(*)"
        )
        prune = (
            partial(
                self._contenders, similar=broadcast_if_few(fuzzy_df, metrics["n_pairs"])
            )
            if self.is_cut
            else None
        )
        return fuzzy_df, text_hits(
            self.index, self.batch, self._ranking, prune, accept=self.accept
        )

    @property
    def _ranking(self) -> Settings | None:
        return self.settings if self.ranked else None

    def _similar(self, batch: QueryBatch) -> DataFrame:
        if self.accept is None:
            return find_fuzzy_hits(self.index, batch, self.settings)
        return accepted(
            find_fuzzy_hits(self.index, batch.by_text, self.settings),
            self.index,
            batch,
            self.accept,
        )

    def _contenders(self, hits: DataFrame, similar: DataFrame) -> DataFrame:
        """Prune full-text hits to those that could appear on a requested page once similarity is added.

        Only fuzzy matches reach the similarity threshold, so it bounds the similarity of all other hits. That
        bound needs no join and is applied first. Where it helps, the remaining hits get a per-hit upper bound
        (``ceiling``) and are pruned again.
        """
        settings = self.settings
        weight = self.settings.trigram_weight
        margin = (
            weight * settings.trigram_threshold if weight > 0 else -weight
        ) + _ROUNDING_TOLERANCE
        joined_df = hits.join(similar, ["search_no", "row_key"], "left")
        pruned_df = prune_to_top_candidates(
            joined_df, score(settings, "0D"), double(margin), "(similarity IS NOT NULL)"
        )
        if not self.ranked or min(weight, settings.fts_weight) < 0:
            return pruned_df.drop("similarity")
        bounded_df = thresholds.with_similarity_upper_bound(
            pruned_df, self.index, self.batch, settings.trigram_threshold
        )
        per_hit_margin = f"{double(weight)} * ceiling + {double(_ROUNDING_TOLERANCE)}"
        return prune_to_top_candidates(
            bounded_df, score(settings, "0D"), per_hit_margin, "is_similar"
        )

    def _with_modes(self, fts_df: DataFrame) -> DataFrame:
        """Assign each request a search mode based on its route and its full-text hit count."""
        counts_df = fts_df.groupBy("search_no").agg(
            F.expr("sum(stands_for) AS n_all"), F.expr("count(*) AS n_kept")
        )
        stats_df = self.batch.searches.join(
            self.batch.per_search(counts_df), "search_no", "left"
        ).selectExpr(
            "identity",
            "search_no",
            "route",
            f"{self.batch.outline} AS search_outline",
            "coalesce(n_all, 0) AS n_text_hits",
            "coalesce(n_kept, 0) AS n_kept",
        )
        mode_expr = """CASE WHEN route = 'blank' THEN 'none' WHEN route = 'short' THEN 'prefix'
            WHEN is_hybrid THEN 'hybrid' ELSE 'fts_only' END"""
        return (
            self.batch.requests_with(stats_df)
            .selectExpr(
                "*",
                f"route = 'full' AND {_NEEDS_HYBRID[self.settings.query_strategy]} AS is_hybrid",
            )
            .selectExpr("*", f"{mode_expr} AS mode")
        )

    def _merged(
        self,
        batch: QueryBatch,
        similar: DataFrame,
        fts_df: DataFrame,
        n_text_hits: int,
        depth: int | None,
    ) -> DataFrame:
        """Merge fuzzy hits with the full-text hits of the same searches, which are reused from the first pass."""
        similar = similar.selectExpr(
            "*", "double(NULL) AS text_rank", "1L AS stands_for"
        )
        if not n_text_hits:
            return similar
        scoring_args = (self.index, batch, self.settings)
        if (
            "ceiling" in fts_df.columns
            and depth is not None
            and 0 < depth <= thresholds.MAX_DEPTH
        ):
            fts_df = thresholds.score_top_candidates(
                fts_df, n_text_hits, depth, *scoring_args, partial(score, self.settings)
            )
        elif self.ranked:
            fts_df = with_similarity(
                fts_df.select(*_TEXT_HIT_COLUMNS), n_text_hits, *scoring_args
            )
        union_df = fts_df.unionByName(
            similar if batch.is_small else materialize(similar),
            allowMissingColumns=True,
        )
        max_exprs = (
            F.max(name).alias(name)
            for name in ("text_rank", "similarity", "stands_for")
        )
        return union_df.groupBy("search_no", "row_key").agg(*max_exprs)
