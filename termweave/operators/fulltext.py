"""Full-text matching and ranking.

Most searches are matched and ranked from the term index alone (see ``term_lookup``). Row vectors are fetched
only for long queries, cover density, length normalization, and word positions within a scope.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.concurrency import run_concurrently
from termweave.functions import query_forms, ranking
from termweave.functions.matching import (
    large_subvector,
    matches,
    occurrence_lists,
    small_subvector,
)
from termweave.functions.sql import Sql, force_eager_eval, let, struct
from termweave.functions.vectors import vector_length
from termweave.operators import joins
from termweave.operators.batch import IS_COMPLEX_QUERY, PARSED_COLUMNS, QueryBatch
from termweave.operators.block_choice import TopKGoal
from termweave.operators.index import Index
from termweave.operators.joins import (
    broadcast_if_few,
    get_task_count_by_bytes,
    get_task_count_if_large,
)
from termweave.operators.ordering import score_sort_key
from termweave.operators.pairs import accepted, candidate_pairs, tested_pairs
from termweave.operators.probes import Probes
from termweave.operators.proximity import with_proximity
from termweave.operators.scoped_pairs import EarlyPruning, find_scoped_pairs
from termweave.operators.term_lookup import SelectedPostingLists, meetings
from termweave.settings import Settings
from termweave.sources.workspace import materialize, materialize_with_metrics

# Expressions over a parsed query (see ``batch.parsed``) and a row's ``search_vector``.
BOTH_FORMS = "concat(web_form, prefix_form)"
MATCHES_WEB_FORM = matches("web_form")
MATCHES_PREFIX_FORM = matches("prefix_form")
MATCHES_TEXT = f"({MATCHES_WEB_FORM} OR {MATCHES_PREFIX_FORM})"
TERM_LISTS = occurrence_lists("terms", "prefix")
_RANKED_FORM = "if(route = 'short', prefix_form, web_form)"
COVERS = ranking.find_covers(_RANKED_FORM)

# A theta sketch of the 2^12 smallest hashes has a standard error of 1.6%, regardless of input order.
SKETCH_BITS = 12
# Scores that differ by more than this never round to the same value.
_ROUNDING_TOLERANCE = 2e-6
# One task can sort the accepted pairs produced by this many index entries, counted once per search.
HANDED_OUT_PER_TASK = 2_000_000

_PAIR_KEYS = ("search_no", "row_key")
_CANDIDATE_FLAGS = ("is_certain", "may_complete")

PruneFunction = Callable[[DataFrame], DataFrame]


def array_if_matching(value: Sql) -> Sql:
    """Return an array holding ``value`` if the candidate is a full-text match, and an empty array otherwise.

    Exploding this acts as a filter, but Spark does not push it down below the step that prunes the vector.
    """
    return f"if(is_certain OR {MATCHES_TEXT}, array({value}), array())"


def frequency_rank_components(
    weights: Sequence[float] = ranking.DEFAULT_WEIGHTS,
) -> dict[str, Sql]:
    """Return the inputs of the default rank function, which is ``frequency + proximity`` after ``with_proximity``.

    A conjunctive query is ranked by proximity and any other by term frequency; the unused component is 0.
    """
    return {
        "frequency": f"if(conjunctive, 0D, {ranking.frequency_rank(TERM_LISTS, 'size(terms)', weights)})",
        "lists": f"if(conjunctive, {TERM_LISTS}, array())",
    }


def raw_cover_rank(
    found_covers: Sql, weights: Sequence[float] = ranking.DEFAULT_WEIGHTS
) -> Sql:
    """Return the cover density before normalization, ignoring negated terms."""
    positive_terms = query_forms.distinct_terms(
        query_forms.drop_negated_clauses(_RANKED_FORM)
    )
    bindings = {
        "plain_terms": positive_terms,
        "lists": occurrence_lists("plain_terms", "prefix"),
    }
    return let(bindings, ranking.cover_rank(found_covers, "lists", weights))


def find_candidates(
    index: Index, batch: QueryBatch, form: Sql = BOTH_FORMS
) -> DataFrame:
    """Join parsed searches to every row that may match ``form``, with ``is_certain`` set for confirmed matches.

    The row's ``search_vector`` is pruned to the terms the search needs; ``length`` and ``n_terms``
    describe the full vector.
    """
    pairs = candidate_pairs(index, meetings(index, batch, form)).select(
        *_PAIR_KEYS, *_CANDIDATE_FLAGS
    )
    pairs, metrics = materialize_with_metrics(pairs, n_pairs="count(*)")
    return _with_vectors(pairs, metrics["n_pairs"], index, batch)


def text_hits(
    index: Index,
    batch: QueryBatch,
    settings: Settings | None,
    cut: PruneFunction | None = None,
    *,
    accept: Column | Sql | None = None,
    score: Callable[[Sql], Sql] | None = None,
    always_accepted: Sql | None = None,
) -> DataFrame:
    """Return the materialized full-text matches with their ``text_rank``, in the hit schema described in ``leaders``.

    Args:
        settings: ranking settings. If None, ranking is skipped and every rank is 0.
        cut: prunes the hits before they are materialized. Only candidates that still need their
            vectors are materialized in full.
        accept: per-search filter. Each query text is matched once for all searches that share it, and only
            the rows a search accepts are ranked and pruned.
        score: maps a text rank to the monotonically increasing score by which ``cut`` keeps the top hits. A stored
            index may then skip blocks, so searches that need no total count get only those hits.
        always_accepted: predicate for rows that pass ``accept`` for every search. With ``score``, scoped searches
            that need no total count then skip hits that are outranked by enough of those rows.
    """
    text_pass = _FullTextPass(
        index, batch, settings, cut, accept, score, always_accepted
    )
    if text_pass.matched.is_tiled:
        return text_pass.tiled_hits()
    if (
        score
        and index.postings
        and accept is None
        and text_pass.weights
        and TopKGoal.suits(text_pass.weights)
    ):
        return text_pass.best_hits(score)
    return text_pass.all_hits()


def find_text_matches(index: Index, batch: QueryBatch) -> DataFrame:
    """Return ``search_no`` and ``row_key`` of the matches. Read once: only complex queries' are materialized."""

    def match_simple_queries() -> DataFrame:
        return tested_pairs(
            index,
            meetings(index, batch.where(f"NOT {IS_COMPLEX_QUERY}"), BOTH_FORMS),
            None,
        )

    complex_jobs = (
        [partial(text_hits, index, batch.where(IS_COMPLEX_QUERY), None)]
        if batch.n_wordy
        else []
    )
    return reduce(
        DataFrame.union,
        (
            df.select(*_PAIR_KEYS)
            for df in run_concurrently(
                index.rows.sparkSession, match_simple_queries, *complex_jobs
            )
        ),
    )


def estimate_totals(index: Index, batch: QueryBatch) -> DataFrame:
    """Return ``search_no`` and its approximate full-text match count as ``total``, without ranking.

    For queries that match on any single term, a distinct-count sketch of the rows avoids shuffling all
    pairs. Other searches need that shuffle to be evaluated at all, so they are counted exactly.
    """
    is_disjunctive = query_forms.matches_on_any_term(BOTH_FORMS)
    approx_totals = (
        index.admitted(meetings(index, batch.where(is_disjunctive), BOTH_FORMS))
        .groupBy("search_no")
        .agg(
            F.expr(
                f"theta_sketch_estimate(theta_sketch_agg(xxhash64(row_key), {SKETCH_BITS})) AS total"
            )
        )
    )

    def aggregate_hit_counts(hits: DataFrame) -> DataFrame:
        masked_hits = hits.withColumn(
            "row_key", F.expr("if(text_rank IS NULL, row_key, NULL)")
        )
        return masked_hits.groupBy(masked_hits.columns).agg(
            F.expr("count(*) AS stands_for")
        )

    exact_counts = text_hits(
        index, batch.where(f"NOT {is_disjunctive}"), None, aggregate_hit_counts
    )
    return approx_totals.union(
        exact_counts.groupBy("search_no").agg(F.sum("stands_for"))
    )


@dataclass(frozen=True)
class _FullTextPass:
    """Arguments and execution strategies for a single ``text_hits`` call."""

    index: Index
    batch: QueryBatch
    settings: Settings | None
    cut: PruneFunction | None
    accept: Column | Sql | None
    score: Callable[[Sql], Sql] | None
    always_accepted: Sql | None

    @property
    def weights(self) -> Sequence[float] | None:
        """The multiplier for each weight label, or None if the rank cannot be computed from index entries alone."""
        settings = self.settings
        is_index_only = (
            settings
            and settings.rank_function == "frequency"
            and settings.rank_normalization in (0, 32)
        )
        return settings.rank_weights if is_index_only else None

    @property
    def _by_position(self) -> bool:
        """Whether to carry positions through the join, which saves an unscoped search a scan of all vectors.

        Scoped searches have few candidates each, so it is cheaper to fetch the vectors of just those candidates.
        """
        return not self.batch.scope and (
            self.settings is None or self.weights is not None
        )

    @property
    def matched(self) -> QueryBatch:
        """The searches that are joined with the index."""
        return self.batch if self.accept is None else self.batch.by_text

    def all_hits(self) -> DataFrame:
        """Read every posting list that can contain a match."""
        entry_counts = []
        term_matches = meetings(
            self.index, self.matched, BOTH_FORMS, on_size=entry_counts.append
        )
        return self._completed(*self._from_entries(term_matches, sum(entry_counts)))

    def tiled_hits(self) -> DataFrame:
        """Match each scope's entries against all of its searches at once."""
        early_pruning = self._early_cut()
        pairs = find_scoped_pairs(
            self.index,
            Probes.of(self.matched, BOTH_FORMS),
            self.weights,
            early_pruning or EarlyPruning(),
        )
        has_hit_counts = early_pruning and self.accept is None
        return self._completed(
            *self._from_pairs(pairs if has_hit_counts else pairs.drop("stands_for"))
        )

    def _early_cut(self) -> EarlyPruning | None:
        settings = self.settings
        has_filters = self.accept is not None
        is_ranked_by_entries = (
            self.cut and self.score and (self.weights or not settings)
        )
        if not is_ranked_by_entries or (has_filters and not self.always_accepted):
            return None
        return EarlyPruning(
            "if(is_counted, NULL, depth)" if has_filters else "depth",
            _ROUNDING_TOLERANCE / settings.fts_weight if settings else 0.0,
            bool(settings and settings.rank_normalization),
            self.always_accepted if has_filters else None,
        )

    def best_hits(self, score: Callable[[Sql], Sql]) -> DataFrame:
        """Read the most promising blocks first, then any remaining blocks that those hits do not rule out."""
        is_ranked = (
            "is_complete" if self._by_position else "(is_certain AND NOT conjunctive)"
        )
        goal = TopKGoal(
            self.weights, lambda rank: score(self._normalized(rank)), is_ranked
        )
        lists = SelectedPostingLists.of(
            self.index, Probes.of(self.batch, BOTH_FORMS), goal
        )
        resolved_hits, deferred_jobs = self._from_lists(lists)

        def scan_remaining_lists() -> DataFrame | None:
            remaining_lists = lists.overlooked(
                resolved_hits.selectExpr(
                    "*", f"{score_sort_key(score('text_rank'), 'row_key')} AS standing"
                )
            )
            return (
                self._from_lists(remaining_lists)[0]
                if remaining_lists.n_lists
                else None
            )

        return self._completed(
            resolved_hits,
            (
                [*deferred_jobs, scan_remaining_lists]
                if lists.n_deferred
                else deferred_jobs
            ),
        )

    def _completed(
        self,
        resolved_hits: DataFrame,
        deferred_jobs: Sequence[Callable[[], DataFrame | None]],
    ) -> DataFrame:
        deferred_hits = (
            hits
            for hits in run_concurrently(resolved_hits.sparkSession, *deferred_jobs)
            if hits is not None
        )
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            deferred_hits,
            resolved_hits,
        )

    def _from_lists(
        self, lists: SelectedPostingLists
    ) -> tuple[DataFrame, list[Callable[[], DataFrame]]]:
        return self._from_entries(lists.meetings(), lists.n_entries)

    def _from_entries(
        self, term_matches: DataFrame, n_entries: int = 0
    ) -> tuple[DataFrame, list[Callable[[], DataFrame]]]:
        aggregate_pairs = tested_pairs if self._by_position else candidate_pairs
        return self._from_pairs(
            aggregate_pairs(self.index, term_matches, self.weights, n_entries),
            n_entries,
        )

    def _from_pairs(
        self, pairs: DataFrame, n_entries: int = 0
    ) -> tuple[DataFrame, list[Callable[[], DataFrame]]]:
        """Materialize the hits resolved by index entries. If candidates remain, also return a job to resolve them."""
        pairs = self._ranked_pairs(pairs, n_entries)
        pruned_pairs = (
            self.cut(pairs) if self.cut else pairs.selectExpr("*", "1L AS stands_for")
        )
        pairs, metrics = materialize_with_metrics(
            pruned_pairs, n_open="count_if(text_rank IS NULL)"
        )

        def resolve_with_vectors() -> DataFrame:
            unresolved_pairs = pairs.where("text_rank IS NULL").drop("text_rank")
            pairs_with_vectors = _with_vectors(
                unresolved_pairs, metrics["n_open"], self.index, self.batch
            )
            passthrough_columns = unresolved_pairs.drop(
                "stands_for", *_CANDIDATE_FLAGS
            ).columns
            ranked_hits = _rank_matches(
                pairs_with_vectors, passthrough_columns, self.settings
            )
            return materialize(ranked_hits).selectExpr("*", "1L AS stands_for")

        resolved_hits = pairs.where("text_rank IS NOT NULL").drop(*_CANDIDATE_FLAGS)
        return resolved_hits, [resolve_with_vectors] if metrics["n_open"] else []

    def _ranked_pairs(self, pairs: DataFrame, n_entries: int) -> DataFrame:
        """Return the accepted pairs with ``text_rank`` and ``depth``, both null if index entries are not enough."""
        is_resolved = "is_certain"
        rank = self._normalized("frequency")
        if self.settings and not self._by_position:
            is_resolved = (
                "is_certain AND (NOT conjunctive OR n_found < 2)"
                if self.weights
                else "false"
            )
        if self.accept is not None:
            always_accepted = (
                self.always_accepted if self.score and not self._by_position else None
            )
            if always_accepted:
                pairs = pairs.selectExpr(
                    "*", f"if({is_resolved}, {self.score(rank)}, NULL) AS score"
                )
            pairs = accepted(
                pairs, self.index, self.batch, self.accept, always_accepted
            )
            n_expanded_entries = (
                n_entries * self.batch.n_characters // max(self.matched.n_characters, 1)
            )
            pairs = pairs.repartition(
                *get_task_count_if_large(
                    pairs, n_expanded_entries, HANDED_OUT_PER_TASK
                ),
                "search_no",
                "share",
            )
        if self.weights and self._by_position:
            pairs = with_proximity(pairs, self.weights).withColumn(
                "frequency", F.expr("frequency + proximity")
            )
        rank_exprs = (
            f"if({is_resolved}, depth, NULL) AS depth",
            f"if({is_resolved}, {rank}, NULL) AS text_rank",
        )
        count_columns = ["stands_for"] if "stands_for" in pairs.columns else []
        return pairs.selectExpr(
            *_PAIR_KEYS, "share", *_CANDIDATE_FLAGS, *rank_exprs, *count_columns
        )

    def _normalized(self, rank: Sql) -> Sql:
        return (
            ranking.saturate_rank(rank)
            if self.settings and self.settings.rank_normalization
            else rank
        )


def _rank_matches(
    pairs: DataFrame, passthrough_columns: Sequence[str], settings: Settings | None
) -> DataFrame:
    """Return ``passthrough_columns`` and the normalized ``text_rank`` for the candidates that match."""
    if settings is None:
        return pairs.selectExpr(
            *passthrough_columns, f"explode({array_if_matching('0D')}) AS text_rank"
        )
    weights = settings.rank_weights
    mask = settings.rank_normalization
    required_columns = (
        [*passthrough_columns, "length", "n_terms"]
        if mask % 32
        else passthrough_columns
    )
    if settings.rank_function == "cover_density":
        components = {
            "density": raw_cover_rank("found_covers", weights),
            "spread": ranking.cover_spread("found_covers"),
        }
        matched_pairs = pairs.selectExpr(
            *required_columns,
            f"inline({array_if_matching(let({'found_covers': COVERS}, struct(components)))})",
        )
        rank = ranking.normalize_rank("density", mask, "length", "n_terms", "spread")
    else:
        matched_pairs = pairs.selectExpr(
            *required_columns,
            f"inline({array_if_matching(struct(frequency_rank_components(weights)))})",
        )
        matched_pairs = with_proximity(matched_pairs, weights)
        rank = ranking.normalize_rank(
            "(frequency + proximity)", mask, "length", "n_terms"
        )
    return matched_pairs.selectExpr(*passthrough_columns, f"{rank} AS text_rank")


def _with_vectors(
    pairs: DataFrame, n_pairs: int, index: Index, batch: QueryBatch
) -> DataFrame:
    size_exprs = (
        f"{force_eager_eval(vector_length('search_vector'))} AS length",
        "size(search_vector) AS n_terms",
    )
    candidate_vectors = index.partners(
        pairs, n_pairs, lambda stored_index: stored_index.vectors
    )
    vectors = candidate_vectors.selectExpr("row_key", "search_vector", *size_exprs)
    if n_pairs > joins.BROADCAST_ROWS and (n_tasks := get_task_count_by_bytes(vectors)):
        vectors = vectors.repartition(*n_tasks, "row_key")
    joined = batch.with_both_sides(
        broadcast_if_few(pairs, n_pairs), vectors, *PARSED_COLUMNS, n_pairs=n_pairs
    )
    pruned = joined.withColumn(
        "search_vector", F.expr(small_subvector("all_terms", "may_complete"))
    )
    return pruned.withColumn(
        "search_vector",
        F.expr(
            large_subvector("all_terms", query_forms.get_prefix_term("prefix_form"))
        ),
    )
