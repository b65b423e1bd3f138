"""Join term index entries with the probes that look them up.

With a stored index, probes are first joined with the dictionary to resolve words and prefixes to the posting
lists worth reading (see ``block_choice``). Those are joined with the entries on term and block, so each entry is
read once and never shuffled: a small set of lists is broadcast, and a large one is shuffled to match the index's
buckets. An index that is not stored has no dictionary, so its entries are joined with the probes directly.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from termweave.functions.sql import Sql, identifier
from termweave.operators import joins
from termweave.operators.batch import QueryBatch
from termweave.operators.block_choice import TopKGoal, select_blocks
from termweave.operators.filters import MAX_INLINE_VALUES, build_pushdown_filter
from termweave.operators.index import Index
from termweave.operators.postings import (
    POSTING_LIST_KEYS,
    Postings,
    row_bloom_bits,
    with_empty_terms,
)
from termweave.operators.probes import TRUTH_TABLE_ROW, RANK_CONTRIBUTION, Probes
from termweave.sources.workspace import materialize_with_metrics

_PROBE_KEYS = ["search_no", "wanted"]


def meetings(
    index: Index,
    batch: QueryBatch,
    query_expr: Sql,
    on_size: Callable[[int], None] | None = None,
) -> DataFrame:
    """Join every entry that can contribute to a match of ``query_expr`` with the probes for its term.

    For a stored index, ``on_size`` is called with an upper bound on the number of result rows.
    """
    probes = Probes.of(batch, query_expr)
    if index.postings:
        lists = SelectedPostingLists.of(index, probes)
        if on_size:
            on_size(lists.n_entries)
        return lists.meetings()
    entries = (
        with_empty_terms(index.terms, index.vectors)
        if batch.n_unanchored
        else index.terms
    )
    return probes.meet(
        entries.selectExpr("row_key", *batch.scope_of(), "term", "occurrences")
    )


@dataclass(frozen=True)
class SelectedPostingLists:
    """The materialized selection of posting ``lists`` that a set of probes needs from a stored index.

    Attributes:
        n_lists: the number of lists to read now, counted once per probe.
        n_entries: the total number of entries in those lists.
        buckets: the ``segment`` and ``bucket`` of every file that contains any of those lists.
        n_deferred: the number of additional lists deferred until ``overlooked`` is called.
    """

    index: Index
    probes: Probes
    lists: DataFrame
    n_lists: int
    n_entries: int
    buckets: Sequence[Row]
    n_deferred: int

    @classmethod
    def of(
        cls, index: Index, probes: Probes, goal: TopKGoal | None = None
    ) -> SelectedPostingLists:
        """Look up the probes in the dictionary and select the posting lists to read."""
        matches = probes.meet(read_dictionary_for_probes(index, probes)).selectExpr(
            "*", f"{TRUTH_TABLE_ROW} AS line", f"{RANK_CONTRIBUTION} AS part"
        )
        blocks = select_blocks(
            matches,
            probes.batch,
            goal,
            sum(postings.n_blocks() for postings in index.postings),
        )
        return cls._written(
            index, probes, blocks.selectExpr("* EXCEPT (lists)", "inline(lists)")
        )

    @classmethod
    def _written(
        cls, index: Index, probes: Probes, lists: DataFrame
    ) -> SelectedPostingLists:
        lists, metrics = materialize_with_metrics(
            lists,
            n_lists="count_if(NOT is_deferred)",
            n_entries="coalesce(sum(if(is_deferred, 0, n_rows)), 0)",
            buckets="collect_set(if(is_deferred, NULL, struct(segment, bucket)))",
            n_deferred="count_if(is_deferred)",
        )
        return cls(index, probes, lists, **metrics)

    def overlooked(self, hits: DataFrame) -> SelectedPostingLists:
        """Select the deferred lists that can still affect a result page, given the top hits' ``standing`` and ``depth``."""
        cutoffs = hits.groupBy("search_no").agg(
            F.expr("if(count(*) >= max(depth), max(standing), NULL) AS last")
        )
        deferred = self.probes.batch.with_facts(
            self.lists.where("is_deferred"), self.n_deferred, cutoffs
        )
        needed = (
            deferred.where("last IS NULL OR reach <= last")
            .drop("last")
            .withColumn("is_deferred", F.lit(False))
        )
        return self._written(self.index, self.probes, needed)

    def meetings(self) -> DataFrame:
        """Join the non-deferred lists' entries with their probes, keeping rows that pass the ``marks`` Bloom filter."""
        batch = self.probes.batch
        probes = self.probes.rows
        lists = self.lists.where("NOT is_deferred").select(
            *_PROBE_KEYS, "segment", *POSTING_LIST_KEYS, "marks"
        )
        if not batch.is_small:
            lists = joins.lookup_join(lists, probes, _PROBE_KEYS, self.n_lists)
        can_broadcast = batch.is_small and self.n_lists <= joins.BROADCAST_ROWS
        joined = (
            self._broadcast_to_files(lists)
            if can_broadcast
            else self._sent_to_buckets(lists)
        )
        joined = joined.where(f"~marks & {row_bloom_bits('row_key')} = 0")
        if batch.is_small:
            joined = joined.join(F.broadcast(probes), _PROBE_KEYS)
        # Use two inequalities: an equality would become an extra join key and make Spark shuffle the bucketed entries.
        for key in self._unclustered_scope:
            joined = joined.where(f"own_{key} <= {key} AND own_{key} >= {key}")
        return self.index.patches.current(joined) if self.index.patches else joined

    @property
    def _unclustered_scope(self) -> dict[str, str]:
        """The scope keys that the dictionary lookup could not filter on, mapped to their columns."""
        scope = zip(self.probes.batch.scope_keys, self.probes.batch.scope)
        return {
            key: column for key, column in scope if column != self.index.spec.cluster_by
        }

    def _entries(self, postings: Postings, buckets: Sequence[int] | None) -> DataFrame:
        scope_exprs = (
            f"{identifier(column)} AS own_{key}"
            for key, column in self._unclustered_scope.items()
        )
        layer = (self.index.layered or self.index).layer
        entries = postings.entries(buckets).selectExpr(
            "row_key", *layer, *scope_exprs, *POSTING_LIST_KEYS, "occurrences"
        )
        return self.probes.on_their_pages(entries)

    def _broadcast_to_files(self, lists: DataFrame) -> DataFrame:
        segment_dfs = [
            self._entries(
                postings,
                [bucket for segment, bucket in self.buckets if segment == segment_no],
            )
            for segment_no, postings in enumerate(self.index.postings)
        ]
        entries = _union_segments(segment_dfs)
        if self.n_lists <= MAX_INLINE_VALUES:
            entries = entries.where(
                build_pushdown_filter(
                    "block", [row.block for row in lists.select("block").collect()]
                )
            )
        return entries.join(F.broadcast(lists), ["segment", *POSTING_LIST_KEYS])

    def _sent_to_buckets(self, lists: DataFrame) -> DataFrame:
        """Sort-merge join each segment separately, since a segment's bucket count depends on its size."""
        joined = (
            self._entries(postings, None)
            .hint("merge")
            .join(lists.where(f"segment = {segment_no}"), list(POSTING_LIST_KEYS))
            for segment_no, postings in enumerate(self.index.postings)
        )
        return reduce(DataFrame.unionByName, joined)


def read_dictionary_for_probes(index: Index, probes: Probes) -> DataFrame:
    """Read the dictionary rows the probes may need from all segments, keeping the cluster column if it is a scope key."""
    scope_keys = dict(zip(probes.batch.scope, probes.batch.scope_keys))
    cluster_by = index.spec.cluster_by
    segment_dfs = [postings.dictionary(probes.words) for postings in index.postings]
    if cluster_by in scope_keys:
        segment_dfs = [
            df.withColumnRenamed(cluster_by, scope_keys[cluster_by])
            for df in segment_dfs
        ]
    elif cluster_by:
        segment_dfs = [df.drop(cluster_by) for df in segment_dfs]
    return probes.on_their_pages(_union_segments(segment_dfs))


def _union_segments(segment_dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        (df.selectExpr("*", f"{n} AS segment") for n, df in enumerate(segment_dfs)),
    )
