"""Exact trigram similarity joins for inputs that both grow with the data."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.concurrency import map_concurrently
from termweave.functions.sql import Sql, double, let, mark_non_nullable
from termweave.functions.trigrams import (
    min_overlap_for_jaccard,
    min_overlap_for_fraction,
    set_similarity,
    passes_size_filter,
)
from termweave.operators.index import to_trigram_sets
from termweave.operators.joins import lookup_join, salted_join, spread
from termweave.operators.trigram_order import TrigramOrder
from termweave.sources.workspace import materialize, materialize_with_metrics

# Sets up to this size are bucketed by trigram pairs; larger ones would generate too many pairs.
_MAX_PAIRED_SIZE = 96


def _with_bitmaps(sets: DataFrame) -> DataFrame:
    """Add ``low_bits`` and ``high_bits``, a 128-bit signature in which each trigram of the set toggles one bit."""
    bitmap_expr = "aggregate(transform(trigrams, gram -> hash(gram) & 127), 0L, (bits, bit) -> {})".format
    bit_ranges = {"low_bits": "bit < 64", "high_bits": "bit >= 64"}
    bitmaps = {
        name: bitmap_expr(f"if({in_range}, bits ^ shiftleft(1L, bit), bits)")
        for name, in_range in bit_ranges.items()
    }
    return sets.selectExpr(
        "*",
        *(f"{mark_non_nullable(bitmap)} AS {name}" for name, bitmap in bitmaps.items()),
    )


def _prefix_columns_with_other(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumnsRenamed(
        {
            name: f"other_{name}"
            for name in ("n_trigrams", "low_bits", "high_bits", *extra_columns)
        }
    )


def _passes_bitmap_filter(threshold: float) -> Sql:
    """Build a cheap prefilter with no false negatives: every differing bit implies an unshared trigram."""
    hamming_distance = (
        "bit_count(low_bits ^ other_low_bits) + bit_count(high_bits ^ other_high_bits)"
    )
    max_distance = f"(n_trigrams + other_n_trigrams) * {double((1 - threshold) / (1 + threshold))} + 1e-9"
    return f"{passes_size_filter('n_trigrams', 'other_n_trigrams', threshold)} AND {hamming_distance} <= {max_distance}"


def scoped_similarity_join(
    probes: DataFrame,
    targets: DataFrame,
    scope: Sequence[str],
    threshold: float,
    order: TrigramOrder | None = None,
) -> DataFrame:
    """Join the rows of two DataFrames that have equal ``scope`` columns and a similar ``search_text``.

    Returns the remaining columns of both sides and ``similarity``. Uses prefix and positional filtering
    (PPJoin; Xiao et al., 2008): with every set sorted rarest trigram first, two similar sets share a trigram
    early enough to still reach the required overlap, so their most frequent trigrams never enter the join.
    The bitmap filter drops nearly all false positives inside the join, and the remaining candidates are verified
    exactly. Any ``order`` is valid, such as a stored index's; by default it is computed from ``targets``.
    """
    output_columns = [
        column
        for column in dict.fromkeys(probes.columns + targets.columns)
        if column != "search_text"
    ]
    sets_with_ids = (
        to_trigram_sets(side).withColumn("node", F.monotonically_increasing_id())
        for side in (probes, targets)
    )
    probe_sets, target_sets = map_concurrently(
        probes.sparkSession, sets_with_ids, materialize
    )
    order = order or TrigramOrder.of_sets(target_sets)
    probe_prefixes, target_prefixes = (
        _order_tokens_by_rarity(
            sets.select("node", *scope, "trigrams"), order
        ).selectExpr(
            "* EXCEPT (tokens)",
            f"posexplode(slice(tokens, 1, {_max_unshared_trigrams(threshold)} + 1)) AS (n_rarer, bucket)",
        )
        for sets in (probe_sets, target_sets)
    )
    max_overlap = "least(n_trigrams - n_rarer, other_n_trigrams - other_n_rarer)"
    return (
        salted_join(
            materialize(probe_prefixes),
            _prefix_columns_with_other(target_prefixes, "node", "n_rarer"),
            [*scope, "bucket"],
            ["node"],
        )
        .where(
            f"{max_overlap} >= {min_overlap_for_jaccard('n_trigrams', 'other_n_trigrams', threshold)} AND {_passes_bitmap_filter(threshold)}"
        )
        .select("node", "other_node")
        .distinct()
        .join(probe_sets, "node")
        .join(
            _prefix_columns_with_other(target_sets.drop(*scope), "node", "trigrams"),
            "other_node",
        )
        .select(
            *output_columns,
            F.expr(set_similarity("trigrams", "other_trigrams")).alias("similarity"),
        )
        .where(f"similarity >= {double(threshold)}")
    )


@dataclass(frozen=True)
class SimilarityGraph:
    """A graph of the similar rows in one table. Rows with identical trigram sets share one node.

    Attributes:
        members: ``row_key`` and ``node`` of every row that has trigrams.
        sizes: ``node`` and its ``n_rows``.
        links: the edges (``node``, ``other_node``, ``similarity``), one per pair of similar nodes.
        most_copies: the row count of the largest node.
    """

    members: DataFrame
    sizes: DataFrame
    links: DataFrame
    most_copies: int

    @classmethod
    def of(cls, texts: DataFrame, threshold: float) -> "SimilarityGraph":
        """Build the graph from ``row_key`` and ``search_text``. Intended for a high similarity ``threshold``."""
        signatures = materialize(
            to_trigram_sets(texts).selectExpr(
                "row_key", "array_join(sort_array(trigrams), '') AS spelling"
            )
        ).where("spelling != ''")
        signature_counts = signatures.groupBy("spelling").agg(
            F.expr("count(*) AS n_rows")
        )
        nodes, metrics = materialize_with_metrics(
            signature_counts.withColumn("node", F.monotonically_increasing_id()),
            most_copies="coalesce(max(n_rows), 0)",
        )
        sets = spread(nodes, "node").selectExpr(
            "node", "regexp_extract_all(spelling, '...', 0) AS trigrams"
        )
        scored_pairs = (
            _find_candidate_links(sets, threshold)
            .join(sets, "node")
            .join(sets.toDF("other_node", "other_trigrams"), "other_node")
            .selectExpr(
                "node",
                "other_node",
                f"{set_similarity('trigrams', 'other_trigrams')} AS similarity",
            )
        )
        members = lookup_join(
            signatures, nodes, ["spelling"], metrics["most_copies"]
        ).select("row_key", "node")
        links = materialize(scored_pairs).where(f"similarity >= {double(threshold)}")
        return cls(
            members, nodes.select("node", "n_rows"), links, metrics["most_copies"]
        )

    def pairs(self) -> DataFrame:
        """Return ``row_key``, a greater ``other_row_key`` and ``similarity`` for every pair of similar rows."""
        self_links = self.sizes.where("n_rows > 1").selectExpr(
            "node", "node AS other_node", "1D"
        )
        row_links = lookup_join(
            self.members, self.links.union(self_links), ["node"], self.most_copies
        )
        return (
            lookup_join(
                self.members.toDF("other_row_key", "other_node"),
                row_links,
                ["other_node"],
                self.most_copies**2,
            )
            .where("node != other_node OR row_key < other_row_key")
            .selectExpr(
                "least(row_key, other_row_key) AS row_key",
                "greatest(row_key, other_row_key) AS other_row_key",
                "similarity",
            )
        )


def _find_candidate_links(sets: DataFrame, threshold: float) -> DataFrame:
    """Return a superset of the similar pairs using prefix filtering (Wang, Li and Feng, SIGMOD 2012).

    Every set is sorted rarest trigram first. If two sets must share k trigrams, their first two common
    ones lie outside the last k - 2 of either list. Joining on trigram pairs from those prefixes instead of
    on single trigrams keeps the buckets small even though the trigram vocabulary does not grow with the data.
    """
    sorted_sets = materialize(_order_tokens_by_rarity(sets, TrigramOrder.of_sets(sets)))
    larger_side = _explode_prefix_buckets(sorted_sets, threshold, threshold)
    smaller_side = _explode_prefix_buckets(
        sorted_sets, threshold, 2 * threshold / (1 + threshold)
    )
    return (
        salted_join(
            _prefix_columns_with_other(smaller_side, "node"),
            larger_side,
            ["bucket"],
            ["other_node"],
        )
        .where(
            "other_n_trigrams < n_trigrams OR (other_n_trigrams = n_trigrams AND other_node < node)"
        )
        .where(_passes_bitmap_filter(threshold))
        .select("node", "other_node")
        .distinct()
    )


def _order_tokens_by_rarity(sets: DataFrame, order: TrigramOrder) -> DataFrame:
    """Replace each set with its ``n_trigrams``, its bitmaps and ``tokens`` (trigram hashes, rarest first)."""
    tokens = (
        f"transform({order.tokens('trigrams')}, token -> xxhash64(token)) AS tokens"
    )
    return _with_bitmaps(sets).selectExpr(
        "* EXCEPT (trigrams)", "size(trigrams) AS n_trigrams", tokens
    )


def _max_unshared_trigrams(overlap_fraction: float) -> Sql:
    """Return SQL for how many of a set's trigrams can be unshared while it still reaches ``overlap_fraction``."""
    return f"n_trigrams - {min_overlap_for_fraction('n_trigrams', overlap_fraction)}"


def _explode_prefix_buckets(
    sorted_sets: DataFrame, threshold: float, overlap_fraction: float
) -> DataFrame:
    """Return one row per set and ``bucket``, assuming a match shares at least ``overlap_fraction`` of the set."""
    max_unshared = _max_unshared_trigrams(overlap_fraction)
    pair_hashes = let(
        {"head": f"slice(tokens, 1, {max_unshared} + 2)"},
        "flatten(transform(head, (a, i) -> transform(slice(head, i + 2, size(head)), b -> xxhash64(a, b))))",
    )
    one_trigram_may_suffice = f"n_trigrams * {double(threshold)} < 1.000001"
    may_match_large_set = f"n_trigrams >= {int(_MAX_PAIRED_SIZE * threshold)}"
    buckets = f"""concat(
        if(n_trigrams <= {_MAX_PAIRED_SIZE}, {pair_hashes}, array()),
        if({one_trigram_may_suffice} OR {may_match_large_set}, slice(tokens, 1, {max_unshared} + 1), array()))"""
    return sorted_sets.selectExpr("* EXCEPT (tokens)", f"explode({buckets}) AS bucket")
