"""Near-duplicate detection using circulant MinHash, LSH banding, and exact Jaccard similarity of word shingles.

Texts whose signatures match in a band share a *bucket*. A single bucket may hold a third of the corpus,
so candidate pairs are generated in two stages instead of enumerating every pair in a bucket:

1. Compare each text with the *center* of each of its buckets: the member with the largest total bucket size,
   which is the original or the least edited copy. This connects a group at a cost linear in its size.
2. For buckets that still span several groups, compare only cross-group pairs. Texts in oversized buckets
   are first re-indexed by their rarest shingles, which separates texts that merely share a passage
   without losing any similar pair (prefix and positional filtering; Xiao et al., 2008).
"""

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions.sql import Sql, identifier
from termweave.llm.circulant import CirculantMinHash
from termweave.llm.shingles import ShingleSets
from termweave.llm.tasks import Batches, map_in_arrow, settle, utf8_bytes
from termweave.llm.words import chunk_batches
from termweave.operators.components import connected_components
from termweave.operators.joins import (
    broadcast_or_salted_join,
    broadcast_if_few,
    lookup_join,
    salted_join,
    spread,
)
from termweave.sources.workspace import release

logger = logging.getLogger(__name__)

_MAX_FALSE_NEGATIVE_RATE = 1e-3
_DIGEST_EXPR = "unhex(sha2(bytes, 256))"


def find_minhash_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    min_percent: int = 80,
    hashing: CirculantMinHash = CirculantMinHash(),
    max_bucket: int = 8,
) -> DataFrame:
    """Cluster documents connected by pairs with a Jaccard similarity of at least ``min_percent`` percent.

    A shingle set holds the distinct ``shingle_words``-word n-grams of the full, untruncated text, with A to Z
    lowercased; a text with fewer words is a single shingle. Every match is verified on the full sets, and
    the threshold is inclusive. ``hashing.miss_chance`` gives the probability of missing a match.
    Buckets larger than ``max_bucket`` are prefix-filtered, which does not affect recall.

    Returns each row's integer id, ``n_shingles`` and ``component_id``, the smallest id in its group;
    other columns are ignored. A text that is null or has no words has an empty set and matches nothing.
    Rows with a null id are dropped, rows with the same id belong to the same group, and empty input
    produces an empty result.
    """
    if not 0 < min_percent <= 100 or shingle_words < 1:
        raise ValueError(
            "min_percent must be above 0 and at most 100, and shingle_words positive"
        )
    if (
        false_negative_rate := hashing.miss_chance(min_percent / 100)
    ) > _MAX_FALSE_NEGATIVE_RATE:
        logger.warning(
            "%.1f%% of the links at the threshold will be missed; use smaller bands",
            100 * false_negative_rate,
        )
    texts = docs.selectExpr(
        f"bigint({identifier(id_col)}) AS node", f"{utf8_bytes(text_col)} AS bytes"
    )
    texts = texts.where("node IS NOT NULL")
    signatures, _ = settle(_signed(spread(texts, "node"), shingle_words, hashing))
    distinct_texts, exact_edges = _deduplicate_exact(signatures)
    center_pairs, buckets = _pair_with_bucket_centers(distinct_texts)
    verifier = _PairVerifier(
        _select_candidate_texts(texts, distinct_texts, center_pairs),
        shingle_words,
        min_percent,
        hashing,
    )
    release(distinct_texts)

    center_edges, _ = verifier.links(center_pairs)
    groups = connected_components(exact_edges.union(center_edges))
    cross_group_pairs, metrics = settle(
        _find_cross_group_pairs(buckets, groups, verifier, max_bucket)
    )
    if metrics["n_rows"]:
        new_edges, n_new_edges = verifier.links(cross_group_pairs)
        groups = (
            connected_components(new_edges.union(groups)) if n_new_edges else groups
        )
    release(
        exact_edges,
        center_pairs,
        center_edges,
        cross_group_pairs,
        buckets,
        verifier.texts,
    )
    return signatures.join(groups, "node", "left").selectExpr(
        f"node AS {identifier(id_col)}",
        "n_shingles",
        "coalesce(root, node) AS component_id",
    )


def _signed(
    texts: DataFrame, shingle_words: int, hashing: CirculantMinHash
) -> DataFrame:
    """Compute MinHash signatures and return ``node``, text ``digest``, ``n_shingles``, band ``keys`` and ``sketch``."""

    def to_list_array(matrix: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
        )

    def compute_signatures(batches: Batches) -> Batches:
        for chunk in chunk_batches(batches, "bytes"):
            shingle_sets = ShingleSets.of(chunk["bytes"], shingle_words)
            signatures = hashing.signatures(shingle_sets.hashes(), shingle_sets.offsets)
            keys = to_list_array(hashing.band_keys(signatures))
            sketch = to_list_array(hashing.sketches(signatures))
            base_columns = {
                "node": chunk["node"],
                "digest": chunk["digest"],
                "n_shingles": shingle_sets.sizes,
            }
            yield pa.record_batch(base_columns | {"keys": keys, "sketch": sketch})

    schema = "node bigint, digest binary, n_shingles bigint, keys array<bigint>, sketch array<bigint>"
    return map_in_arrow(
        texts.selectExpr("*", f"{_DIGEST_EXPR} AS digest"), compute_signatures, schema
    )


def _deduplicate_exact(signed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the smallest node of each distinct text that has words, and edges to it from its exact duplicates."""
    grouped = signed.where("n_shingles > 0").groupBy(
        "digest", "n_shingles", "keys", "sketch"
    )
    distinct_texts, metrics = settle(
        grouped.agg(F.expr("min(node) AS node"), F.expr("count(*) > 1 AS is_copied")),
        n_copied="count_if(is_copied)",
    )
    originals = distinct_texts.where("is_copied").selectExpr(
        "digest", "node AS other_node"
    )
    duplicates = broadcast_or_salted_join(
        signed.select("node", "digest"), originals, ["digest"], metrics["n_copied"]
    )
    return distinct_texts, settle(duplicates.select("node", "other_node"))[0]


def _pair_with_bucket_centers(distinct_texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return text-to-center candidate pairs, and the non-center members of buckets with more than two texts.

    Member rows have ``key``, ``node``, ``n_shingles`` and the bucket's ``n_texts``. Most shared buckets hold
    only two texts, so the aggregation that counts them also yields their pair without a join.
    """
    entries = distinct_texts.selectExpr("explode(keys) AS key", "node", "n_shingles")
    agg_exprs = (
        F.expr(expr)
        for expr in ("max(node) AS node", "min(node) AS centre", "count(*) AS n_texts")
    )
    shared_buckets, metrics = settle(
        entries.groupBy("key").agg(*agg_exprs).where("n_texts > 1"),
        n_larger="count_if(n_texts > 2)",
    )
    members, _ = settle(
        broadcast_or_salted_join(
            entries,
            shared_buckets.where("n_texts > 2").select("key", "n_texts"),
            ["key"],
            metrics["n_larger"],
        ).selectExpr("*", "sum(n_texts) OVER (PARTITION BY node) AS company")
    )
    centers = members.groupBy("key").agg(
        F.expr("max(struct(company, node)).node AS centre")
    )
    non_centers, _ = settle(
        broadcast_or_salted_join(members, centers, ["key"], metrics["n_larger"])
        .where("node != centre")
        .drop("company")
    )
    two_text_buckets = shared_buckets.where("n_texts = 2").select("node", "centre")
    center_pairs, _ = settle(
        _canonicalize_pairs(
            two_text_buckets.union(non_centers.select("node", "centre")), "centre"
        )
    )
    release(shared_buckets, members)
    return center_pairs, non_centers


def _canonicalize_pairs(pairs: DataFrame, other: Sql) -> DataFrame:
    return pairs.selectExpr(
        f"greatest(node, {other}) AS node", f"least(node, {other}) AS other_node"
    ).distinct()


def _select_candidate_texts(
    texts: DataFrame, distinct_texts: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Return ``node``, ``bytes`` and ``sketch`` for the texts that appear in any candidate pair."""
    nodes = pairs.selectExpr("explode(array(node, other_node)) AS node").distinct()
    candidates, metrics = settle(
        distinct_texts.join(nodes, "node", "left_semi").select(
            "node", "digest", "sketch"
        )
    )
    joined = texts.join(broadcast_if_few(candidates, metrics["n_rows"]), "node")
    candidate_texts, _ = settle(
        joined.where(f"digest = {_DIGEST_EXPR}").drop("digest").distinct()
    )
    release(candidates)
    return candidate_texts


@dataclass(frozen=True)
class _PairVerifier:
    """Verifies candidate pairs against ``texts``, which holds every text that shares a bucket with another."""

    texts: DataFrame
    shingle_words: int
    min_percent: int
    hashing: CirculantMinHash

    def suffices(self, n_shared: Sql, size: Sql, other_size: Sql) -> Sql:
        """Build a SQL predicate for whether sets with these sizes and overlap meet the Jaccard threshold."""
        return f"({n_shared}) * {100 + self.min_percent} >= ({size} + {other_size}) * {self.min_percent}"

    def links(self, pairs: DataFrame) -> tuple[DataFrame, int]:
        """Return the pairs (``node``, ``other_node``) that meet the threshold, and their count.

        Pairs are prefiltered by sketch distance to avoid joining the full texts for chance collisions.
        """

        def compute_overlaps(
            batches: Batches, shingle_words: int = self.shingle_words
        ) -> Batches:
            for chunk in chunk_batches(batches, "bytes", "other_bytes"):
                encoded = pa.concat_arrays(
                    [chunk["bytes"], chunk["other_bytes"]]
                ).dictionary_encode()
                sets = ShingleSets.of(encoded.dictionary, shingle_words)
                left, right = encoded.indices.to_numpy().reshape(2, -1)
                sizes = {
                    "n_shared": sets.overlaps(left, right),
                    "size": sets.sizes[left],
                    "other": sets.sizes[right],
                }
                yield pa.record_batch(
                    {"node": chunk["node"], "other_node": chunk["other_node"]} | sizes
                )

        hamming_distance = "aggregate(zip_with(sketch, other_sketch, (a, b) -> bit_count(a ^ b)), 0, (sum, n) -> sum + n)"
        sketch_filter = f"{hamming_distance} <= {self.hashing.most_differing_bits(self.min_percent / 100)}"
        candidates, _ = settle(
            self._with_both(pairs, "sketch").where(sketch_filter).select(pairs.columns)
        )
        schema = (
            "node bigint, other_node bigint, n_shared bigint, size bigint, other bigint"
        )
        overlaps = map_in_arrow(
            self._with_both(candidates, "bytes"), compute_overlaps, schema
        )
        edges, metrics = settle(
            overlaps.where(self.suffices("n_shared", "size", "other")).select(
                candidates.columns
            )
        )
        release(candidates)
        return edges, metrics["n_rows"]

    def _with_both(self, pairs: DataFrame, column: str) -> DataFrame:
        """Join a column of ``texts`` onto both nodes of each pair; skewed nodes are distributed across tasks."""
        lookup = self.texts.select("node", column)
        with_left = lookup_join(pairs, lookup, ["node"], None)
        return lookup_join(
            with_left,
            lookup.toDF("other_node", f"other_{column}"),
            ["other_node"],
            None,
        )

    def rarest_shingles(self, nodes: DataFrame) -> DataFrame:
        """Build a prefix index of ``nodes`` by each shingle ``key`` that could be the rarest shared with a similar set.

        ``n_left`` counts the set's shingles that are no rarer than that key, giving an upper bound on the overlap.
        """

        def hash_shingles(
            batches: Batches, shingle_words: int = self.shingle_words
        ) -> Batches:
            for chunk in chunk_batches(batches, "bytes"):
                sets = ShingleSets.of(chunk["bytes"], shingle_words)
                keys = pa.ListArray.from_arrays(
                    pa.array(sets.offsets, pa.int32()), sets.hashes().view(np.int64)
                )
                yield pa.record_batch({"node": chunk["node"], "keys": keys})

        node_texts = self.texts.join(nodes, "node", "left_semi").select("node", "bytes")
        hashed = map_in_arrow(
            node_texts, hash_shingles, "node bigint, keys array<bigint>"
        )
        sets, _ = settle(hashed.withColumn("set_no", F.monotonically_increasing_id()))
        shingles = sets.selectExpr(
            "set_no", "node", "bigint(size(keys)) AS n_shingles", "explode(keys) AS key"
        )
        shared_shingles, metrics = settle(
            shingles.groupBy("key").count().where("count > 1")
        )
        prefix_index, _ = settle(
            broadcast_or_salted_join(
                shingles, shared_shingles, ["key"], metrics["n_rows"]
            )
            .selectExpr(
                "*",
                "bigint(row_number() OVER (PARTITION BY set_no ORDER BY count DESC, key)) AS n_left",
            )
            .where(self.suffices("n_left", "n_shingles", "n_left"))
            .select("key", "node", "n_shingles", "n_left")
        )
        release(sets, shared_shingles)
        return prefix_index


def _find_cross_group_pairs(
    buckets: DataFrame, groups: DataFrame, verifier: _PairVerifier, max_bucket: int
) -> DataFrame:
    """Return the candidate pairs that could still merge two groups after the bucket center comparisons."""
    unresolved, metrics = settle(
        _filter_multi_group_buckets(buckets, groups),
        n_crowded=f"count_if(n_texts > {max_bucket})",
    )
    small_buckets = unresolved.where(f"n_texts <= {max_bucket}")
    entries = small_buckets.selectExpr(
        "* EXCEPT (centre, n_texts)", "n_shingles AS n_left"
    )
    if metrics["n_crowded"]:
        prefix_index = verifier.rarest_shingles(
            unresolved.where(f"n_texts > {max_bucket}").select("node").distinct()
        )
        entries = entries.unionByName(
            settle(_filter_multi_group_buckets(prefix_index, groups))[0]
        )
        release(prefix_index)

    # In a similar pair, the rarest shared shingle falls early in the smaller set's prefix, so skip late-late pairs.
    entries = entries.selectExpr(
        "*", f"{verifier.suffices('n_left', 'n_shingles', 'n_shingles')} AS is_early"
    )
    minority_entries = entries.where("is_outsider").selectExpr(
        "key",
        "explode(if(is_early, array(true, false), array(true))) AS is_early",
        "struct(node, root, n_shingles, n_left) AS other",
    )
    positional_filter = verifier.suffices(
        "least(n_left, other.n_left)", "n_shingles", "other.n_shingles"
    )
    joined = salted_join(entries, minority_entries, ["key", "is_early"], ["node"])
    return _canonicalize_pairs(
        joined.where(f"root != other.root AND {positional_filter}"), "other.node"
    )


def _filter_multi_group_buckets(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep entries whose key spans multiple groups, adding ``root`` and flagging those outside the key's largest group."""
    with_roots = entries.join(groups, "node", "left").withColumn(
        "root", F.expr("coalesce(root, node)")
    )
    largest_groups = (
        with_roots.groupBy("key", "root")
        .count()
        .groupBy("key")
        .agg(
            F.expr("max(struct(count, root)).root AS largest"),
            F.expr("count(*) AS n_groups"),
        )
        .where("n_groups > 1")
    )
    multi_group_entries = lookup_join(with_roots, largest_groups, ["key"], None)
    return multi_group_entries.selectExpr(
        "* EXCEPT (largest, n_groups)", "root != largest AS is_outsider"
    )
