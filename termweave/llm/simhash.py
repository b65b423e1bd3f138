"""Near-duplicate detection with SimHash (Charikar, 2002), using Golay-code fuzzy hashing to find candidate pairs.

Each 64-bit fingerprint is split into three segments. A pair within Hamming distance 3 falls into one
of two cases, each with its own bucket keys:

- One segment is identical and the next one, cyclically, differs in at most two bits. The fingerprints
  share a key built from the first segment and a neighboring codeword index of the second.
- Every segment differs in exactly one bit. All three parities then differ, and in each segment the
  codeword index of one fingerprint is among the neighbor indices of the other.

This yields about 32 keys of over 33 bits per fingerprint, with no false negatives.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.functions.sql import identifier
from termweave.llm import golay
from termweave.llm.tasks import (
    Batches,
    map_in_arrow,
    settle,
    distribute_library,
    utf8_bytes,
    whole_groups,
)
from termweave.operators.components import connected_components
from termweave.operators.joins import broadcast_if_few, lookup_join, spread
from termweave.sources.workspace import release

HASH_SEED = 42
MAX_DISTANCE = 3
SEGMENT_BITS = (21, 21, 22)

_SHINGLES_PER_CHUNK = 2**16
_FINGERPRINTS_PER_CHUNK = 2048

# Yields pairs of parallel arrays: indices into a fingerprint array, and a bucket key for each index.
BucketKeyIterator = Iterator[tuple[np.ndarray, np.ndarray]]


def find_near_duplicates(
    docs_df: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = 1024,
) -> DataFrame:
    """Cluster documents into connected components, linking fingerprints within ``max_distance`` bits (at most 3).

    Returns each row's integer id, ``fingerprint`` and ``component_id`` (the smallest id in its component);
    other columns are ignored. Null or wordless text gets fingerprint zero and is matched normally. Very
    long text is hashed in chunks without truncation. Rows with a null id are dropped, rows with the same
    id belong to the same component, and empty input produces empty output.

    Fingerprints are deduplicated before the search. ``max_bucket`` limits the distinct fingerprints compared
    per bucket; oversized buckets are searched again with finer keys, so it does not affect the result.
    """
    if not 0 <= max_distance <= MAX_DISTANCE or shingle_words < 1:
        raise ValueError(
            f"max_distance must be 0 to {MAX_DISTANCE} and shingle_words positive"
        )
    distribute_library(docs_df.sparkSession)
    texts_df = docs_df.selectExpr(
        f"bigint({identifier(id_col)}) AS id", f"{utf8_bytes(text_col)} AS bytes"
    ).where("id IS NOT NULL")
    fingerprints_df, _ = settle(
        spread(texts_df, "id").select(
            "id", _compute_fingerprints("bytes", shingle_words).alias("fingerprint")
        )
    )
    distinct_df, metrics = settle(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min("id").alias("node"), F.count("*").alias("n_copies")
        ),
        largest_group="coalesce(max(n_copies), 0)",
    )
    nodes_df = distinct_df.select("fingerprint", "node")
    node_roots_df = nodes_df.join(
        connected_components(
            find_near_duplicate_edges(nodes_df, max_distance, max_bucket)
        ),
        "node",
        "left",
    )
    components_df, _ = settle(
        node_roots_df.selectExpr("fingerprint", "coalesce(root, node) AS component_id")
    )
    return lookup_join(
        fingerprints_df, components_df, ["fingerprint"], metrics["largest_group"]
    ).selectExpr(f"id AS {identifier(id_col)}", "fingerprint", "component_id")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash of a text: the bitwise strict majority of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace and ASCII letters are lowercased. A non-empty text with fewer
    than ``shingle_words`` words is a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.uint32)
    n_shingles = 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_CHUNK), "<u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        n_shingles += len(chunk)
    return int.from_bytes(
        np.packbits(bit_counts > n_shingles // 2).tobytes(), "little", signed=True
    )


def _compute_fingerprints(text_col: str, shingle_words: int) -> Column:
    @F.arrow_udf("bigint")
    def simhash(values: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(value.as_py(), shingle_words) for value in values], pa.int64()
        )

    return simhash(text_col)


def find_near_duplicate_edges(
    nodes_df: DataFrame, max_distance: int, max_bucket: int
) -> DataFrame:
    """Return edges (``node``, ``other_node``) that yield the same components as all near-duplicate pairs would.

    Input ``fingerprint`` values must be distinct. A near-duplicate pair shares a bucket at every level. If
    that bucket is oversized, both nodes move to the next level, whose keys leave fewer bits unconstrained.
    The last level leaves 12, so its buckets hold at most 4,096 fingerprints.
    """
    edge_dfs = []
    for key_fn in (golay_keys, partial(masked_keys, n_parts=8)):
        keyed_df, _ = settle(_assign_bucket_keys(nodes_df, key_fn))
        hot_keys_df, metrics = settle(
            keyed_df.groupBy("key").count().where(f"count > {max_bucket}").select("key")
        )
        hot_keys_df = broadcast_if_few(hot_keys_df, metrics["n_rows"])
        edge_dfs.append(
            _verify_candidates(
                keyed_df.join(hot_keys_df, "key", "left_anti"), max_distance
            )
        )
        if metrics["n_rows"]:
            nodes_df, _ = settle(
                keyed_df.join(hot_keys_df, "key", "left_semi")
                .select("fingerprint", "node")
                .distinct()
            )
        release(keyed_df)
        if not metrics["n_rows"]:
            break
    else:
        edge_dfs.append(
            _verify_candidates(
                _assign_bucket_keys(nodes_df, partial(masked_keys, n_parts=16)),
                max_distance,
            )
        )
    return reduce(DataFrame.union, edge_dfs)


def golay_keys(fingerprints: np.ndarray) -> BucketKeyIterator:
    """Yield the bucket keys described in the module docstring. The lowest three bits encode the key type."""
    shifts = np.cumsum((0, *SEGMENT_BITS))
    segments = [
        (fingerprints >> shift) & ((1 << n_bits) - 1)
        for shift, n_bits in zip(shifts, SEGMENT_BITS)
    ]
    neighbors = [golay.find_neighbor_indices(segment) for segment in segments]
    for key_type, (segment, next_neighbors) in enumerate(
        zip(segments, neighbors[1:] + neighbors[:1])
    ):
        rows, keys = _extend_keys(np.arange(len(fingerprints)), segment, next_neighbors)
        yield rows, keys << 3 | key_type

    # If two fingerprints differ by one bit per segment, exactly one has odd parity in the first segment. It emits
    # neighbor indices for that segment and its own index for the rest; the even one does the reverse, so they collide.
    parity_0, parity_1, parity_2 = (
        np.bitwise_count(segment).astype(np.int64) & 1 for segment in segments
    )
    rows = np.arange(len(fingerprints))
    keys = np.zeros(len(fingerprints), np.int64)
    for segment, indices, use_neighbors in zip(
        segments, neighbors, (parity_0 == 1, parity_0 == 0, parity_0 == 0)
    ):
        is_own_index = indices == golay.decode(segment)[:, None]
        rows, keys = _extend_keys(
            rows,
            keys,
            np.where(use_neighbors[:, None] | is_own_index, indices, golay.NO_INDEX),
        )
    yield rows, keys << 3 | (4 | (parity_0 ^ parity_1) << 1 | (parity_0 ^ parity_2))[
        rows
    ]


def _extend_keys(
    rows: np.ndarray, keys: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each key into one key per valid codeword index of its row, appending the index as the low bits."""
    key_positions, columns = np.nonzero(indices[rows] != golay.NO_INDEX)
    return (
        rows[key_positions],
        keys[key_positions] << golay.INDEX_BITS | indices[rows[key_positions], columns],
    )


def masked_keys(fingerprints: np.ndarray, n_parts: int) -> BucketKeyIterator:
    """Yield one key per way of masking three of ``n_parts`` equal parts, so some mask covers all differing bits."""
    width = 64 // n_parts
    for masked_parts in combinations(range(n_parts), MAX_DISTANCE):
        mask = np.uint64(
            sum(((1 << width) - 1) << (width * part) for part in masked_parts)
        )
        salt = np.uint64(xxhash.xxh64_intdigest(bytes(masked_parts)))
        yield np.arange(len(fingerprints)), (
            (fingerprints.view(np.uint64) & ~mask) ^ salt
        ).view(np.int64)


def _assign_bucket_keys(
    nodes_df: DataFrame, key_fn: Callable[[np.ndarray], BucketKeyIterator]
) -> DataFrame:
    def add_bucket_keys(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), _FINGERPRINTS_PER_CHUNK):
                chunk = batch.slice(start, _FINGERPRINTS_PER_CHUNK)
                rows, keys = map(
                    np.concatenate, zip(*key_fn(chunk["fingerprint"].to_numpy()))
                )
                sort_order = np.argsort(rows, kind="stable")
                yield chunk.take(rows[sort_order]).append_column(
                    "key", pa.array(keys[sort_order])
                )

    return map_in_arrow(
        spread(nodes_df, "node"),
        add_bucket_keys,
        "fingerprint bigint, node bigint, key bigint",
    )


def _verify_candidates(keyed_df: DataFrame, max_distance: int) -> DataFrame:
    """Compare all pairs in each bucket and materialize a spanning forest of those within ``max_distance``."""

    def verify_buckets(batches: Batches) -> Batches:
        for batch in whole_groups(batches, "key"):
            keys, fingerprints, nodes = (
                batch[name].to_numpy() for name in ("key", "fingerprint", "node")
            )
            roots = _find_bucket_components(
                keys, fingerprints.view(np.uint64), max_distance
            )
            non_root_rows = np.flatnonzero(roots != np.arange(len(roots)))
            yield pa.record_batch(
                {
                    "node": nodes[non_root_rows],
                    "other_node": nodes[roots[non_root_rows]],
                }
            )

    buckets_df = keyed_df.repartition("key").sortWithinPartitions("key", "node")
    return settle(
        map_in_arrow(
            buckets_df, verify_buckets, "node bigint, other_node bigint"
        ).distinct()
    )[0]


def _find_bucket_components(
    keys: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> np.ndarray:
    """Run union-find within each bucket and return each row's root (lowest row index). Rows must be sorted by key."""
    roots = np.arange(len(keys))
    rows = np.flatnonzero(keys[1:] == keys[:-1]) + 1
    lag = 1
    while len(rows):
        matches = rows[
            np.bitwise_count(fingerprints[rows] ^ fingerprints[rows - lag])
            <= max_distance
        ]
        while len(matches := matches[roots[matches] != roots[matches - lag]]):
            root_pairs = roots[matches], roots[matches - lag]
            np.minimum.at(roots, np.maximum(*root_pairs), np.minimum(*root_pairs))
            while not np.array_equal(compressed_roots := roots[roots], roots):
                roots = compressed_roots
        lag += 1
        rows = rows[rows >= lag]
        rows = rows[keys[rows] == keys[rows - lag]]
    return roots
