"""Tests for SimHash fingerprints, Golay key guarantees and near-duplicate clustering."""

import random
from itertools import combinations

import numpy as np
import pytest

from termweave.llm import golay
from termweave.llm.queries import simhash_components
from termweave.llm.simhash import (
    find_near_duplicate_edges,
    golay_keys,
    find_near_duplicates,
)
from termweave.operators.components import connected_components
from tests.llm import brute_force


def test_words_within_three_bits_decode_to_nearest_codeword():
    words = np.arange(0, 2**golay.WORD_BITS, 997)
    for word, neighbor_indices in zip(words[:300], golay.find_neighbor_indices(words)):
        decoded = {
            *golay.decode(word ^ (1 << np.arange(golay.WORD_BITS))),
            *golay.decode(np.array([word])),
        }
        assert decoded == set(neighbor_indices) - {golay.NO_INDEX} and len(decoded) in (
            1,
            6,
        )
    error_masks = np.array(
        [
            sum(1 << bit for bit in bits)
            for n in range(5)
            for bits in combinations(range(23), n)
        ]
    )
    assert np.array_equal(
        golay.decode(error_masks) == 0, np.bitwise_count(error_masks) <= 3
    )


@pytest.mark.parametrize(
    "centre", [0, -1, *np.random.default_rng(1).integers(-(2**63), 2**63, 6).tolist()]
)
def test_fingerprints_within_three_bits_share_a_key(centre):
    error_masks = [
        sum(1 << bit for bit in bits)
        for n_bits in range(4)
        for bits in combinations(range(64), n_bits)
    ]
    row_indices, keys = map(
        np.concatenate,
        zip(*golay_keys(centre ^ np.array(error_masks, np.uint64).view(np.int64))),
    )
    assert len(np.unique(row_indices[np.isin(keys, keys[row_indices == 0])])) == len(
        error_masks
    )


def test_random_fingerprints_have_few_key_collisions():
    _, keys = map(
        np.concatenate,
        zip(*golay_keys(np.random.default_rng(2).integers(-(2**63), 2**63, 50_000))),
    )
    assert len(keys) < 35 * 50_000 and len(keys) - len(np.unique(keys)) < 100


def test_components_match_brute_force_on_edge_cases(odd_docs, odd_rows):
    fingerprints = {
        doc_id: brute_force.simhash(text)
        for doc_id, text in odd_rows
        if doc_id is not None
    }
    roots = brute_force.components(fingerprints, 3)
    actual = [
        (doc_id, fingerprint % 2**64, root)
        for doc_id, fingerprint, root in find_near_duplicates(odd_docs).collect()
    ]
    assert sorted(actual) == sorted(
        (doc_id, fingerprints[doc_id], roots[doc_id])
        for doc_id, _ in odd_rows
        if doc_id is not None
    )


@pytest.mark.parametrize("max_distance, max_bucket", [(3, 1024), (3, 3), (1, 40)])
def test_skewed_buckets_preserve_connected_components(spark, max_distance, max_bucket):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(3)]
    error_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        for _ in range(500)
    ]
    values = {rng.choice(centres) ^ mask for mask in error_masks}
    fingerprints = {node: value - 2**63 for node, value in enumerate(values)}
    nodes_df = spark.createDataFrame(
        [row[::-1] for row in fingerprints.items()], "fingerprint bigint, node bigint"
    )
    actual = dict(
        connected_components(
            find_near_duplicate_edges(nodes_df, max_distance, max_bucket)
        ).collect()
    )
    roots = brute_force.components(fingerprints, max_distance)
    assert actual == {node: root for node, root in roots.items() if node != root}


def test_query_formats_fingerprints_as_hex(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    fingerprints = {row.doc_id: brute_force.simhash(row.text) for row in docs}
    roots = brute_force.components(fingerprints, 3)
    expected = [
        (doc_id, f"{fingerprint:016x}", roots[doc_id])
        for doc_id, fingerprint in sorted(fingerprints.items())
    ]
    assert sorted(simhash_components(spark, sample_dir).collect()) == expected


def test_empty_input_returns_no_rows_and_max_distance_is_validated(no_docs):
    assert find_near_duplicates(no_docs).collect() == []
    with pytest.raises(ValueError, match="max_distance"):
        find_near_duplicates(no_docs, max_distance=4)
