"""Tests for circulant MinHash signatures and for duplicate clusters against all-pairs Jaccard similarity."""

import random

import numpy as np
import pyarrow as pa
import pytest

from termweave.llm import minhash, statements
from termweave.llm.circulant import RING_BITS, CirculantMinHash, permutations
from termweave.llm.minhash import find_minhash_duplicates
from termweave.llm.queries import minhash_components
from termweave.llm.shingles import ShingleSets
from tests.llm import brute_force
from tests.llm.corpus import make_text_df

MINHASH = CirculantMinHash()


def make_numbered_words(prefix, n_words, first=0):
    return " ".join(f"{prefix}{i}" for i in range(first, first + n_words))


def compute_signatures(texts, width):
    shingle_sets = ShingleSets.of(pa.array([text.encode() for text in texts]), width)
    return MINHASH.signatures(shingle_sets.hashes(), shingle_sets.offsets)


def assert_components_match_brute_force(spark, rows, width, **options):
    actual = find_minhash_duplicates(
        make_text_df(spark, rows), shingle_words=width, **options
    ).collect()
    assert sorted(actual) == sorted(
        brute_force.jaccard_components(rows, width, options.get("min_percent", 80))
    )
    return {row.doc_id: row.component_id for row in actual}


@pytest.mark.parametrize("width", [1, 2, 5])
def test_shingle_set_sizes_and_overlaps_are_exact(odd_rows, width):
    texts = [text or "" for _, text in odd_rows]
    shingle_sets = ShingleSets.of(pa.array([text.encode() for text in texts]), width)
    expected = [brute_force.shingle_set(text, width) for text in texts]
    indices = np.arange(len(texts))
    assert shingle_sets.sizes.tolist() == list(map(len, expected))
    assert shingle_sets.overlaps(indices, np.roll(indices, 1)).tolist() == [
        len(expected[n] & expected[n - 1]) for n in indices
    ]
    assert len(set(shingle_sets.hashes().tolist())) == len(set().union(*expected))


def test_signature_coordinates_use_circular_shifts_of_one_permutation():
    initial_perm, circulant_perm = permutations(MINHASH.seed)
    elements = np.array(
        [5, 77, 4000, *np.argsort(initial_perm)[-2:], *range(10_000, 10_600)], np.uint64
    )
    for size in (5, len(elements)):
        (signature,) = MINHASH.signatures(
            elements[:size] << (64 - RING_BITS), np.array([0, size])
        )
        positions = initial_perm[elements[:size]]
        assert signature.tolist() == [
            circulant_perm[(positions + shift) % len(circulant_perm)].min()
            for shift in range(len(signature))
        ]


def test_signatures_estimate_jaccard_and_threshold_pairs_pass_band_and_sketch_filters():
    left = compute_signatures(
        [make_numbered_words(f"w{n}-", 90) for n in range(400)], 1
    )
    right = compute_signatures(
        [make_numbered_words(f"w{n}-", 90, first=10) for n in reversed(range(400))], 1
    )[::-1]
    assert (left == right).mean() == pytest.approx(0.8, abs=0.01)
    assert (MINHASH.band_keys(left) == MINHASH.band_keys(right)).any(axis=1).all()
    distances = np.bitwise_count(
        (MINHASH.sketches(left) ^ MINHASH.sketches(right)).view(np.uint64)
    ).sum(axis=1)
    assert (
        distances.max() <= MINHASH.most_differing_bits(0.8) < MINHASH.n_coordinates / 3
    )
    assert MINHASH.miss_chance(0.8) < 1e-6 and MINHASH.most_differing_bits(1) == 0


def test_edge_cases_chains_and_threshold_pairs_match_brute_force(spark, odd_rows):
    chain_rows = [
        (2000 - step, make_numbered_words("c", 104, first=8 * step))
        for step in range(12)
    ]
    threshold_rows = enumerate(
        [
            make_numbered_words("e", 104),
            make_numbered_words("e", 84),
            make_numbered_words("f", 104),
            make_numbered_words("f", 83),
        ],
        3000,
    )
    duplicate_id_rows = [
        (doc_id, make_numbered_words(prefix, 30))
        for doc_id, prefix in zip([4000, 4001, 4001, 4002], "gghH")
    ]
    components = assert_components_match_brute_force(
        spark, [*odd_rows, *chain_rows, *threshold_rows, *duplicate_id_rows], 5
    )
    assert [components[doc_id] for doc_id in (2000, 3001, 3003, 4002)] == [
        1989,
        3000,
        3003,
        4000,
    ]


@pytest.mark.parametrize("max_bucket", [2, 1000])
def test_finds_edge_when_centre_of_only_bucket_is_dissimilar_to_both_texts(
    spark, monkeypatch, max_bucket
):
    original_signed = minhash._signed
    single_bucket_exprs = ("* EXCEPT (keys)", "array(1L) AS keys")
    monkeypatch.setattr(
        minhash,
        "_signed",
        lambda *args: original_signed(*args).selectExpr(*single_bucket_exprs),
    )
    rows = [
        (
            doc_id,
            f"{make_numbered_words('w', 78)} {make_numbered_words(f'own{doc_id}-', 9 if doc_id < 2 else 12)}",
        )
        for doc_id in range(40)
    ]
    components = assert_components_match_brute_force(
        spark, rows, 1, max_bucket=max_bucket
    )
    assert len(set(components.values())) == 39 and components[1] == 0


def test_avoids_all_pairs_comparison_for_near_duplicates_and_shared_passages(
    spark, monkeypatch
):
    rng = random.Random(4)
    pair_counts = []
    original_links = minhash._PairVerifier.links
    monkeypatch.setattr(
        minhash._PairVerifier,
        "links",
        lambda verifier, pairs: pair_counts.append(pairs.count())
        or original_links(verifier, pairs),
    )
    near_duplicates = [
        make_numbered_words("w", 100).replace(f"w{rng.randrange(99)} ", f"edit{i} ")
        for i in range(400)
    ]
    shared_prefix_texts = [
        f"{make_numbered_words('p', 84)} {make_numbered_words(f'own{i}-', 16)}"
        for i in range(400)
    ]
    components = assert_components_match_brute_force(
        spark,
        list(
            enumerate(
                near_duplicates + shared_prefix_texts + [near_duplicates[0]] * 200
            )
        ),
        2,
    )
    assert len(set(components.values())) == 401 and sum(pair_counts) <= 12 * 800


def test_empty_input_returns_no_rows_and_threshold_is_validated(no_docs, caplog):
    assert find_minhash_duplicates(no_docs, min_percent=50).collect() == []
    assert "will be missed" in caplog.text
    with pytest.raises(ValueError):
        find_minhash_duplicates(no_docs, min_percent=0)


def test_query_matches_reference_sql(spark, corpus_dir, database):
    actual = minhash_components(spark, corpus_dir).collect()
    assert sorted(actual) == sorted(
        database.sql(statements.MINHASH_COMPONENTS_SQL).fetchall()
    )
    assert not all(row.kept for row in actual)
