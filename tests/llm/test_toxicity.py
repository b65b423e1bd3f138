"""Tests for exact block-max top-k search and k-nearest-neighbour toxicity classification."""

import math
import os
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import xxhash

from termweave.llm import toxicity
from termweave.llm.block_max import BlockMaxIndex, Entries
from termweave.llm.queries import toxicity_scores
from termweave.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpus import generate_text, make_text_df, with_conflicting_columns

# Made-up insults.
TOXIC_WORDS = ["grubnik", "zorp", "flarn", "quibbet", "snarf"]


def make_label_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, toxic int")
    )


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    return {
        key: " ".join(
            [
                generate_text(rng, rng.randint(5, 200)),
                *rng.choices(TOXIC_WORDS, k=rng.randint(2, 5) * (key % 4 == 0)),
            ]
        )
        for key in range(400)
    }


@pytest.fixture(scope="module")
def model(spark, texts):
    labels = [
        *((key, int(key % 4 == 0)) for key in range(300)),
        (0, 0),
        (1, 0),
        (None, 1),
        (301, None),
        (302, 7),
    ]
    return fit_toxicity_model(
        make_text_df(spark, texts.items()), make_label_df(spark, [*labels, (999, 1)])
    )


def to_sparse_entries(matrix):
    return Entries(*np.nonzero(matrix), matrix[matrix > 0].astype(float))


@pytest.mark.parametrize("k, block_size", [(1, 4), (7, 4), (7, 64), (2000, 16)])
def test_block_max_search_matches_brute_force(k, block_size):
    rng = np.random.default_rng(2)
    matrix = rng.integers(1, 4, (1000, 30)) * (
        rng.random((1000, 30)) < np.linspace(0, 0.55, 30) ** 2
    )
    queries = rng.integers(1, 4, (600, 30)) * (rng.random((600, 30)) < 0.1)
    expected = [
        (query_idx, row, scores[row])
        for query_idx, scores in enumerate(queries @ matrix.T)
        for row in np.argsort(-scores, kind="stable")[:k]
        if scores[row]
    ]
    assert (
        list(
            zip(
                *BlockMaxIndex(to_sparse_entries(matrix), 30, block_size).nearest(
                    to_sparse_entries(queries), k
                )
            )
        )
        == expected
    )


def test_prunes_blocks_that_cannot_reach_top_k():
    matrix = np.hstack((np.ones((2000, 1)), 9 * np.tile(np.eye(40), (50, 1))))
    scores = BlockMaxIndex(to_sparse_entries(matrix), 41, block_size=16).scores(
        to_sparse_entries(matrix[:1]), k=5
    )
    assert np.count_nonzero(scores == 82) == 50 and np.count_nonzero(scores) <= 5 * 16


def build_neighbour_search(examples, k):
    """Return a brute-force k-NN search function over ``examples`` (id to text; ids divisible by 4 are toxic)."""

    def count_terms(text):
        return Counter(re.findall(r"\w+", text.lower()))

    toxic_docs, non_toxic_docs = (
        [count_terms(text) for key, text in examples.items() if (key % 4 == 0) == label]
        for label in (1, 0)
    )
    toxic_doc_freq, non_toxic_doc_freq = (
        Counter(term for doc in docs for term in doc)
        for docs in (toxic_docs, non_toxic_docs)
    )

    def compute_term_weight(term):
        doc_freqs = np.array([toxic_doc_freq[term], non_toxic_doc_freq[term]])
        observed_counts = np.stack(
            (doc_freqs, [len(toxic_docs), len(non_toxic_docs)] - doc_freqs)
        )
        expected_counts = np.outer(
            observed_counts.sum(axis=1), observed_counts.sum(axis=0)
        ) / len(examples)
        g_statistic = 2 * sum(
            n * math.log(n / expected)
            for n, expected in zip(observed_counts.flat, expected_counts.flat)
            if n
        )
        is_indicative = g_statistic >= 10.83 and doc_freqs[0] * len(
            non_toxic_docs
        ) > toxicity.MIN_LIFT * doc_freqs[1] * len(toxic_docs)
        return (
            1 + math.log((len(examples) + 1) / (doc_freqs.sum() + 1))
        ) * toxicity.INDICATIVE_TERM_WEIGHT ** int(is_indicative)

    weights = {
        term: compute_term_weight(term)
        for term in [*toxic_doc_freq, *non_toxic_doc_freq, None]
    }

    def vectorize(text):
        tf_idf = {
            term: (1 + math.log(n)) * weights.get(term, weights[None])
            for term, n in count_terms(text).items()
        }
        norm = math.hypot(*tf_idf.values())
        return {term: value / norm for term, value in tf_idf.items()}

    vectors = {key: vectorize(text) for key, text in examples.items()}

    def find_neighbours(text):
        query = vectorize(text)
        cosines = {
            key: sum(query[t] * vector[t] for t in query.keys() & vector.keys())
            for key, vector in vectors.items()
        }
        ranked_keys = sorted(
            (key for key in cosines if cosines[key]),
            key=lambda key: (-round(cosines[key], 12), key),
        )
        return [(key, cosines[key], key % 4 == 0) for key in ranked_keys[:k]]

    return find_neighbours


def vote(neighbours):
    return sum(cosine * label for _, cosine, label in neighbours) / (
        sum(neighbour[1] for neighbour in neighbours) or 1
    )


def test_unseen_texts_are_classified_correctly_and_match_brute_force(
    spark, texts, model
):
    find_neighbours = build_neighbour_search(
        {key: texts[key] for key in range(300)}, model.k
    )
    assert model.telling_terms >= set(TOXIC_WORDS)
    for row in score_toxicity(
        make_text_df(spark, list(texts.items())[300:]), model
    ).collect():
        neighbours = find_neighbours(texts[row.doc_id])
        assert neighbours and row.evidence == [
            (key, pytest.approx(cosine), label) for key, cosine, label in neighbours
        ]
        assert row.score == pytest.approx(
            1 / (1 + math.exp(-model.slope * vote(neighbours) - model.intercept))
        )
        assert (row.score >= 0.5) == (row.doc_id % 4 == 0)


def test_calibration_maximizes_likelihood_of_out_of_fold_votes(texts, model):
    def assign_fold(words):
        shingles = (
            " ".join(words[start : start + 5]).encode()
            for start in range(len(words) - 4)
        )
        return min(map(xxhash.xxh64_intdigest, shingles)) % 2**63 % toxicity.N_FOLDS

    folds = {key: assign_fold(texts[key].split()) for key in range(300)}
    points = [(0, 0.25), (1, 0.75)]
    for fold in range(toxicity.N_FOLDS):
        find_neighbours = build_neighbour_search(
            {key: texts[key] for key in folds if folds[key] != fold}, model.k
        )
        points += [
            (vote(find_neighbours(texts[key])), key % 4 == 0)
            for key in folds
            if folds[key] == fold
        ]
    votes, labels = np.array(points).T
    residuals = labels - 1 / (1 + np.exp(-model.slope * votes - model.intercept))
    assert [residuals.sum(), residuals @ votes] == pytest.approx([0, 0], abs=1e-6)


def test_learns_every_term_in_large_toxic_vocabulary(spark):
    def make_toxic_row(key, term_idx):
        return key, f"own{key} " + f"insult{term_idx} " * 3

    examples = [
        *(make_toxic_row(key, key % 1500) for key in range(18_000)),
        *((-key, f"own{key}") for key in range(1, 24_000)),
    ]
    labels_df = make_label_df(spark, [(key, int(key >= 0)) for key, _ in examples])
    fitted_model = fit_toxicity_model(
        make_text_df(spark, examples), labels_df, max_examples=50_000
    )
    scores_df = score_toxicity(
        make_text_df(spark, [make_toxic_row(99_000 + i, i) for i in range(1500)]),
        fitted_model,
    )
    assert (
        len(fitted_model.telling_terms)
        == scores_df.where("score >= 0.5").count()
        == 1500
    )


def test_edge_case_documents_are_flagged_only_with_toxic_suffix(spark, odd_rows, model):
    longest_text = max((text or "" for _, text in odd_rows), key=len)
    rows = score_toxicity(
        make_text_df(spark, [*odd_rows, (999, longest_text + " ZORP, Snarf!" * 25)]),
        model,
    ).collect()
    assert len(rows) == len(odd_rows) + 1 and all(0 < row.score < 1 for row in rows)
    assert [row.doc_id for row in rows if row.score >= 0.5] == [999]


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_score_is_constant_when_a_class_is_missing(spark, texts, no_docs, labels):
    docs_df = make_text_df(spark, list(texts.items())[:9])
    constant_model = fit_toxicity_model(docs_df, make_label_df(spark, labels))
    (score,) = {row.score for row in score_toxicity(docs_df, constant_model).collect()}
    assert 0 < score < 0.5 and score_toxicity(no_docs, constant_model).collect() == []


def test_held_out_scores_are_accurate_and_calibrated(spark):
    data_dir = Path(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels_df = spark.read.parquet(str(data_dir / "labels.parquet"))
    rows = (
        toxicity_scores(spark, str(data_dir))
        .where("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert np.mean([row.predicted for row in rows if row.toxic]) >= 0.85
    assert np.mean([row.predicted for row in rows if not row.toxic]) <= 0.01
    assert np.mean([(row.score - row.toxic) ** 2 for row in rows]) <= 0.02
    assert all(zlib.crc32(str(row.doc_id).encode()) % 5 == 0 for row in rows)
    assert not {row.doc_id for row in rows} & {
        example.example_id for row in rows for example in row.evidence
    }
    assert np.mean([bool(row.evidence) for row in rows]) >= 0.99


def test_held_out_labels_do_not_leak_into_scores(spark, texts, tmp_path):
    def compute_scores(data_dir, is_flipped):
        labels = [(key, int((key % 4 == 0) != is_flipped(key))) for key in texts]
        make_text_df(spark, texts.items()).write.parquet(
            f"{data_dir}/documents.parquet"
        )
        make_label_df(spark, labels).write.parquet(f"{data_dir}/labels.parquet")
        return sorted(toxicity_scores(spark, str(data_dir)).collect())

    held_out_ids = {key for key in texts if zlib.crc32(str(key).encode()) % 5 == 0}
    baseline = compute_scores(tmp_path / "honest", lambda key: False)
    assert {row.doc_id for row in baseline if row.held_out} == held_out_ids
    assert compute_scores(tmp_path / "flipped", held_out_ids.__contains__) == baseline
