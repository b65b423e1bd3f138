"""Tests that each corpus pipeline stage drops the expected rows and leaves the others unchanged."""

import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    generate_text,
    make_docs_by_source,
    with_conflicting_columns,
)

FOREIGN_TEXTS = [
    "Сегодня хорошая погода, и мы идём гулять в парк.",
    "今天天气很好，我们去公园散步。",
    "Tänään on kaunis ilma, ja me lähdemme kävelylle puistoon.",
]


def write_documents(docs, data_dir):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Run the pipeline and return the input rows followed by each stage's output rows."""
    rng = random.Random(1)
    regular_rows = [
        (generate_text(rng, rng.randint(60, 120), language), language)
        for language in ["aa"] * 400 + ["bb"] * 100
    ]
    long_text = generate_text(rng, 20_000)
    edge_cases = [
        (None, "aa"),
        ("", None),
        ("12 34", "bb"),
        regular_rows[0],
        (long_text, "aa"),
        (f"{long_text} more", None),
    ]
    rows = [
        (doc_id, text, language, language, None)
        for doc_id, (text, language) in enumerate(edge_cases + regular_rows)
    ]
    noise = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=2000))
    foreign_rows = [
        (-i, text, None, "aa", None)
        for i, text in enumerate([*FOREIGN_TEXTS, noise], 1)
    ]
    docs = spark.createDataFrame(
        [*rows, *foreign_rows, rows[20], (None, *rows[21][1:])], DOCUMENT_SCHEMA
    )
    data_dir = write_documents(
        with_conflicting_columns(docs), tmp_path_factory.mktemp("pipeline")
    )
    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, stage_dfs[-1], data_dir).write.parquet(f"{data_dir}/{name}")
        stage_dfs.append(spark.read.parquet(f"{data_dir}/{name}"))
    return [df.collect() for df in stage_dfs]


def get_dropped_ids(stages, stage_index):
    assert not Counter(stages[stage_index]) - Counter(stages[stage_index - 1])
    assert stages[stage_index][0].asDict().keys() == stages[0][0].asDict().keys()
    return {
        row.doc_id
        for row in Counter(stages[stage_index - 1]) - Counter(stages[stage_index])
    }


def test_filters_drop_only_unidentified_languages_and_duplicates(stages):
    assert [get_dropped_ids(stages, stage_index) for stage_index in (1, 2, 3)] == [
        {-4, -3, -2, -1, 0, 1, 2},
        {3, 20, None},
        {5},
    ]


def test_language_filter_passes_through_unlabelled_corpus(spark, tmp_path, caplog):
    docs = spark.createDataFrame([(1, "some words", None, "aa", 10)], DOCUMENT_SCHEMA)
    assert (
        corpus_pipeline.keep_identified_languages(
            spark, docs, write_documents(docs, tmp_path)
        ).count()
        == 1
    )
    assert "no language can be learned" in caplog.text


def count_mixed_rows(spark, sizes):
    """Return the row count per source and the number of distinct documents after mixing."""
    rows = corpus_pipeline.balance_sources(
        spark, make_docs_by_source(spark, sizes), ""
    ).collect()
    return Counter(row.source for row in rows), len(set(rows))


def test_mixing_balances_sources_by_downsampling_and_upsampling(stages):
    assert (
        set(stages[4]) < set(stages[3])
        and max(Counter(stages[4]).values()) <= corpus_pipeline.MAX_REPEATS
    )
    n_words = sum(len(row.text.split()) for row in stages[3])
    assert sum(
        len(row.text.split()) for row in stages[4] if row.source == "bb"
    ) == pytest.approx(n_words / 2, rel=0.1)


@pytest.mark.parametrize(
    "sizes", [[600], [200, 200, 200], [600, 1], [200, 200, 200, 1], [300, 300, 1, 1, 1]]
)
def test_mixing_preserves_balanced_sources_alongside_tiny_sources(spark, sizes):
    source_counts, n_documents = count_mixed_rows(spark, sizes)
    assert source_counts.total() >= 0.99 * sum(sizes) and len(source_counts) == len(
        sizes
    )
    assert (
        source_counts.total() - n_documents
        <= (corpus_pipeline.MAX_REPEATS - 1) * sizes.count(1) + 1
    )


def test_tiny_source_does_not_affect_downsampling_of_large_source(spark):
    source_counts, _ = count_mixed_rows(spark, [1000, 200, 200, 1])
    assert [
        source_counts["s0"],
        source_counts["s1"],
        source_counts["s2"],
    ] == pytest.approx([1400 / 3] * 3, rel=0.1) and source_counts["s3"] == 4


def test_similar_corpora_produce_similar_mixtures(spark):
    for n_small in (90, 110):
        source_counts, _ = count_mixed_rows(spark, [1000 - n_small, n_small])
        assert [source_counts["s0"], source_counts["s1"]] == pytest.approx(
            [1000 - 4 * n_small, 4 * n_small], rel=0.1
        )


def test_mixing_preserves_many_equal_sized_sources(spark):
    source_counts, n_documents = count_mixed_rows(spark, [3] * 200)
    assert n_documents >= 0.99 * 600 and len(source_counts) == 200


def test_packing_preserves_all_tokens_of_sampled_documents(stages):
    actual = {}
    n_copies = Counter(row.doc_id for row in stages[4])
    piece_counts = Counter((row.doc_id, row.piece, bytes(row.ids)) for row in stages[5])
    for (doc_id, _, ids), n_packed in sorted(piece_counts.items()):
        assert n_packed == n_copies[doc_id]
        actual.setdefault(doc_id, []).extend(np.frombuffer(ids, "<u4").tolist())
    ids = brute_force.encode_texts(
        [row.text for row in stages[4]], "byte_bpe_50k.json", 0
    )
    assert actual == {row.doc_id: token_ids for row, token_ids in zip(stages[4], ids)}


def test_pipeline_handles_empty_corpus(spark, no_docs, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_documents(no_docs, tmp_path)).collect() == []
    )
