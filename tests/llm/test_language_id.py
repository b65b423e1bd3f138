"""Tests for PPM code lengths and for language identification by shortest code length."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from termweave.llm import ppm
from termweave.llm.language_id import (
    fit_language_model,
    identify_languages,
    compute_baseline_code_lengths,
)
from termweave.llm.queries import language_predictions
from termweave.llm.tasks import flatten_binary_array
from tests.llm import brute_force
from tests.llm.corpus import (
    SYLLABLES,
    generate_text,
    make_text_df,
    with_conflicting_columns,
)


def extract_ngrams(texts, order):
    return np.concatenate(
        [
            ngrams
            for _, ngrams in ppm.iter_ngrams(
                *flatten_binary_array(pa.array(texts)), order
            )
        ]
    )


def build_context_tree(texts, order):
    totals = Counter()
    for ngrams, counts in ppm.expand_lower_order_counts(
        *np.unique(extract_ngrams(texts, order), return_counts=True)
    ):
        totals.update(dict(zip(ngrams.tolist(), counts.tolist())))
    return ppm.ContextTree(np.array(list(totals)), np.array(list(totals.values())))


def reference_code_lengths(counts, data, order):
    contexts = (data[max(pos - order, 0) : pos] for pos in range(len(data)))
    return [
        -np.log2(brute_force.ppm_probability(counts, context, byte))
        for context, byte in zip(contexts, data)
    ]


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(1)
    labelled = [
        (generate_text(rng, 150, language), language)
        for language in SYLLABLES
        for _ in range(20)
    ]
    return [*labelled, labelled[0], (None, "aa"), ("", "dd"), ("unlabelled", None)]


@pytest.fixture(scope="module")
def example_frame(spark, examples):
    return with_conflicting_columns(
        spark.createDataFrame(examples, "text string, lang string")
    )


@pytest.mark.parametrize("order", [0, 2, ppm.MAX_ORDER])
def test_code_lengths_match_reference_ppm_with_exclusions(order, monkeypatch):
    monkeypatch.setattr(ppm, "_BYTES_PER_STEP", 50)
    rng = random.Random(2)
    train_texts = [
        generate_text(rng, 60).encode(),
        b"",
        b"x",
        generate_text(rng, 60, "bb").encode(),
    ]
    eval_texts = [
        b"t",
        b"",
        generate_text(rng, 30).encode(),
        "\0ÿ😀".encode(),
        generate_text(rng, 20, "cc").encode(),
    ]
    counts = brute_force.ppm_counts(train_texts, order)
    expected = [
        bits
        for data in eval_texts
        for bits in reference_code_lengths(counts, data, order)
    ]
    assert build_context_tree(train_texts, order).code_lengths(
        extract_ngrams(eval_texts, order)
    ) == pytest.approx(expected)


@pytest.mark.parametrize("context", [b"", b"th", b"ing", b"zzz"])
def test_conditional_probabilities_sum_to_one(context):
    ngrams = int.from_bytes(b"\1" + context + b"\0") + np.arange(256)
    assert np.exp2(
        -build_context_tree(
            [generate_text(random.Random(3), 200).encode()], 3
        ).code_lengths(ngrams)
    ).sum() == pytest.approx(1)


def test_predictions_match_brute_force_code_lengths(spark, examples, example_frame):
    rng = random.Random(4)
    texts = [
        generate_text(rng, n_words, language)
        for language in SYLLABLES
        for n_words in (1, 40)
    ] + ["e"]
    counts = {
        language: brute_force.ppm_counts(
            {text.encode() for text, label in examples if text and label == language}, 4
        )
        for language in SYLLABLES
    }
    for row in identify_languages(
        make_text_df(spark, enumerate(texts)), fit_language_model(example_frame)
    ).collect():
        data = texts[row.doc_id].encode()
        bits = {
            language: sum(reference_code_lengths(counts[language], data, 4))
            for language in SYLLABLES
        }
        assert row.lang_pred == min(bits, key=bits.get)
        assert row.bits_per_byte * len(data) == pytest.approx(bits[row.lang_pred])
        assert row.score == pytest.approx(
            1 / sum(2 ** (bits[row.lang_pred] - other) for other in bits.values())
        )


def test_rare_labels_do_not_prune_other_trees_and_grouping_preserves_predictions(
    spark, example_frame, odd_docs
):
    rare_df = spark.createDataFrame(
        [(f"word{n}", f"x{n}") for n in range(16)], "text string, lang string"
    )
    combined_df = example_frame.unionByName(rare_df, allowMissingColumns=True)
    models = [
        fit_language_model(example_frame),
        fit_language_model(combined_df),
        fit_language_model(combined_df, group_grams=1200),
    ]
    tree_sizes = [
        [len(tree) for group in model.groups for tree in group.trees.value]
        for model in models
    ]
    assert (
        tree_sizes[0] == tree_sizes[1][:3]
        and tree_sizes[1] == tree_sizes[2]
        and len(models[2].groups) >= 3
    )
    single_group, multi_group = (
        sorted(identify_languages(odd_docs, model).collect(), key=repr)
        for model in models[1:]
    )
    assert [row[:2] for row in multi_group] == [row[:2] for row in single_group]
    assert [row.score for row in multi_group] == pytest.approx(
        [row.score for row in single_group]
    )


def test_sampled_model_handles_edge_cases(example_frame, odd_docs, odd_rows):
    model = fit_language_model(example_frame, max_examples=10)
    predictions = identify_languages(odd_docs, model).collect()
    texts = dict(odd_rows)
    assert len(predictions) == len(odd_rows)
    for row in predictions:
        has_letter = any(map(str.isalpha, texts[row.doc_id] or ""))
        assert (
            (row.lang_pred in SYLLABLES and 0 < row.score <= 1)
            if has_letter
            else row[1:] == ("und", 0, None)
        )
        assert row.lang_pred == "bb" or "keit" not in (texts[row.doc_id] or "")


@pytest.mark.parametrize("group_grams", [1, 1000])
def test_ties_are_broken_alphabetically(spark, group_grams):
    train_df = spark.createDataFrame(
        [("same", "zz"), ("same", "yy")], "text string, lang string"
    )
    model = fit_language_model(train_df, group_grams=group_grams)
    assert identify_languages(make_text_df(spark, [(1, "same")]), model).first()[
        1:3
    ] == ("yy", 0.5)


def test_empty_input_returns_no_rows_and_empty_model_predicts_undetermined(
    spark, no_docs
):
    model = fit_language_model(no_docs)
    assert identify_languages(no_docs, model).collect() == []
    assert (
        identify_languages(make_text_df(spark, [(1, "words")]), model).first().lang_pred
        == "und"
    )


def test_accuracy_on_held_out_documents(spark, corpus_dir, database):
    languages = dict(database.sql("SELECT doc_id, lang FROM documents").fetchall())
    held_out = language_predictions(spark, corpus_dir).where("held_out").collect()
    assert len(held_out) > 200
    assert np.mean([row.lang_pred == languages[row.doc_id] for row in held_out]) >= 0.97


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in range(40)
    }
    rows = [
        (doc_id, generate_text(random.Random(doc_id), 30), "held" if held_out else "aa")
        for doc_id, held_out in is_held_out.items()
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    predictions = language_predictions(spark, str(tmp_path)).collect()
    assert {row.doc_id: row.held_out for row in predictions} == is_held_out and {
        row.lang_pred for row in predictions
    } == {"aa"}


def test_baseline_code_length_is_percentile_over_distinct_texts(spark, example_frame):
    rng = random.Random(6)
    model = fit_language_model(example_frame)
    labelled = [
        *{(generate_text(rng, 12, "aa"), "aa") for _ in range(1500)},
        (generate_text(rng, 40, "bb"), "bb"),
        (None, "cc"),
    ]
    predictions = identify_languages(
        make_text_df(spark, enumerate(text for text, _ in labelled)), model
    ).collect()
    correct = [row for row in predictions if row.lang_pred == labelled[row.doc_id][1]]
    expected = {
        language: np.quantile(
            [row.bits_per_byte for row in correct if row.lang_pred == language], 0.9
        )
        for language in ("aa", "bb")
    }
    validation_df = spark.createDataFrame(
        labelled + labelled[:1] * 400, "text string, lang string"
    )
    assert compute_baseline_code_lengths(validation_df, model) == pytest.approx(
        expected, rel=1e-10
    )
