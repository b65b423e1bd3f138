"""Tests for domain posteriors and for the sampling rates that give each domain its target token share."""

import random
from collections import Counter

import numpy as np
import pytest

from termweave.llm import domains, mixing
from termweave.llm.domains import fit_domain_model
from termweave.llm.mixing import mix_domains
from termweave.llm.queries import source_mixture
from tests.llm.corpus import (
    generate_text,
    make_docs_by_source,
    with_conflicting_columns,
)
from tests.probing import record_calls

WEIGHTS = {"aa": 2, "bb": 3, "cc": 5}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    regular_rows = [
        (generate_text(rng, rng.randint(20, 80), name), name)
        for name in rng.choices(list(WEIGHTS), [6, 2, 2], k=1500)
    ]
    edge_cases = [
        (generate_text(rng, 50, "cc"), None),
        (None, "bb"),
        ("", None),
        (" a\tb\n\x0bc\r\x0c d ", "aa"),
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(edge_cases + regular_rows)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    )


@pytest.fixture(scope="module")
def model(docs):
    return fit_domain_model(docs, max_examples=200)


def build_token_matrix(rates):
    return np.array(
        [[row.n_tokens * row.posteriors[name] for row in rates] for name in WEIGHTS]
    )


def test_expected_and_sampled_token_counts_meet_targets(docs, rows, model):
    mixture = mix_domains(docs, model, WEIGHTS, total_tokens=60_000)
    rates = sorted(mixture.rates.collect())
    assert [row.n_tokens for row in rates] == [
        len((text or "").split()) for _, text, _ in rows
    ]
    assert [row.domain for row in rates] == [
        "cc",
        "bb",
        "aa",
        *(source for *_, source in rows[3:]),
    ]
    assert all(0 <= row.rate <= 4 and abs(row.n_copies - row.rate) < 1 for row in rates)
    assert all(sum(row.posteriors.values()) == pytest.approx(1) for row in rates)
    targets = [12_000, 18_000, 30_000]
    assert build_token_matrix(rates) @ [row.rate for row in rates] == pytest.approx(
        targets, rel=1e-3
    )
    assert build_token_matrix(rates) @ [row.n_copies for row in rates] == pytest.approx(
        targets, rel=0.15
    )
    assert Counter(mixture.drawn(docs).collect()) == +Counter(
        {row: rates[row[0]].n_copies for row in docs.collect()}
    )
    assert list(mixture.expected_tokens.values()) == pytest.approx(targets, rel=1e-3)


def test_posteriors_match_reference_naive_bayes_and_ties_are_broken_alphabetically(
    spark,
):
    labelled = [(0, "sun sun sea", "north"), (1, "sea fog fog", "south")]
    texts = ["sun", "sea", "fog fog sun unheard", "sun " * 40]
    schema = "doc_id bigint, text string, source string"
    model = fit_domain_model(spark.createDataFrame(labelled, schema))
    unlabelled_df = spark.createDataFrame(
        [(*row, None) for row in enumerate(texts)], schema
    )
    actual = sorted(mix_domains(unlabelled_df, model).rates.collect())
    counts = {source: Counter(text.split()) for _, text, source in labelled}
    total_counts = counts["north"] + counts["south"]
    smoothing = domains.SMOOTHING_WORDS
    for row, words in zip(actual, map(str.split, texts)):
        ratios = {
            name: [
                (2 * word_counts[w] + smoothing) / (total_counts[w] + smoothing)
                for w in words
            ]
            for name, word_counts in counts.items()
        }
        odds = {
            name: np.prod(word_ratios) ** min(20 / len(words), 1)
            for name, word_ratios in ratios.items()
        }
        assert row.posteriors == pytest.approx(
            {name: value / sum(odds.values()) for name, value in odds.items()}
        )
    assert [row.domain for row in actual] == ["north", "north", "south", "north"]


def test_infeasible_targets_yield_least_squares_rates(docs, model):
    options = {
        "total_tokens": 60_000,
        "max_rate": 1.0,
        "evidence_words": 1,
        "domain_col": None,
        "tolerance": 1e-2,
    }
    rates = mix_domains(docs, model, {"aa": 1, "cc": 5}, **options).rates.collect()
    matrix = build_token_matrix(rates)
    targets = np.array([10_000, 0, 50_000])
    available_tokens, reference_rates = matrix.sum(axis=1), np.ones(len(rates))
    for _ in range(5000):
        reference_rates = np.clip(
            reference_rates
            - (matrix @ reference_rates - targets)
            / available_tokens
            @ matrix
            / np.maximum(matrix.sum(axis=0), 1),
            0,
            1,
        )
    losses = [
        ((matrix @ solution - targets) ** 2 / available_tokens).sum()
        for solution in ([row.rate for row in rates], reference_rates)
    ]
    assert all(0 <= row.rate <= 1 for row in rates) and losses[0] == pytest.approx(
        losses[1], rel=0.01
    )


def test_token_shortfall_is_redistributed_to_other_sources(spark, caplog):
    docs = make_docs_by_source(spark, [400, 100, 100, 1])
    mixture = mix_domains(docs, fit_domain_model(docs))
    tokens = mixture.expected_tokens
    assert sum(tokens.values()) == pytest.approx(601 * 40, rel=2e-3)
    assert [tokens["s0"], tokens["s1"], tokens["s2"]] == pytest.approx(
        [(601 - 4) * 40 / 3] * 3, rel=2e-3
    )
    assert mixture.rates.where("doc_id = 600").first().n_copies == 4
    assert "1 of 4 domains cannot fill their share" in caplog.text


@pytest.mark.parametrize("are_named", [False, True])
def test_many_sources_each_get_their_own_domain_and_target(spark, are_named):
    sizes = [2, 4] * 75
    docs = make_docs_by_source(spark, sizes)
    names = [f"s{i}" for i in range(len(sizes))]
    mixture = mix_domains(docs, fit_domain_model(docs, names if are_named else None))
    rates = sorted(mixture.rates.collect())
    assert [row.domain for row in rates] == [
        row.source for row in sorted(docs.collect())
    ]
    tokens = {
        name: sum(row.rate * row.n_tokens * row.posteriors[name] for row in rates)
        for name in names
    }
    assert tokens == pytest.approx(dict.fromkeys(names, 3 * 40), rel=1e-3)
    assert mixture.expected_tokens == pytest.approx(tokens)


def test_multi_pass_results_match_single_pass(docs, odd_docs, model, monkeypatch):
    combined_df = docs.unionByName(odd_docs, allowMissingColumns=True)
    single_pass = {
        row.doc_id: row
        for row in mix_domains(combined_df, model, WEIGHTS).rates.collect()
    }
    monkeypatch.setattr(domains, "DOMAINS_PER_PASS", 2)
    monkeypatch.setattr(mixing, "OBSERVED_DOMAINS", 2)
    multi_pass = mix_domains(combined_df, model, WEIGHTS).rates.collect()
    assert Counter(row.doc_id for row in multi_pass) == Counter(single_pass.keys())
    for row in multi_pass:
        assert row.posteriors == pytest.approx(single_pass[row.doc_id].posteriors)
        assert (row.n_tokens, row.rate) == pytest.approx(
            (single_pass[row.doc_id].n_tokens, single_pass[row.doc_id].rate)
        )


def test_input_is_scanned_once_across_passes(spark, docs, model, tmp_path, monkeypatch):
    docs.select("doc_id", "text", "source").write.parquet(
        path := str(tmp_path / "texts")
    )
    monkeypatch.setattr(domains, "DOMAINS_PER_PASS", 1)
    calls = [
        record_calls(monkeypatch, module, "settle") for module in (domains, mixing)
    ]
    mix_domains(spark.read.parquet(path), model, WEIGHTS, tolerance=0.1)
    assert len(calls[0]) > len(WEIGHTS)
    assert (
        sum(
            any(path in name for name in df.inputFiles())
            for df, _ in calls[0] + calls[1]
        )
        == 1
    )


def test_rows_with_same_id_are_aggregated_into_one_document(odd_docs, odd_rows, model):
    rates = mix_domains(
        odd_docs, model, domain_col=None, tolerance=0.05
    ).rates.collect()
    sizes = [(doc_id, len((text or "").encode().split())) for doc_id, text in odd_rows]
    n_words = {
        doc_id: sum(size for other_id, size in sizes if other_id == doc_id)
        for doc_id, _ in sizes
    }
    assert {row.doc_id: row.n_tokens for row in rates} == n_words and len(rates) == len(
        n_words
    )


def test_mixing_is_noop_without_domains_tokens_or_rows(docs, no_docs, model):
    empty_model = fit_domain_model(no_docs)
    assert {
        (row.domain, row.n_copies)
        for row in mix_domains(docs, empty_model).rates.collect()
    } == {(None, 1)}
    assert [
        row.rate
        for row in mix_domains(docs.where("text IS NULL"), model).rates.collect()
    ] == [1]
    assert (
        mix_domains(no_docs, model).rates.collect()
        == mix_domains(no_docs, empty_model).rates.collect()
        == []
    )


@pytest.mark.parametrize("weights", [{"zz": 1}, {"aa": -1, "bb": 2}, {"aa": 0}, {}])
def test_rejects_invalid_weights(docs, model, weights):
    with pytest.raises(ValueError, match="weights"):
        mix_domains(docs, model, weights)


def test_query_balances_expected_tokens_across_sources(spark, corpus_dir):
    exploded_df = source_mixture(spark, corpus_dir).selectExpr(
        "rate * n_tokens AS tokens", "explode(posteriors)"
    )
    totals = [
        row[1]
        for row in exploded_df.selectExpr("key", "tokens * value AS part")
        .groupBy("key")
        .sum()
        .collect()
    ]
    assert len(totals) == 20 and max(totals) <= 1.005 * min(totals)
