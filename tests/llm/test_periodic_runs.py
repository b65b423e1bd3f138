"""Tests for periodic run detection and its intermediate steps against brute-force references."""

import os
import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from termweave.llm import periodic_runs as detection
from termweave.llm.periodic_runs import (
    find_branching_squares,
    collapse_periodic_runs,
    runs_of,
)
from termweave.llm.queries import read_corpus_table, summarize_periodic_runs
from termweave.llm.suffix_array import EnhancedSuffixArray
from termweave.llm.words import TokenizedTexts
from tests.llm import brute_force
from tests.llm.corpus import make_text_df


def fibonacci_word(n_steps):
    previous, current = "a", "ab"
    for _ in range(n_steps):
        previous, current = current, current + previous
    return current


@pytest.fixture(scope="module")
def strings():
    rng = random.Random(3)
    random_strings = [
        "".join(rng.choices("abc"[: rng.randint(1, 3)], k=rng.randint(1, 60)))
        for _ in range(150)
    ]
    return [
        *random_strings,
        fibonacci_word(10),
        "a" * 70 + "b" + "a" * 71,
        ("aab" * 5 + "c") * 4,
    ]


def build_suffix_array(string):
    return EnhancedSuffixArray.of(np.array([0, *string.encode(), 1]))


def test_suffix_array_and_lcp_match_brute_force(strings):
    for string in strings:
        text, suffix_array = f"\0{string}\1", build_suffix_array(string)
        order = sorted(range(len(text)), key=lambda start: text[start:])
        assert suffix_array.order.tolist() == order and suffix_array.ranks[
            order
        ].tolist() == list(range(len(text)))
        common_prefixes = (
            os.path.commonprefix([text[a:], text[b:]]) for a, b in pairwise(order)
        )
        assert suffix_array.lcp.tolist() == [0, *map(len, common_prefixes), 0]


def test_finds_each_branching_square_exactly_once(strings, monkeypatch):
    monkeypatch.setattr(detection, "_TESTS_PER_STEP", 16)
    for string in strings:
        text = f"\0{string}\1"
        expected = [
            (i, q)
            for i, q in product(range(len(text)), range(1, len(text)))
            if text[i : i + q] == text[i + q : i + 2 * q] and text[i] != text[i + 2 * q]
        ]
        batches = find_branching_squares(build_suffix_array(string))
        assert sorted(square for batch in batches for square in zip(*batch)) == expected


@pytest.mark.parametrize(
    "string", ["a" * 50_000, fibonacci_word(21)], ids=["constant", "fibonacci"]
)
def test_smaller_half_scan_is_n_log_n_on_repetitive_texts(string):
    start, boundary, stop = build_suffix_array(string).child_boundaries()
    assert (
        np.minimum(boundary - start, stop - boundary).sum()
        <= len(string) * np.log2(len(string)) / 2
    )


def test_batched_runs_match_brute_force_for_all_short_binary_texts():
    texts = [
        list(letters) for size in range(11) for letters in product("ab", repeat=size)
    ]
    tokenized = TokenizedTexts.of(pa.array([" ".join(text).encode() for text in texts]))
    expected = [
        (offset + start, offset + start + length, period)
        for offset, text in zip(tokenized.offsets, texts)
        for start, length, period in brute_force.find_periodic_runs(text, 2)[0]
    ]
    assert list(zip(*runs_of(tokenized, 2))) == expected


@pytest.mark.parametrize("min_length", [2, 12])
def test_edge_case_and_repetitive_documents_match_brute_force(
    spark, odd_rows, strings, min_length
):
    rows = [row for row in odd_rows if len(row[1] or "") < 10_000]
    rows += [(1000 + i, "\t ".join(string)) for i, string in enumerate(strings)] + [
        (7, "Ha ha " * 9)
    ]
    expected = []
    for doc_id, text in rows:
        runs, collapsed_words = brute_force.find_periodic_runs(
            brute_force.split_words(text), min_length
        )
        expected.append(
            (
                doc_id,
                len(brute_force.split_words(text)),
                runs,
                " ".join(collapsed_words),
            )
        )
    actual = collapse_periodic_runs(
        make_text_df(spark, rows), min_length=min_length
    ).collect()
    assert [
        (*row[:2], list(map(tuple, row.runs)), row.collapsed) for row in actual
    ] == expected


def test_long_texts_are_scanned_without_truncation(spark):
    number_sequence = " ".join(map(str, range(100_000)))
    rows = [
        (1, "la " * 300_000),
        (2, f"intro {number_sequence} {number_sequence} 0 1 end"),
        (3, number_sequence + " x y" * 6),
    ]
    actual = {
        row.doc_id: row
        for row in collapse_periodic_runs(make_text_df(spark, rows)).collect()
    }
    assert [actual[doc_id].runs for doc_id in (1, 2, 3)] == [
        [(0, 300_000, 1)],
        [(1, 200_002, 100_000)],
        [(100_000, 12, 2)],
    ]
    assert [actual[doc_id].collapsed for doc_id in (1, 2)] == [
        "la",
        f"intro {number_sequence} end",
    ]


def test_handles_invalid_utf8_and_empty_input(spark, no_docs):
    # Synthetic bytes that are not valid UTF-8.
    invalid_utf8_df = spark.sql(
        "SELECT 'only' AS doc_id, repeat(string(X'FF20'), 12) AS text"
    )
    assert collapse_periodic_runs(invalid_utf8_df).select("doc_id", "runs").first() == (
        "only",
        [(0, 12, 1)],
    )
    assert summarize_periodic_runs(no_docs).collect() == []


def test_summary_reports_longest_run_and_digests(spark, corpus_dir):
    sample_df = (
        read_corpus_table(spark, corpus_dir, "documents")
        .where("length(text) < 4000")
        .select("doc_id", "text")
    )
    rows = [
        *map(tuple, sample_df.collect()),
        (-1, None),
        (-2, "x " + "a b " * 6 + "c " * 12 + "d e f " * 4),
    ]
    expected = [
        brute_force.build_run_report_row(doc_id, brute_force.split_words(text))
        for doc_id, text in rows
    ]
    assert sorted(
        summarize_periodic_runs(make_text_df(spark, rows)).collect()
    ) == sorted(expected)
