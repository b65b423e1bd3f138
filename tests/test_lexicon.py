"""Tests that words are mapped to index terms within each row, and that the number of broadcast words is capped."""

import pytest

from termweave import IndexSpec
from termweave.operators import joins, lexicon
from termweave.operators.index import analyze_in_key_order, with_search_columns
from tests.probing import record_calls, get_shuffle_columns

LONG_WORD = "walk" * 20 + "ing"


@pytest.fixture(scope="module")
def table(spark):
    texts = [
        "the cars were racing",
        None,
        "",
        "The autos, the AUTOS and the cars",
        f"foxes {LONG_WORD} jumped",
    ]
    return spark.createDataFrame(
        list(enumerate(texts)), "id int, title string"
    ).coalesce(1)


def vectors(df):
    return {row.id: row.search_vector for row in df.collect()}


@pytest.mark.parametrize("bound", [joins.BROADCAST_ROWS, 1])
def test_applies_dictionary_without_shuffling_every_word(
    spark, table, monkeypatch, bound
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", bound)
    entries = [(1, "stop", "the", None), (2, "synonym", "autos", "cars")]
    entries_df = spark.createDataFrame(
        entries, "entry_id int, kind string, word string, replacement string"
    )
    spec = IndexSpec("id", {"title": "A"}, dictionary=lexicon.dictionary_of(entries_df))
    analyzed_df = analyze_in_key_order(table, spec)
    assert not any(
        columns & {"word", "_final_terms", "search_vector"}
        for columns in get_shuffle_columns(analyzed_df)
    )
    actual = vectors(analyzed_df)
    assert actual == vectors(with_search_columns(table, spec))
    assert actual[3] == {"and": [23], "cars": [11, 19, 31]}


@pytest.mark.parametrize("bound", [joins.BROADCAST_ROWS, 2])
def test_stems_words_excluded_from_broadcast(table, monkeypatch, bound):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", bound)
    broadcast_calls = record_calls(monkeypatch, lexicon, "_broadcast")
    spec = IndexSpec("id", {"title": "A"}, "english")
    actual = vectors(analyze_in_key_order(table, spec))
    assert actual == vectors(with_search_columns(table, spec))
    assert set(actual[4]) == {"fox", LONG_WORD.removesuffix("ing"), "jump"}
    ((_, common_words),) = broadcast_calls
    assert (
        len(common_words.value) <= bound
        and LONG_WORD not in common_words.value["word"].to_pylist()
    )


def test_rows_with_duplicate_or_null_keys_keep_their_own_terms(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 1)
    rows = [(1, "red foxes"), (1, "red foxes"), (1, "jumped"), (None, "red cars")]
    df = spark.createDataFrame(rows, "id int, title string").coalesce(1)
    actual = (
        analyze_in_key_order(df, IndexSpec("id", {"title": "A"}, "english"))
        .orderBy("title")
        .collect()
    )
    foxes_vector = {"red": [7], "fox": [11]}
    assert [row.search_vector for row in actual] == [
        {"jump": [7]},
        {"red": [7], "car": [11]},
        foxes_vector,
        foxes_vector,
    ]
