"""Tests that bulk text analysis produces the same results as row-by-row analysis."""

from termweave import IndexSpec
from termweave.functions import vectors
from termweave.operators import trigram_order
from termweave.operators.index import (
    analyze_in_key_order,
    to_trigram_sets,
    with_search_columns,
)
from tests.brute_force import text
from tests.comparing import assert_same_rows

TEXTS = [
    None,
    "",
    "? !",
    "Red fox, red FOX",
    "Straße é 𐐨𐐩𐐨 ｚ 日本語 дом a1",
    "x " * 300,
    "a b " * 8190 + "c d c e e d a",
]


def test_bulk_vectors_match_row_wise_vectors_without_array_sort(
    spark, plan, monkeypatch
):
    monkeypatch.setattr(vectors, "TOKENS_PER_STEP", 10)
    rows = [
        (f"{i}/{j}", title, body)
        for i, title in enumerate(TEXTS)
        for j, body in enumerate(TEXTS)
    ]
    input_df = spark.createDataFrame(
        rows, "id string, title string, body string"
    ).coalesce(1)
    spec = IndexSpec("id", {"title": "A", "body": "C"})
    bulk_df = analyze_in_key_order(input_df, spec)
    assert "sort_array" not in plan(bulk_df)
    actual, expected = (
        dict(df.selectExpr("id", vectors.format_vector("search_vector")).collect())
        for df in (bulk_df, with_search_columns(input_df, spec))
    )
    assert actual == expected


def test_bulk_trigram_order_matches_query_time_order(spark, monkeypatch):
    monkeypatch.setattr(trigram_order, "BYTES_PER_STEP", 10)
    order = trigram_order.TrigramOrder(
        bytes(slot % 7 * 20 for slot in range(trigram_order.N_SLOTS))
    )
    texts_df = spark.createDataFrame(
        list(enumerate(TEXTS)), "row_key int, search_text string"
    ).coalesce(1)
    size_rows = [
        (key, len(text.trigrams(search_text or "")), "", -1)
        for key, search_text in enumerate(TEXTS)
    ]
    assert_same_rows(
        order.text_entries(texts_df).collect(),
        [*order.entries(to_trigram_sets(texts_df)).collect(), *size_rows],
    )
