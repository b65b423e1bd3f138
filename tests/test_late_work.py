"""Tests that per-request filters run before ranking, similarity is computed last, and facets don't materialize hits."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from termweave import (
    Index,
    IndexSpec,
    Paging,
    SearchableTable,
    Settings,
    equals,
    facet_counts,
    search,
)
from termweave.operators import batch, fulltext, fuzzy, ordering, thresholds
from termweave.sources import workspace
from tests.brute_force import engine
from tests.comparing import assert_same_rows
from tests.probing import make_queries_df, record_calls

WEIGHTS = {"title": "A", "body": "C"}


@pytest.fixture(scope="module")
def rows():
    """Return 2,000 synthetic rows with the same title, so that only body length differentiates their scores."""
    rng = random.Random(9)
    words = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(500)
    ]
    bodies = (" ".join(rng.choices(words, k=rng.randint(2, 60))) for _ in range(2000))
    return [
        {
            "id": 7 * n - 99,
            "name": f"n{n}",
            "title": "lantern",
            "body": body,
            "shelf": [None, "a", "b"][n % 3],
        }
        for n, body in enumerate(bodies)
    ]


@pytest.fixture(scope="module")
def index(spark, rows, tmp_path_factory):
    df = spark.createDataFrame(
        rows, "id bigint, name string, title string, body string, shelf string"
    )
    table = SearchableTable(spark, str(tmp_path_factory.mktemp("lanterns")))
    return table.create(df, IndexSpec("id", WEIGHTS)).index()


def test_ranks_only_accepted_rows_and_writes_only_requested_pages(
    spark, rows, index, monkeypatch
):
    monkeypatch.setattr(workspace, "_written_to", written := {})
    ranking_calls = record_calls(monkeypatch, fulltext, "with_proximity")
    requests_df = spark.range(10).selectExpr(
        "'lantern' AS query_text", "id AS remainder"
    )
    paging = Paging(3, total_count=True)
    results = search(
        index,
        requests_df,
        paging=paging,
        options=["remainder"],
        accept="id % 100 = remainder",
    )
    accepted_ids = {
        n: [row["id"] for row in rows if row["id"] >= 0 and row["id"] % 100 == n]
        for n in range(10)
    }
    expected = [
        (n, key, len(keys)) for n, keys in accepted_ids.items() for key in keys[:3]
    ]
    assert_same_rows(
        results.hits().select("remainder", "id", "total").collect(), expected
    )
    assert ranking_calls[0][0].count() == sum(map(len, accepted_ids.values()))
    assert [df.count() for df in written if "text_rank" in df.columns] == [30]


@pytest.mark.parametrize("is_listed", [True, False])
def test_plans_fuzzy_pass_only_for_searches_that_need_it(
    spark, rows, index, plan, monkeypatch, is_listed
):
    monkeypatch.setattr(
        batch, "LISTED_CHARACTERS", batch.LISTED_CHARACTERS if is_listed else 0
    )
    overlap_calls = record_calls(monkeypatch, fuzzy, "overlaps")
    long_query = max((row["body"] for row in rows), key=len)
    requests_df = make_queries_df(spark, long_query, "lanterm", "lanterm").withColumn(
        "floor", F.explode(F.lit([-99, 0]))
    )
    overrides = {"trigram_threshold": 0.2}
    corpus = engine.build_docs(rows, "id", WEIGHTS)
    hits_df = search(
        index,
        requests_df,
        Settings(**overrides),
        options=["floor"],
        accept="id >= floor",
    ).matches()
    expected = [
        (text, min_id, hit.key, hit.score)
        for text, min_id in requests_df.collect()
        for hit in engine.run_search(text, corpus, engine.Config(**overrides))[1]
        if hit.key >= min_id
    ]
    assert {text for text, *_ in expected} == {long_query, "lanterm"}
    assert_same_rows(
        hits_df.select("query_text", "floor", "id", "score").collect(), expected
    )
    ((_, fuzzy_batch, *_),) = overlap_calls
    assert (fuzzy_batch.searches.count(), fuzzy_batch.longest, fuzzy_batch.n_long) == (
        1,
        len("lanterm"),
        0,
    )
    assert ("Join" not in plan(fuzzy_batch.searches)) == is_listed


def test_paginated_hits_are_counted_and_sorted_in_same_shuffle(
    index, plan, monkeypatch
):
    results = search(
        index, "lantern", paging=Paging(per_page=3, page=2, total_count=True)
    )
    window_count_df = results.hits()
    monkeypatch.setattr(ordering, "MAX_WINDOW_ROWS", 0)
    separate_count_df = results.hits()
    assert plan(window_count_df, "simple").count("Exchange") < plan(
        separate_count_df, "simple"
    ).count("Exchange")
    for hits_df in (window_count_df, separate_count_df):
        assert_same_rows(
            hits_df.select("place", "page_total", "total").collect(),
            [(n, 3, 2000) for n in (4, 5, 6)],
        )


@pytest.mark.parametrize("measure", ["similarity", "word_similarity"])
def test_hybrid_page_computes_similarity_for_few_tied_hits_but_counts_all(
    spark, rows, index, monkeypatch, measure
):
    similarity_calls = record_calls(monkeypatch, thresholds, "with_similarity")
    texts = ["lantern", "lant", "-zzzzzzzz"]
    overrides = {
        "query_strategy": "hybrid",
        "prefix_fast_path": False,
        "trigram_function": measure,
    }
    hits_df = search(
        index,
        make_queries_df(spark, *texts),
        Settings(**overrides),
        paging=Paging(10, total_count=True),
    ).hits()
    corpus = engine.build_docs(rows, "id", WEIGHTS)
    reference_hits = {
        text: engine.run_search(text, corpus, engine.Config(**overrides))[1]
        for text in texts
    }
    expected = [
        (text, n, hit.key, hit.score, 2000)
        for text in texts
        for n, hit in enumerate(reference_hits[text][:10], 1)
    ]
    assert_same_rows(
        hits_df.select("query_text", "place", "id", "score", "total").collect(),
        expected,
    )
    pairs_per_search = Counter(
        row.search_no for pairs_df, *_ in similarity_calls for row in pairs_df.collect()
    )
    assert sorted(pairs_per_search.values())[1] <= 10 * 10


def test_score_upper_bounds_prune_multi_term_search_and_drop_low_ranks_before_write(
    spark, rows, monkeypatch
):
    multi_term_query = "old brass storm lantern"
    long_body = max((row["body"] for row in rows), key=len)
    untitled_rows = [
        row | {"title": "", "body": f"{long_body} {'wick ' * (1 + (n < 200))}"}
        for n, row in enumerate(rows)
    ]
    all_rows = untitled_rows[:1000] + [
        row | {"title": multi_term_query} for row in rows[1000:]
    ]
    df = spark.createDataFrame(
        all_rows, "id bigint, name string, title string, body string, shelf string"
    )
    monkeypatch.setattr(workspace, "_written_to", written := {})
    similarity_calls = record_calls(monkeypatch, thresholds, "with_similarity")
    texts = [multi_term_query, "wick"]
    overrides = {"query_strategy": "hybrid", "prefix_fast_path": False}
    index = Index.of(df, IndexSpec("id", WEIGHTS))
    corpus = engine.build_docs(all_rows, "id", WEIGHTS)
    hits_df = search(
        index,
        make_queries_df(spark, *texts),
        Settings(**overrides),
        paging=Paging(5, total_count=True),
    ).hits()
    reference_hits = {
        text: engine.run_search(text, corpus, engine.Config(**overrides))[1]
        for text in texts
    }
    expected = [
        (text, n, hit.key, hit.score, 1000)
        for text in texts
        for n, hit in enumerate(reference_hits[text][:5], 1)
    ]
    assert_same_rows(
        hits_df.select("query_text", "place", "id", "score", "total").collect(),
        expected,
    )
    assert sum(pairs_df.count() for pairs_df, *_ in similarity_calls) <= 200 + 10 * 5
    assert [
        written_df.where("text_rank > 0").count()
        for written_df in written
        if "is_certain" in written_df.columns
    ] == [200]


@pytest.mark.parametrize(
    ("key", "strategy"), [("id", "adaptive"), ("name", "hybrid"), ("id", "fts_only")]
)
def test_facet_counts_match_reference_hits(spark, rows, index, key, strategy):
    texts = [
        "lantern",
        "lanterm",
        "lan",
        None,
        rows[1]["body"],
        f"-{rows[0]['body'][:6]}",
    ]
    search_index = (
        index if key == "id" else Index.of(index.rows, IndexSpec(key, WEIGHTS))
    )
    facets = {"shelf": "shelf", "is_even": F.col("id") % 2 == 0}
    actual = facet_counts(
        search_index, make_queries_df(spark, *texts), facets, Settings(strategy)
    ).collect()
    corpus = engine.build_docs(rows, key, WEIGHTS)
    config = engine.Config(query_strategy=strategy)
    expected = Counter(
        (text, *facet_value)
        for text in texts
        for hit in engine.run_search(text, corpus, config)[1]
        for facet_value in (
            ("shelf", hit.row["shelf"]),
            ("is_even", str(hit.row["id"] % 2 == 0).lower()),
        )
    )
    assert_same_rows(
        actual, [(*group_key, n_hits) for group_key, n_hits in expected.items()]
    )


def test_facets_write_bitmaps_instead_of_pairs(index, monkeypatch):
    monkeypatch.setattr(workspace, "_written_to", written := {})
    counts = facet_counts(
        index, "lantern", ["shelf"], where=[equals("title", "lantern")]
    ).collect()
    assert (
        sum(row.n_hits for row in counts) == 2000
        and sum(df.count() for df in written) < 2000 / 8
    )
