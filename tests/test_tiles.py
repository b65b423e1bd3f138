"""Tiled execution of scoped batch searches returns the same results as a join and prunes rows before shuffling."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from termweave import Index, IndexSpec, Paging, Settings, equals, search
from termweave.operators import batch, tiles
from termweave.operators.fuzzy import find_fuzzy_hits
from tests.brute_force import text
from tests.comparing import assert_same_rows
from tests.probing import record_calls, get_shuffle_columns

WORDS = "the red reed read fox foxes foxglove lantern über 𐐨𐐩 x".split()
QUERY_TEXTS = [
    "red",
    "re",
    "the fo",
    "red -fox",
    "-the -red",
    '"the red"',
    "fox or über",
    "lantrn",
    "foxglve 𐐨𐐩",
    "",
    "? !",
]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    return [
        (
            n,
            " ".join(rng.choices(WORDS, k=rng.randint(0, 5))),
            [1, 1, 2, None][n % 4],
            n % 3,
        )
        for n in range(400)
    ]


@pytest.fixture(scope="module")
def index(spark, rows):
    source_df = spark.createDataFrame(
        rows, "id int, title string, shop int, shelf int"
    ).coalesce(1)
    return Index.of(
        source_df, IndexSpec("id", {"title": "A"}, include=("shop",))
    ).materialized()


@pytest.fixture(scope="module")
def requests(spark):
    request_rows = [(query, shop) for query in QUERY_TEXTS for shop in (1, 2, 3, None)]
    return spark.createDataFrame(request_rows, "query_text string, shop int").coalesce(
        1
    )


def use_small_tiles(monkeypatch):
    monkeypatch.setattr(batch, "LISTED_CHARACTERS", 0)
    monkeypatch.setattr(tiles, "SIZE_PER_SHARE", 120)
    monkeypatch.setattr(tiles, "MEETINGS_PER_STEP", 30)
    return record_calls(monkeypatch, tiles, "in_tiles")


def test_tiles_emit_only_pairs_meeting_similarity_threshold(
    rows, index, requests, monkeypatch
):
    tile_calls = use_small_tiles(monkeypatch)
    queries = batch.QueryBatch.of(requests, scope=["shop"])
    scored_pairs = [
        (query.search_no, key, float(text.similarity(title, query.query_text)))
        for query in queries.searches.collect()
        for key, title, shop, _ in rows
        if shop and shop == query.identity.shop
    ]
    expected = [pair for pair in scored_pairs if pair[2] >= 0.3]
    assert_same_rows(find_fuzzy_hits(index, queries, Settings()).collect(), expected)
    assert tile_calls[0][-1].count() == len(expected) > 0


@pytest.mark.parametrize("variant", ["plain", "row filter", "own filters"])
def test_tiled_pages_and_totals_match_join_results(
    index, requests, monkeypatch, variant
):
    search_kwargs = {
        "scope": ["shop"],
        "paging": Paging(per_page=2, page=2, total_count=variant != "own filters"),
    }
    if variant == "row filter":
        search_kwargs["where"] = [equals("shelf", 1)]
    if variant == "own filters":
        requests = requests.withColumn("lowest", F.explode(F.lit([0, 90])))
        search_kwargs |= {"options": ["lowest"], "accept": "id >= lowest"}
    join_hits = (
        search(index, requests, Settings("fts_only"), **search_kwargs).hits().collect()
    )
    tile_calls = use_small_tiles(monkeypatch)
    hits_df = search(
        index,
        requests,
        Settings("fts_only"),
        always_accepted="id >= 90",
        **search_kwargs,
    ).hits()
    assert_same_rows(hits_df.collect(), join_hits)
    assert join_hits and not tile_calls[0][-1].where("stands_for > 1").isEmpty()


def test_term_in_every_title_does_not_produce_cartesian_product(spark, monkeypatch):
    source_df = spark.range(0, 1500, 1, 1).selectExpr(
        "id", "'the title' || id AS title", "1 AS shop"
    )
    index = Index.of(source_df, IndexSpec("id", {"title": "A"}, include=("shop",)))
    tile_calls = record_calls(monkeypatch, tiles, "in_tiles")
    requests_df = source_df.toDF("asker", "query_text", "shop")
    results = search(
        index,
        requests_df,
        Settings("fts_only"),
        paging=Paging(2),
        scope=["shop"],
        any_word=True,
    )
    expected = [hit for n in range(1500) for hit in ((n, 1, n), (n, 2, int(n == 0)))]
    assert_same_rows(results.hits().select("asker", "place", "id").collect(), expected)
    assert tile_calls[0][-1].count() <= 3 * 1500


def test_small_scopes_share_tiles_without_cross_scope_matches(spark, monkeypatch):
    source_df = spark.range(0, 1200, 1, 1).selectExpr(
        "id", "'the lantern keeper' AS title", "id div 2 AS shop"
    )
    tile_count = spark.sparkContext.accumulator(0)
    original_in_tiles = tiles.in_tiles

    def count_tiles(searches, rows, scope, function, *args, **kwargs):
        return original_in_tiles(
            searches,
            rows,
            scope,
            lambda a, b: tile_count.add(1) or function(a, b),
            *args,
            **kwargs,
        )

    monkeypatch.setattr(batch, "LISTED_CHARACTERS", 0)
    monkeypatch.setattr(tiles, "in_tiles", count_tiles)
    index = Index.of(source_df, IndexSpec("id", {"title": "A"}, include=("shop",)))
    requests_df = spark.range(0, 600, 1, 1).selectExpr(
        "id AS shop", "'lant' AS query_text"
    )
    hits_df = search(index, requests_df, Settings("fts_only"), scope=["shop"]).hits()
    assert_same_rows(
        hits_df.select("shop", "id").collect(), [(n // 2, n) for n in range(1200)]
    )
    assert 0 < tile_count.value <= 30


def test_row_is_shuffled_to_its_tile_once_regardless_of_term_count(
    rows, index, requests, monkeypatch
):
    tile_calls = use_small_tiles(monkeypatch)
    search(index, requests, Settings("fts_only"), scope=["shop"])
    _, index_side, *_ = tile_calls[0]
    assert index_side.parts.count() == len(rows)


def test_common_term_is_probed_only_in_rows_matching_rarer_term(spark, monkeypatch):
    source_df = spark.range(100, 400, 1, 1).selectExpr(
        "id", "'the title' || id AS title", "1 AS shop"
    )
    index = Index.of(source_df, IndexSpec("id", {"title": "A"}, include=("shop",)))
    monkeypatch.setattr(batch, "LISTED_CHARACTERS", 0)
    tile_calls = record_calls(monkeypatch, tiles, "in_tiles")
    results = search(
        index,
        source_df.toDF("asker", "query_text", "shop"),
        scope=["shop"],
        ranked=False,
    )
    assert_same_rows(
        results.hits().select("asker", "id").collect(),
        [(n, n) for n in range(100, 400)],
    )
    *sides, _, match_fn, _, _ = tile_calls[0]
    extra_columns = "0L AS scope_no", "dense_rank() OVER (ORDER BY id) - 1 AS number"
    probes, vectors = (
        side.parts.selectExpr("id", *extra_columns, *side.columns).toArrow()
        for side in sides
    )
    arange_calls = record_calls(monkeypatch, np, "arange")
    assert len(match_fn(probes, vectors)) == 300
    assert max(len(call[-1]) for call in arange_calls) <= 4 * 300


def test_fuzzy_matching_many_passages_against_unstored_texts_avoids_shuffle(
    spark, rows, index, monkeypatch
):
    monkeypatch.setattr(tiles, "SIZE_PER_SHARE", 500)
    passages = [(f"{title} " * 20,) for _, title, _, _ in rows[:80]]
    queries = batch.QueryBatch.of(
        spark.createDataFrame(passages, "query_text string").coalesce(1)
    )
    scored_pairs = [
        (query.search_no, key, float(text.similarity(title, query.query_text)))
        for query in queries.searches.collect()
        for key, title, _, _ in rows
    ]
    hits_df = find_fuzzy_hits(index, queries, Settings())
    assert not get_shuffle_columns(hits_df)
    assert_same_rows(
        hits_df.collect(), [pair for pair in scored_pairs if pair[2] >= 0.3]
    )
