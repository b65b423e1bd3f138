"""Tests for the public search API on a stored table, with expected scores calculated by hand."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from termweave import (
    Index,
    IndexSpec,
    Paging,
    SearchableTable,
    Settings,
    compare,
    equals,
    none_of,
    one_of,
    order_by,
    search,
    trashed,
)

SPEC = IndexSpec(
    "id", {"title": "A", "author": "B", "summary": "C"}, include=("deleted_at",)
)
HYBRID_SETTINGS = Settings(query_strategy="hybrid", prefix_fast_path=False)
SCHEMA = (
    "id bigint, title string, author string, summary string, deleted_at timestamp_ntz"
)
ROWS = [
    (1, "Zürichsee Regatta", None, None, None),
    (2, "São Tomé", None, None, None),
    (3, "Lighthousekeeper", "Keep", None, None),
    (4, "Lighthousekeeper", "Drop", None, None),
    (5, "Gardens", None, "All about orchids.", None),
    (6, "Orchids", None, "All about gardens.", None),
    (7, "Maplewoodshire", None, None, None),
    (8, "Maple", None, None, None),
    (9, "Withdrawn Edition", None, None, datetime(2025, 1, 1)),
    (10, "Current Edition", None, None, None),
    *(
        (100 + n, f"volume {n}", None if n == 0 else f"writer {n % 3}", None, None)
        for n in range(25)
    ),
]


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    df = spark.createDataFrame(ROWS, SCHEMA)
    return (
        SearchableTable(spark, str(tmp_path_factory.mktemp("books")))
        .create(df.coalesce(1), SPEC)
        .index()
    )


def scores(results):
    return [(hit.id, hit.score) for hit in results.hits().orderBy("place").collect()]


def ids(results):
    return [key for key, _ in scores(results)]


def test_each_query_in_batch_uses_cheapest_matching_pass(spark, index):
    expected = {
        "Zürichsee": ("fts_only", [1]),
        "sao tome": ("fts_only", [2]),
        "light": ("prefix", [3, 4]),
        "lighthose": ("hybrid", [3]),
        "lihgt": ("prefix", []),
        "orchids": ("fts_only", [6, 5]),
        "completely-unrelated-xyz": ("hybrid", []),
        "  ": ("none", []),
        None: ("none", []),
    }
    queries_df = spark.createDataFrame(
        [(text,) for text in expected], "query_text string"
    )
    actual = search(index, queries_df, paging=Paging(limit=5)).ids().collect()
    assert {row.query_text: (row.mode, row.ids) for row in actual} == expected


def test_title_match_outranks_summary_match(index):
    assert scores(search(index, "orchids")) == [(6, 0.756163), (5, 0.21681)]


def test_hybrid_adds_similarity_and_ranks_exact_match_first(index):
    assert scores(search(index, "Maple", HYBRID_SETTINGS)) == [
        (8, 1.756163),
        (7, 0.3125),
    ]


@pytest.mark.parametrize(
    "settings", [Settings(query_strategy="fts_only"), Settings(trigram_threshold=0.9)]
)
def test_typo_has_no_hits_without_fuzzy_pass_or_with_strict_threshold(index, settings):
    assert ids(search(index, "lighthosekeeper", settings)) == []


@pytest.mark.parametrize("query", ["light", "lighthousekeeper", "lighthosekeeper"])
def test_filter_applies_to_every_pass(index, query):
    assert ids(search(index, query, where=[equals("author", "Drop")])) == [4]


def test_supports_per_request_filters(spark, index):
    requests_df = spark.createDataFrame(
        [("light", "Keep"), ("light", "Drop")], "query_text string, wanted string"
    )
    hits_df = search(
        index,
        requests_df,
        options=["wanted"],
        accept=F.col("author") == F.col("wanted"),
    ).hits()
    assert {hit.wanted: hit.id for hit in hits_df.collect()} == {"Keep": 3, "Drop": 4}


@pytest.mark.parametrize(
    ("row_filter", "n_rows"),
    [
        (lambda: trashed("without"), 34),
        (lambda: trashed("with"), 35),
        (lambda: trashed("only"), 1),
        (lambda: compare("id", ">=", 120), 5),
        (lambda: compare("title", "like", "Maple%"), 2),
        (lambda: compare("author", "not like", "writer _"), 2),
        (lambda: compare("title", "ilike", "ZÜ\\R%"), 1),
        (lambda: compare("author", "not ilike", "KEEP"), 25),
        (lambda: compare("author", "~", "e{2}|^d"), 1),
        (lambda: compare("title", "~*", "ÃO"), 1),
        (lambda: compare("author", "!~", "[0-9]"), 2),
        (lambda: compare("author", "!~*", "^k"), 25),
        (lambda: compare("author", "!~", None), 0),
        (lambda: compare("author", "not like", None), 0),
        (lambda: compare("author", "is distinct from", "Keep"), 34),
        (lambda: compare("author", "is not distinct from", None), 9),
        (lambda: equals("author", None), 0),
        (lambda: equals("author", "' OR true OR '"), 0),
        (lambda: one_of("author", ["Keep", "Drop"]), 2),
        (lambda: one_of("author", []), 0),
        (lambda: none_of("author", ["Keep"]), 25),
        (lambda: none_of("author", ["Keep", None]), 0),
        (lambda: none_of("author", []), 35),
    ],
)
def test_filters_follow_sql_semantics_for_nulls_and_empty_lists(
    index, row_filter, n_rows
):
    assert index.where(row_filter()).rows.count() == n_rows


def test_total_equals_page_hit_count_unless_exact_count_is_requested(spark, index):
    request_rows = [
        ("volume", page, exact) for page in (1, 3, 4) for exact in (True, None)
    ]
    requests_df = spark.createDataFrame(
        request_rows, "query_text string, page int, exact boolean"
    )
    totals = (
        search(index, requests_df, paging=Paging(3, 10, F.col("page"), F.col("exact")))
        .totals()
        .collect()
    )
    assert {
        (row.page, row.exact): (row.mode, row.page_total, row.total) for row in totals
    } == {
        (1, True): ("fts_only", 10, 25),
        (1, None): ("fts_only", 10, 10),
        (3, True): ("hybrid", 5, 25),
        (3, None): ("hybrid", 5, 5),
        (4, True): ("hybrid", 0, 0),
        (4, None): ("hybrid", 0, 0),
    }


def test_explicit_descending_order_sorts_nulls_first(index):
    order = [order_by("author", "desc"), order_by("id", "desc")]
    assert ids(search(index, "volume", order=order, paging=Paging(limit=3))) == [
        100,
        123,
        120,
    ]


def test_cursor_yields_full_rows_in_hit_order_without_derived_columns(index):
    rows = list(search(index, "gardens").cursor())
    assert [(row.id, row.summary) for row in rows] == [
        (5, "All about orchids."),
        (6, "All about gardens."),
    ]
    assert not {"search_vector", "search_text"} & set(rows[0].asDict())


def test_handles_special_characters_and_collisions_in_column_names(spark):
    df = spark.createDataFrame(
        [("k1", "red fox", 2), ("k2", "red hen", 1)], ["the key", "a.b", "score"]
    )
    results = search(
        Index.of(df, IndexSpec("the key", {"a.b": "A"})),
        "red",
        order=[order_by("score")],
    )
    assert [
        hit["the key"] for hit in results.hits("a.b").orderBy("place").collect()
    ] == ["k2", "k1"]
    rows_df = results.rows()
    assert len(set(rows_df.columns)) == len(rows_df.columns) and [
        row.row_score for row in rows_df.collect()
    ] == [1, 2]


@pytest.mark.parametrize(
    "mistake",
    [
        lambda index: compare("id", "; DROP", 1),
        lambda index: compare("title", "~*", "(unclosed"),
        lambda index: trashed("sometimes"),
        lambda index: order_by("id", "sideways"),
        lambda index: search(index, "x", scope=["author"]),
        lambda index: search(
            index, index.rows.selectExpr("title AS query_text", "1 AS score")
        ),
        lambda index: Settings(trigram_function="sounds_like"),
        lambda index: Settings(rank_weights=(0.5, 1.0)),
        lambda index: Settings().override(rank_normalization=64),
        lambda index: IndexSpec("id", {}),
        lambda index: IndexSpec("id", {"title": "E"}),
        lambda index: IndexSpec("id", {"title": "A"}, analyzer="runic"),
    ],
)
def test_rejects_invalid_arguments_before_execution(index, mistake):
    with pytest.raises(ValueError):
        mistake(index)
