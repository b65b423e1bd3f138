"""Tests that completions are exact under filters, scopes and upserts, and read only the dictionary when possible."""

from collections import Counter

import pytest

from termweave import Index, IndexSpec, SearchableTable, compare, completions, equals
from termweave.operators import batch
from tests.brute_force import text
from tests.comparing import assert_same_rows
from tests.probing import make_queries_df

SPEC = IndexSpec("id", {"title": "A"}, include=("shop", "kind"), cluster_by="shop")
SCHEMA = "id long, shop long, kind string, title string"
LONG_WORD = "garden" * 2_000
ROWS = [
    (1, 1, "new", "Garden garden gate"),
    (2, 1, "used", "Gärten, gardeners and the garden"),
    (3, 1, "new", "gardening games"),
    (4, 2, "new", "gate games"),
    (5, 2, None, f"games {LONG_WORD}"),
    (6, None, "used", "garlic"),
    (7, 2, "used", None),
    (8, 1, "used", ""),
]


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    table = SearchableTable(spark, str(tmp_path_factory.mktemp("words")))
    return table.create(spark.createDataFrame(ROWS, SCHEMA), SPEC).index()


def expected_completions(prefix, rows, limit=5):
    counts = Counter(
        term
        for *_, title in rows
        for term in set(text.terms(title))
        if term.startswith(prefix)
    )
    top_terms = sorted(counts, key=lambda term: (-counts[term], term))[:limit]
    return [
        (prefix, rank, term, counts[term]) for rank, term in enumerate(top_terms, 1)
    ]


def reads_term_index(df):
    return any("/terms/" in path for path in df.inputFiles())


def test_completes_last_word_using_only_dictionary(spark, index):
    prefixes = {
        "the GÄ": "ga",
        "gardeni": "gardeni",
        "gardeners": "gardeners",
        LONG_WORD[:999]: LONG_WORD[:999],
    }
    texts = [*prefixes, "the GÄ", None, "", "?!", "gardenersx", "zebra"]
    result_df = completions(index, make_queries_df(spark, *texts), 3)
    expected = [
        (query, *row)
        for query in texts
        if query in prefixes
        for row in expected_completions(prefixes[query], ROWS, 3)
    ]
    assert_same_rows(result_df.collect(), expected)
    assert not reads_term_index(result_df)


@pytest.mark.parametrize(
    ("field", "operator", "value", "ids", "needs_entries"),
    [
        ("shop", "=", 2, {4, 5}, False),
        ("kind", "=", "new", {1, 3, 4}, True),
        ("id", ">", 2, {3, 4, 5, 6}, True),
    ],
)
def test_counts_only_rows_matching_filter(
    index, field, operator, value, ids, needs_entries
):
    result_df = completions(index, "ga", where=[compare(field, operator, value)])
    assert_same_rows(
        result_df.drop("query_text").collect(),
        expected_completions("ga", [row for row in ROWS if row[0] in ids]),
    )
    assert reads_term_index(result_df) == needs_entries


@pytest.mark.parametrize(
    ("column", "position", "broadcast"), [("shop", 1, 0), ("kind", 2, 10**6)]
)
def test_restricts_completions_to_request_scope(
    spark, index, monkeypatch, column, position, broadcast
):
    monkeypatch.setattr(batch, "BROADCAST_CHARACTERS", broadcast)
    requests_df = (
        index.rows.select(column).distinct().selectExpr("*", "'ga' AS query_text")
    )
    result_df = completions(index, requests_df, scope=[column]).drop("query_text")
    values = {row[position] for row in ROWS} - {None}
    expected = [
        (value, *row)
        for value in values
        for row in expected_completions("ga", [r for r in ROWS if r[position] == value])
    ]
    assert_same_rows(result_df.collect(), expected)


def test_excludes_rows_replaced_by_upsert(spark, tmp_path):
    table = SearchableTable(spark, str(tmp_path)).create(
        spark.createDataFrame(ROWS, SCHEMA), SPEC
    )
    updates = [(1, 1, "new", "garlic"), (9, 2, "new", "garlic gate")]
    table.upsert(spark.createDataFrame(updates, SCHEMA))
    result_df = completions(table.index(), "ga", where=[equals("shop", 1)]).drop(
        "query_text"
    )
    assert_same_rows(
        result_df.collect(),
        expected_completions("ga", [row for row in ROWS[1:] + updates if row[1] == 1]),
    )


def test_stemmed_index_returns_stems(spark):
    stemmed_index = Index.of(
        spark.createDataFrame(ROWS[:3], SCHEMA),
        IndexSpec("id", {"title": "A"}, "english"),
    )
    assert completions(stemmed_index, "Gardening").collect() == [
        ("Gardening", "garden", 1, "garden", 3)
    ]


def test_rejects_invalid_arguments(spark, index):
    with pytest.raises(ValueError, match="at least 1"):
        completions(index, "ga", 0)
    with pytest.raises(ValueError, match="must be included"):
        completions(index, "ga", scope=["title"])
    with pytest.raises(ValueError, match="rename"):
        completions(index, spark.sql("SELECT 'ga' AS query_text, 1 AS n_rows"))
