"""Tests for predicate pushdown, data skipping and join strategies in query plans."""

import re
from pathlib import Path

import pytest

from termweave import (
    Index,
    IndexSpec,
    Paging,
    SearchableTable,
    Settings,
    equals,
    search,
    trashed,
)
from termweave.jobs.corpora import BOOKS_SPEC, read_active_books, get_or_create_table
from termweave.operators import batch, changes, fulltext, pairs
from termweave.operators.batch import QueryBatch
from termweave.operators.fulltext import BOTH_FORMS
from termweave.operators.fuzzy import find_fuzzy_hits
from termweave.operators.ordering import order_by_score_desc, with_row_numbers
from termweave.operators.probes import Probes
from termweave.operators.term_lookup import read_dictionary_for_probes, meetings
from termweave.sources import workspace
from tests.comparing import assert_same_rows
from tests.probing import make_queries_df


@pytest.fixture(scope="module")
def index(spark, odd_dir):
    return (
        get_or_create_table(spark, odd_dir, "books", None)
        .index()
        .where(trashed("without"))
    )


@pytest.fixture(scope="module")
def one_query(spark):
    return QueryBatch.of(spark.sql("SELECT 'red fox' AS query_text"))


@pytest.fixture(scope="module")
def wide_index(spark, tmp_path_factory):
    """Return an index of 3,000 rows that all contain 'red fox', with its entries spread over several files."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    unique_words_expr = " || ".join(f"' {letter}' || id" for letter in "abcdeghijk")
    text_exprs = (
        "if(id < 500, 'red fox', '') AS title",
        f"'red fox' || {unique_words_expr} AS body",
    )
    df = session.range(3000).selectExpr("id", *text_exprs)
    table_path = str(tmp_path_factory.mktemp("wide"))
    SearchableTable(session, table_path).create(
        df, IndexSpec("id", {"title": "A", "body": "D"})
    )
    return SearchableTable(spark, table_path).index()


def test_single_query_pushes_down_lookup_and_soft_delete_filters(
    index, one_query, plan
):
    term_plan = plan(meetings(index, one_query, BOTH_FORMS))
    trigram_plan = plan(find_fuzzy_hits(index, one_query, Settings()))
    assert re.search(
        r"PushedFilters: .*IsNull\(deleted_at\).*StringStartsWith\(term,fox\)",
        term_plan,
    )
    assert re.search(
        r"PushedFilters: .*IsNull\(deleted_at\).*In\(trigram", trigram_plan
    )
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(n_trigrams,27\)", trigram_plan)
    assert "shop_id:bigint" not in term_plan + trigram_plan


@pytest.mark.parametrize(
    ("bound", "join"), [(1000, "BroadcastHashJoin"), (0, "ShuffledHashJoin")]
)
def test_queries_are_broadcast_only_within_threshold(
    spark, odd_dir, one_query, plan, monkeypatch, bound, join
):
    monkeypatch.setattr(batch, "BROADCAST_CHARACTERS", bound)
    index = Index.of(read_active_books(spark, odd_dir), BOOKS_SPEC)
    inner_joins = re.findall(
        r"(\w+) (?:Inner|Cross)\b", plan(meetings(index, one_query, BOTH_FORMS))
    )
    assert inner_joins == [join]


def test_filter_on_unmaterialized_index_is_pushed_down(spark, odd_dir, plan):
    filtered_index = Index.of(read_active_books(spark, odd_dir), BOOKS_SPEC).where(
        equals("shop_id", 3), equals("genre", "crime")
    )
    assert re.search(
        r"PushedFilters: .*EqualTo\(shop_id,3\), EqualTo\(genre,crime\)",
        plan(filtered_index.vectors),
    )


def test_top_n_limit_is_applied_before_shuffle(index, plan):
    top_n_df = with_row_numbers(
        index.rows, ["shop_id"], order_by_score_desc("price", "book_id"), 20
    )
    assert "row_number(), 20, Partial" in plan(top_n_df)


def test_query_batch_skips_files_and_returns_each_matching_entry_once(
    spark, wide_index
):
    texts = [f"{letter}{number}" for letter in "bk" for number in range(100, 160)]
    queries = QueryBatch.of(make_queries_df(spark, *texts))
    probes = Probes.of(queries, BOTH_FORMS)
    candidates_df = probes.offered(
        read_dictionary_for_probes(wide_index, probes)
    ).where("term != ''")
    all_files = wide_index.postings[0].dictionary(None).inputFiles()
    assert not queries.is_tiny and len(candidates_df.inputFiles()) <= len(all_files) / 2
    assert (
        candidates_df.count()
        == meetings(wide_index, queries, BOTH_FORMS).count()
        == 11 * len(texts)
    )


@pytest.mark.parametrize(
    ("strategy", "most_rows"), [("adaptive", 3 * 5 * 8 + 6), ("hybrid", 3 * 1100)]
)
def test_first_page_search_writes_only_top_k_candidates(
    spark, wide_index, monkeypatch, strategy, most_rows
):
    monkeypatch.setattr(workspace, "_written_to", written := {})
    queries_df = make_queries_df(spark, "red", "red fox", '"red fox"')
    results = search(
        wide_index, queries_df, Settings(strategy), paging=Paging(5, total_count=True)
    )
    assert [hit.total for hit in results.hits().collect()] == [3000] * 15
    assert sum(df.count() for df in written) <= most_rows
    results.release()
    assert not any(Path(uri.removeprefix("file:")).exists() for uri in written.values())


@pytest.fixture(scope="module")
def patched(spark, tmp_path_factory):
    """Return a stored 1,000-row index with two patches that update or delete 400 rows, and an equivalent fresh index."""
    session = spark.newSession()
    spec = IndexSpec("id", {"title": "A"}, include=("shelf",))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def make_titles_df(start, stop, word):
        return session.range(start, stop, 1, 1).selectExpr(
            "id", f"'{word} no' || id AS title", "id % 2 AS shelf"
        )

    table = SearchableTable(session, str(tmp_path_factory.mktemp("patched"))).create(
        make_titles_df(0, 1000, "heron"), spec
    )
    table.upsert(make_titles_df(0, 300, "badger"))
    table.merge(
        make_titles_df(200, 400, "marten").selectExpr("*", "1 AS seq"),
        "seq",
        "id >= 350",
    )
    current_df = (
        make_titles_df(0, 200, "badger")
        .union(make_titles_df(200, 350, "marten"))
        .union(make_titles_df(400, 1000, "heron"))
    )
    return table.index().where(equals("shelf", 1)), Index.of(current_df, spec).where(
        equals("shelf", 1)
    )


def test_patched_index_matches_fresh_index_without_broadcasting_keys(
    patched, monkeypatch
):
    monkeypatch.setattr(changes, "broadcast_if_few", lambda keys_df, _: keys_df)
    texts = [
        "no251",
        "no351",
        "badger no251",
        "martn no25",
        "-heron -badger",
        "no1 or no201 or no351 or no999",
    ]
    queries_df = make_queries_df(patched[0].rows.sparkSession, *texts)
    actual_df, expected_df = (
        search(index, queries_df, paging=Paging(5, total_count=True)).hits("title")
        for index in patched
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_only_search_matches_are_joined_against_patches(patched, plan, monkeypatch):
    monkeypatch.setattr(changes, "broadcast_if_few", lambda keys_df, _: keys_df)
    index, _ = patched
    queries = QueryBatch.of(make_queries_df(index.rows.sparkSession, "marten no251"))
    keys_df = index.rows.sparkSession.range(100).toDF("row_key")
    for result_df in (
        meetings(index, queries, BOTH_FORMS),
        find_fuzzy_hits(index, queries, Settings()),
        index.partners(keys_df, 100, lambda stored_index: stored_index.vectors),
    ):
        last_join, *earlier_joins = re.findall(
            r"(\w+Join) (?:Inner|Left)", plan(result_df)
        )
        assert last_join == "SortMergeJoin" and set(earlier_joins) == {
            "BroadcastHashJoin"
        }


def test_unranked_search_skips_rank_computation(wide_index, monkeypatch):
    monkeypatch.delattr(fulltext, "with_proximity")
    monkeypatch.delattr(pairs, "term_value")
    assert search(wide_index, "red fox", ranked=False).matches().count() == 3000
