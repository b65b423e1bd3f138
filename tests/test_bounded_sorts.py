"""Tests that wide rows are sorted only in partitions of bounded size, and that joins avoid sorts where possible."""

import re

import pytest

from termweave import IndexSpec, Paging, SearchableTable, Settings, search
from termweave.jobs.book_feed import load_book_feed
from termweave.jobs.corpora import get_or_create_table
from termweave.operators import fulltext, joins, pairs
from termweave.operators.index import build_stored_trigram_entries, trigram_entries
from termweave.sources import segments, workspace
from termweave.sources.tables import read_table
from tests.brute_force.tables import Tables
from tests.comparing import REFERENCE_JOBS, assert_same_rows
from tests.probing import record_calls, get_shuffle_columns

SPEC = IndexSpec("id", {"title": "A"})
N_ROWS = 370


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    df = spark.range(0, N_ROWS, 1, 1).selectExpr("id", "'lantern ' || id AS title")
    return (
        SearchableTable(spark, str(tmp_path_factory.mktemp("lanterns")))
        .create(df, SPEC)
        .index()
    )


def max_shuffle_tasks(writes, plan, key):
    """Return the largest partition count of any shuffle on ``key`` in the plans of the written DataFrames."""
    plans = "".join(plan(df, "simple") for df, _ in writes)
    return max(
        map(int, re.findall(rf"hashpartitioning\({key}#[^)]*, (\d+)\)", plans)),
        default=0,
    )


def collect_hit_ids(results):
    return [hit.id for hit in results.hits().orderBy("place", "id").collect()]


def test_vector_join_partitions_scale_with_table_size(index, plan, monkeypatch):
    writes = record_calls(monkeypatch, fulltext, "materialize")
    monkeypatch.setattr(joins, "BROADCAST_ROWS", N_ROWS - 1)
    monkeypatch.setattr(
        joins, "BYTES_PER_TASK", joins.estimate_input_size(index.vectors)[1] // 70
    )
    results = search(
        index,
        "lantern",
        Settings("fts_only", rank_function="cover_density"),
        paging=Paging(2),
    )
    assert (
        collect_hit_ids(results) == [0, 1]
        and max_shuffle_tasks(writes, plan, "row_key") >= 70
    )


def test_aggregation_partitions_scale_with_entry_count(index, plan, monkeypatch):
    writes = record_calls(monkeypatch, workspace, "materialize")
    monkeypatch.setattr(pairs, "MEETINGS_PER_TASK", 5)
    results = search(
        index, "lantern", paging=Paging(per_page=2, page=2, total_count=True)
    )
    assert (
        collect_hit_ids(results) == [2, 3] and results.totals().first().total == N_ROWS
    )
    assert max_shuffle_tasks(writes, plan, "search_no") == N_ROWS / 5


def test_top_k_partitions_scale_with_filter_fan_out(spark, index, plan, monkeypatch):
    writes = record_calls(monkeypatch, workspace, "materialize")
    monkeypatch.setattr(fulltext, "HANDED_OUT_PER_TASK", 15)
    requests_df = spark.range(0, 3, 1, 1).selectExpr(
        "id AS remainder", "'lantern' AS query_text"
    )
    results = search(
        index,
        requests_df,
        paging=Paging(1),
        options=["remainder"],
        accept="id % 3 = remainder",
    )
    assert (
        collect_hit_ids(results) == [0, 1, 2]
        and max_shuffle_tasks(writes, plan, "search_no") >= 3 * N_ROWS / 15
    )


@pytest.fixture(scope="module")
def unaided(spark):
    """Return a Spark session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_dictionary_build_shuffles_posting_lists_instead_of_entries(
    spark, tmp_path, monkeypatch
):
    calls = record_calls(monkeypatch, segments, "described_lists")
    monkeypatch.setattr(segments, "ENTRIES_PER_BUCKET", (10, 20))
    df = spark.range(0, 50, 1, 1).selectExpr("id", "'lantern' AS title")
    (postings,) = (
        SearchableTable(spark, str(tmp_path)).create(df, SPEC).index().postings
    )
    (shuffle_columns,) = get_shuffle_columns(calls[0][-1])
    assert "n_rows" in shuffle_columns and "row_key" not in shuffle_columns
    assert dict(postings.dictionary(None).select("term", "n_rows").collect()) == {
        "": 50,
        "lantern": 50,
    }


def test_trigram_sort_splits_large_file_of_short_texts_across_partitions(
    index, monkeypatch
):
    monkeypatch.setattr(
        joins, "BYTES_PER_TASK", joins.estimate_input_size(index.texts)[1] // 70
    )
    entries_df = build_stored_trigram_entries(index.texts, trigram_entries)
    partition_sizes = dict(
        entries_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ).values()
    assert sum(partition_sizes) == index.trigrams.count() > 10 * max(partition_sizes)


def test_load_book_feed_assigns_actions_without_sort(
    unaided, odd_dir, plan, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    books_df = load_book_feed(unaided, odd_dir)
    assert "Sort" not in plan(books_df, "simple")
    assert_same_rows(
        books_df.collect(), REFERENCE_JOBS["load_book_feed"](Tables(odd_dir))
    )
