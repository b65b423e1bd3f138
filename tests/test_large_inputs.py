"""Tests for the code paths used by large or skewed inputs, triggered on small data by overriding size thresholds."""

import random
from itertools import combinations, product

import pytest

from termweave import Index, IndexSpec, Settings
from termweave.concurrency import map_rows_concurrently
from termweave.jobs.catalog import discover_jobs
from termweave.jobs.corpora import track_queries
from termweave.operators import batch, joins, similarity_join, trigram_lookup
from termweave.operators.components import connected_components
from termweave.operators.fuzzy import find_fuzzy_hits
from termweave.operators.similarity_join import SimilarityGraph
from tests.brute_force import text
from tests.brute_force.tables import Tables
from tests.comparing import REFERENCE_JOBS, assert_same_rows

SIZE_DEPENDENT_JOBS = """apply_book_changes cluster_similar_tracks export_search_results filter_by_comparisons
    match_substring paginate_books replay_search_log run_saved_searches score_judged_pairs search_hybrid
    search_tracks_ordered similar_track_pairs spelling_suggestions stream_query_traffic stream_typing_sessions
    typo_recovery filter_by_value_lists search_custom_dictionary search_with_pattern_filters related_books
    search_books facet_hits fetch_rows_by_key search_as_of_request_time complete_words""".split()


@pytest.mark.parametrize(
    "name", ["search_long_documents", "match_word_similarity", "text_cap_sweep"]
)
def test_packed_trigram_counting_matches_reference(name, spark, odd_dir, monkeypatch):
    monkeypatch.setattr(batch, "BROADCAST_CHARACTERS", 10**6)
    monkeypatch.setattr(trigram_lookup, "MIN_PACKED_SEARCHES", 0)
    assert_same_rows(
        discover_jobs()[name](spark, odd_dir).collect(),
        REFERENCE_JOBS[name](Tables(odd_dir)),
    )


def test_broadcasting_only_long_searches_matches_reference(spark, odd_dir, monkeypatch):
    queries = batch.QueryBatch.of(track_queries(spark, odd_dir))
    assert 0 < queries.n_long_characters < queries.n_characters
    monkeypatch.setattr(batch, "BROADCAST_CHARACTERS", queries.n_long_characters)
    name = "match_trigram_similarity"
    assert_same_rows(
        discover_jobs()[name](spark, odd_dir).collect(),
        REFERENCE_JOBS[name](Tables(odd_dir)),
    )


@pytest.fixture(scope="module")
def titles():
    """Return 200 synthetic titles with the same first word, a misspelling of each, and the expected similar pairs."""
    rng = random.Random(5)
    rows = [
        (
            n,
            "the "
            + "".join(rng.choices("abcdfgijklmnopqrsuvwxyz", k=rng.randint(8, 20))),
        )
        for n in range(200)
    ]
    misspelled = [(n, title[:7] + title[8:]) for n, title in rows] + [
        (200, "the"),
        (201, "t"),
        (202, ""),
    ]
    all_pairs = [
        (a, b, float(text.similarity(x, y)))
        for (a, x), (b, y) in product(misspelled, rows)
    ]
    return rows, misspelled, [pair for pair in all_pairs if pair[2] >= 0.3]


def test_common_word_does_not_cause_join_explosion_in_large_fuzzy_batch(
    spark, titles, monkeypatch
):
    (rows, misspelled, expected), joined_dfs, original_look_up = (
        titles,
        [],
        batch.QueryBatch.look_up,
    )
    monkeypatch.setattr(batch, "BROADCAST_CHARACTERS", 10**6)
    monkeypatch.setattr(trigram_lookup, "MIN_CROWDED_SEARCHES", len(rows))
    monkeypatch.setattr(
        batch.QueryBatch,
        "look_up",
        lambda *args: joined_dfs.append(original_look_up(*args)) or joined_dfs[-1],
    )
    index = Index.of(
        spark.createDataFrame(rows, "id int, title string"),
        IndexSpec("id", {"title": "A"}),
    )
    queries = batch.QueryBatch.of(
        spark.createDataFrame(misspelled, "asker int, query_text string")
    )
    hits_df = queries.for_requests(find_fuzzy_hits(index, queries, Settings()), "asker")
    assert_same_rows(
        hits_df.select("asker", "row_key", "similarity").collect(), expected
    )
    assert joined_dfs[0].count() < len(rows) * len(misspelled) / 2


def test_common_word_does_not_cause_join_explosion_in_similarity_join(
    spark, titles, monkeypatch
):
    (rows, misspelled, expected), joined_dfs, original_join = (
        titles,
        [],
        joins.salted_join,
    )
    monkeypatch.setattr(
        similarity_join,
        "salted_join",
        lambda *args: joined_dfs.append(original_join(*args)) or joined_dfs[-1],
    )
    queries_df = spark.createDataFrame(misspelled, "asker int, search_text string")
    pairs_df = similarity_join.scoped_similarity_join(
        queries_df, spark.createDataFrame(rows, "id int, search_text string"), [], 0.3
    )
    assert_same_rows(pairs_df.collect(), expected)
    assert joined_dfs[0].count() < len(rows) * len(misspelled) / 2


def test_map_rows_concurrently_processes_all_rows_of_large_input(spark):
    assert sorted(map_rows_concurrently(spark.range(1100), lambda row: row.id)) == list(
        range(1100)
    )


@pytest.mark.parametrize("threshold", [0.25, 0.7])
def test_similarity_graph_finds_all_pairs_among_short_and_long_texts(spark, threshold):
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(70)]
    word_slices = [
        words[rng.randrange(6) :][: rng.choice([1, 2, rng.randrange(70)])]
        for _ in range(150)
    ]
    rows = list(enumerate(["a", "ab", "b a", *map(" ".join, word_slices)]))
    graph = SimilarityGraph.of(
        spark.createDataFrame(rows, "row_key int, search_text string"), threshold
    )
    all_pairs = [
        (a, b, float(text.similarity(x, y))) for (a, x), (b, y) in combinations(rows, 2)
    ]
    assert_same_rows(
        graph.pairs().collect(), [pair for pair in all_pairs if pair[2] >= threshold]
    )


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = random.Random(2).sample(range(200), 200)
    spokes = range(1000, 1300)
    edges = [*zip(chain, chain[1:]), *((2000, spoke) for spoke in spokes), (5000, 5000)]
    roots = connected_components(
        spark.createDataFrame(edges, "node bigint, other_node bigint")
    ).collect()
    assert_same_rows(
        roots,
        [(node, 0) for node in range(1, 200)]
        + [(node, 1000) for node in [*spokes[1:], 2000]],
    )
