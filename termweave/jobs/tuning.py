"""Jobs that measure how the search strategy, trigram threshold and text length cap affect catalogue results."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.concurrency import map_concurrently
from termweave.functions.query_forms import route
from termweave.jobs.book_search import short_queries
from termweave.jobs.corpora import (
    BOOKS_SPEC,
    PAGE_SIZE,
    PLACE_AS_INT,
    SHOP_SCOPE,
    book_queries,
    read_active_books,
    load_active_books_index,
)
from termweave.operators.batch import QueryBatch
from termweave.operators.fulltext import MATCHES_TEXT
from termweave.operators.fuzzy import find_fuzzy_hits, find_similar_entries
from termweave.operators.index import (
    explode_trigram_sets,
    select_search_texts,
    to_trigram_sets,
    select_search_vectors,
)
from termweave.operators.joins import broadcast_or_salted_join
from termweave.operators.ordering import order_by_score_desc, order_by, with_row_numbers
from termweave.plans.paging import Paging
from termweave.plans.search import score, search
from termweave.settings import DEFAULT_SETTINGS, HYBRID
from termweave.sources.workspace import materialize, materialize_with_metrics

THRESHOLD_PERCENT_GRID = (15, 25, 30, 45, 60, 90)
CANDIDATE_CAP_GRID = (50, 200, 1000, 0)
# With one character removed, shorter titles would take the prefix fast path, which has no fuzzy fallback.
MIN_MISSPELT_LENGTH = DEFAULT_SETTINGS.prefix_fast_path_max_length + 1

_TEXT_SCORE = score(DEFAULT_SETTINGS, similarity="0D")


def compare_strategies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report, per query, each strategy's hit count and its first-page overlap with hybrid search.

    Hybrid hits include the full-text hits and their text rank, so one pass yields both result sets. The
    default strategy returns one of the two, except for short queries, which are searched separately.
    """
    index = load_active_books_index(spark, data_dir, out_dir).materialized()
    queries = book_queries(spark, data_dir)
    runs = [(queries, HYBRID), (short_queries(queries), DEFAULT_SETTINGS)]
    hybrid_hits, prefix_hits = map_concurrently(
        spark, runs, lambda run: search(index, *run).matches()
    )
    hits = (
        hybrid_hits.selectExpr("query_id", "mode", "book_id", "score")
        .union(
            hybrid_hits.where("by_text").selectExpr(
                "query_id", "'fts_only'", "book_id", _TEXT_SCORE
            )
        )
        .union(prefix_hits.select("query_id", "mode", "book_id", "score"))
    )
    modes = ("prefix", "fts_only", "hybrid")
    hit_counts = hits.groupBy("query_id").agg(
        *(F.expr(f"count_if(mode = '{mode}') AS n_{mode}") for mode in modes)
    )
    overlaps = (
        with_row_numbers(
            hits,
            ["query_id", "mode"],
            order_by_score_desc("score", "book_id"),
            PAGE_SIZE,
        )
        .groupBy("query_id", "book_id")
        .agg(*(F.expr(f"bool_or(mode = '{mode}') AS {mode}") for mode in modes))
        .groupBy("query_id")
        .agg(
            *(
                F.expr(f"int(count_if({mode} AND hybrid)) AS {mode}_overlap")
                for mode in modes
            )
        )
    )
    default_mode = f"CASE WHEN {route('query_text')} = 'short' THEN 0 WHEN n_fts_only > 0 THEN 1 ELSE 2 END"
    return (
        queries.join(hit_counts.join(overlaps, "query_id"), "query_id", "left")
        .fillna(0)
        .selectExpr(
            "query_id",
            "n_fts_only",
            "n_hybrid",
            f"array(n_prefix, n_fts_only, n_hybrid)[{default_mode}] AS n_default",
            "fts_only_overlap",
            f"array(prefix_overlap, fts_only_overlap, hybrid_overlap)[{default_mode}] AS default_overlap",
        )
    )


def adaptive_paging_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count, per query on the full route, the books duplicated or skipped when paging through all results.

    Full-text search serves every page it can fill, then hybrid search continues from the same offset.
    The number of rows shown equals the number of hybrid hits, so each duplicate implies one skipped book.
    A book is duplicated if it ranks after that offset in hybrid order and before it in full-text order.
    The latter holds for all full-text hits except the remainder that does not fill a page.
    """
    queries = book_queries(spark, data_dir).where(f"{route('query_text')} = 'full'")
    ranked_hits = search(
        load_active_books_index(spark, data_dir, out_dir), queries, HYBRID
    ).hits()
    hits = materialize(
        ranked_hits.selectExpr(
            "query_id", "book_id", "place AS hybrid_place", "by_text", "text_rank"
        )
    )
    page_stats, metrics = materialize_with_metrics(
        hits.groupBy("query_id").agg(
            F.expr("count(*) AS n_shown"),
            F.expr(f"count_if(by_text) div {PAGE_SIZE} AS n_text_pages"),
            F.expr(f"count_if(by_text) % {PAGE_SIZE} AS n_left_over"),
        ),
        n_queries="count(*)",
    )
    text_hits = hits.where("by_text").selectExpr("*", f"{_TEXT_SCORE} AS score")
    tail_hits = with_row_numbers(
        text_hits,
        ["query_id"],
        [order_by("score"), order_by("book_id", "desc")],
        PAGE_SIZE,
    )
    count_deltas = text_hits.selectExpr(
        "query_id", "hybrid_place", "0 AS from_end", "1 AS step"
    ).union(tail_hits.selectExpr("query_id", "hybrid_place", "place", "-1"))
    duplicate_counts = (
        broadcast_or_salted_join(
            count_deltas, page_stats, ["query_id"], metrics["n_queries"]
        )
        .where(f"hybrid_place > n_text_pages * {PAGE_SIZE} AND from_end <= n_left_over")
        .groupBy("query_id")
        .agg(F.expr("sum(step) AS n_repeated"))
    )
    return (
        queries.join(page_stats, "query_id", "left")
        .join(duplicate_counts, "query_id", "left")
        .fillna(0)
        .selectExpr(
            "query_id",
            f"(n_shown + {PAGE_SIZE - 1}) div {PAGE_SIZE} AS n_pages",
            "n_pages - n_text_pages AS n_hybrid_pages",
            "n_shown",
            "n_repeated",
            "n_repeated AS n_missed",
        )
    )


def trigram_threshold_sweep(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the active books each query matches per trigram threshold, and how many full-text search misses.

    A single join at the lowest threshold covers all thresholds, and only the books it matches are analyzed.
    """
    index = load_active_books_index(spark, data_dir, out_dir)
    batch = QueryBatch.of(
        book_queries(spark, data_dir),
        index.spec.analyzer,
        dictionary=index.spec.dictionary,
    )
    min_threshold_settings = DEFAULT_SETTINGS.override(
        trigram_threshold=min(THRESHOLD_PERCENT_GRID) / 100
    )
    fuzzy_hits = materialize(find_fuzzy_hits(index, batch, min_threshold_settings))
    matched_books = index.rows.join(
        fuzzy_hits.selectExpr("row_key AS book_id").distinct(), "book_id", "left_semi"
    )
    threshold_expr = f"explode(array{THRESHOLD_PERCENT_GRID}) AS threshold_percent"
    counts = (
        batch.with_both_sides(
            fuzzy_hits,
            select_search_vectors(matched_books, index.spec),
            "web_form",
            "prefix_form",
        )
        .selectExpr("search_no", "similarity", f"{MATCHES_TEXT} AS by_text")
        .selectExpr("*", threshold_expr)
        .where("similarity >= threshold_percent / 100")
        .groupBy("search_no", "threshold_percent")
        .agg(
            F.expr("count(*) AS n_similar"),
            F.expr("count_if(NOT by_text) AS n_fuzzy_only"),
        )
    )
    return (
        batch.requests_with(batch.searches.select("identity", "search_no"))
        .selectExpr("query_id", "search_no", threshold_expr)
        .join(counts, ["search_no", "threshold_percent"], "left")
        .select("query_id", "threshold_percent", "n_similar", "n_fuzzy_only")
        .fillna(0)
    )


def text_cap_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure trigram index size and fuzzy match counts for several caps on search text length.

    Caps that truncate a book to the same text share one trigram set.
    """
    truncated_length = "if(cap = 0, full_length, least(cap, full_length))"
    trigram_sets = materialize(
        to_trigram_sets(
            select_search_texts(
                read_active_books(spark, data_dir), replace(BOOKS_SPEC, max_length=0)
            )
            .selectExpr("row_key", "search_text", "length(search_text) AS full_length")
            .selectExpr(
                "*",
                f"explode(array_distinct(transform(array{CANDIDATE_CAP_GRID}, cap -> {truncated_length}))) AS kept",
            )
            .selectExpr(
                "row_key",
                "full_length",
                "kept",
                "substring(search_text, 1, kept) AS search_text",
            )
        )
    )
    cap_expr = f"explode(array{CANDIDATE_CAP_GRID}) AS cap"

    def aggregate_by_cap(df: DataFrame, *aggregates: str) -> DataFrame:
        return (
            df.selectExpr("*", cap_expr)
            .where(f"kept = {truncated_length}")
            .groupBy("cap")
            .agg(*map(F.expr, aggregates))
        )

    batch = QueryBatch.of(book_queries(spark, data_dir))
    similar_entries = find_similar_entries(
        explode_trigram_sets(trigram_sets), batch, DEFAULT_SETTINGS.trigram_threshold
    )
    matches = batch.for_requests(similar_entries, "query_id")
    index_stats = aggregate_by_cap(
        trigram_sets,
        "count_if(kept < full_length) AS n_cut",
        "sum(size(trigrams)) AS n_trigram_entries",
    )
    match_stats = aggregate_by_cap(
        matches,
        "count(*) AS n_matches",
        "count(DISTINCT query_id) AS n_queries_matched",
    )
    return (
        spark.sql(f"SELECT {cap_expr}")
        .join(index_stats, "cap", "left")
        .join(match_stats, "cap", "left")
        .fillna(0)
    )


def typo_recovery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Search each active book's shop for its title with the middle character removed, and report the book's rank."""
    index = load_active_books_index(spark, data_dir, out_dir)
    requests = index.rows.where(f"length(title) >= {MIN_MISSPELT_LENGTH}").selectExpr(
        "book_id AS wanted_id",
        "shop_id",
        "overlay(title, '', int(length(title) div 2) + 1, 1) AS query_text",
    )
    results = search(
        index, requests, paging=Paging(PAGE_SIZE, total_count=True), scope=SHOP_SCOPE
    )
    target_hits = (
        results.hits()
        .where("book_id = wanted_id")
        .selectExpr("wanted_id", PLACE_AS_INT)
    )
    outcomes = results.totals().join(target_hits, "wanted_id", "left")
    return outcomes.selectExpr(
        "wanted_id AS book_id", "query_text", "total AS n_hits", "place"
    )


JOBS = (
    compare_strategies,
    adaptive_paging_audit,
    trigram_threshold_sweep,
    text_cap_sweep,
    typo_recovery,
)
