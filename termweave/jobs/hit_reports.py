"""Jobs that aggregate all hits of the saved queries and compare them with the substring search baseline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.jobs.corpora import (
    PAGE_SIZE,
    PLACE_AS_INT,
    book_queries,
    load_active_books_index,
    get_result_table,
)
from termweave.operators.index import Index
from termweave.operators.ordering import order_by_score_desc, with_row_numbers
from termweave.operators.substring import find_substring_matches
from termweave.plans.facets import facet_counts
from termweave.plans.paging import Paging
from termweave.plans.search import search
from termweave.sources.tables import read_table


def _find_substring_hits(index: Index, queries: DataFrame) -> DataFrame:
    return find_substring_matches(
        queries, index.rows, index.spec.key, list(index.spec.weights)
    )


def facet_hits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count each query's hits by genre, status and decade, for the facet filters on the results page."""
    facets = {
        "genre": "genre",
        "status": "status",
        "decade": "bigint(pub_year) - pmod(pub_year, 10)",
    }
    counts = facet_counts(
        load_active_books_index(spark, data_dir, out_dir),
        book_queries(spark, data_dir),
        facets,
    )
    return counts.drop("query_text")


def hit_price_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Roll up price statistics for each query's hits: overall (depth 0), by genre (1) and by genre and status (2)."""
    group_cols = ["query_id", "genre", "status"]
    return (
        search(
            load_active_books_index(spark, data_dir, out_dir),
            book_queries(spark, data_dir),
            ranked=False,
        )
        .matches("genre", "status", "price")
        .groupingSets([group_cols[:1], group_cols[:2], group_cols], *group_cols)
        .agg(
            F.expr("2 - grouping(genre) - grouping(status) AS depth"),
            F.expr("count(*) AS n_hits"),
            F.expr("count(price) AS n_priced"),
            F.expr("double(min(price)) AS min_price"),
            F.expr("double(max(price)) AS max_price"),
            F.expr("try_divide(double(sum(price)), count(price)) AS mean_price"),
        )
        .selectExpr("query_id", "depth", "* EXCEPT (query_id, depth)")
    )


def top_authors_per_query(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each query's first page, deduplicated by author so that multiple editions do not fill it."""
    best_hit_per_author = (
        search(
            load_active_books_index(spark, data_dir, out_dir),
            book_queries(spark, data_dir),
        )
        .matches("author")
        .where("author != ''")
        .groupBy("query_id", "author")
        .agg(
            F.expr("min(struct(-score, book_id)).book_id AS book_id"),
            F.expr("max(score) AS score"),
            F.expr("count(*) AS n_hits"),
        )
    )
    ranked = with_row_numbers(
        best_hit_per_author,
        ["query_id"],
        order_by_score_desc("score", "book_id"),
        PAGE_SIZE,
    )
    return ranked.selectExpr(
        "query_id", PLACE_AS_INT, "author", "book_id", "score", "n_hits"
    )


def recall_vs_substring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Measure the per-query overlap between the full result sets of ranked search and literal substring search."""
    index = load_active_books_index(spark, data_dir, out_dir)
    queries = book_queries(spark, data_dir)
    ranked_hits = (
        search(index, queries, ranked=False)
        .matches()
        .selectExpr("query_id", "book_id", "true AS ranked")
    )
    substring_hits = _find_substring_hits(index, queries).selectExpr(
        "query_id", "book_id", "false AS ranked"
    )
    overlap_counts = (
        ranked_hits.unionByName(substring_hits)
        .groupBy("query_id", "book_id")
        .agg(
            F.expr("bool_or(ranked) AS in_ranked"),
            F.expr("bool_or(NOT ranked) AS in_literal"),
        )
        .groupBy("query_id")
        .agg(
            F.expr("count_if(in_ranked AND in_literal) AS n_both"),
            F.expr("count_if(NOT in_literal) AS n_ranked_only"),
            F.expr("count_if(NOT in_ranked) AS n_substring_only"),
        )
    )
    query_counts = (
        queries.select("query_id").join(overlap_counts, "query_id", "left").fillna(0)
    )
    return query_counts.selectExpr(
        "*", "try_divide(n_both, n_both + n_ranked_only) AS substring_recall"
    )


def query_set_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limit: int = PAGE_SIZE,
) -> DataFrame:
    """Write the ranked and substring search hit counts for each saved query, capped at ``limit``."""
    if read_table(spark, data_dir, "books").isEmpty():
        raise ValueError(
            f"the table books in {data_dir} has no rows; load the catalogue first"
        )
    index = load_active_books_index(spark, data_dir, out_dir)
    queries = read_table(spark, data_dir, "book_queries")
    report = (
        search(index, queries, paging=Paging(limit=limit), ranked=False)
        .totals()
        .join(
            _find_substring_hits(index, queries).groupBy("query_id").count(),
            "query_id",
            "left",
        )
        .selectExpr(
            "query_id",
            "label",
            "route",
            "page_total AS ranked_hits",
            f"least(coalesce(count, 0), {limit:d}) AS substring_hits",
            f"{index.rows.count()}L AS n_books",
        )
    )
    return get_result_table(spark, "query_set_report", out_dir).replace(report)


JOBS = (
    facet_hits,
    hit_price_rollup,
    top_authors_per_query,
    recall_vs_substring,
    query_set_report,
)
