"""Jobs that score judged query-book pairs and evaluate ranking quality against the relevance judgments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.functions.ranking import saturate_rank
from termweave.functions.sql import double, round_half_up
from termweave.functions.trigrams import jaccard, intersection_size, trigram_set
from termweave.jobs.corpora import BOOKS_SPEC, PAGE_SIZE
from termweave.operators.batch import parsed
from termweave.operators.fulltext import MATCHES_TEXT, frequency_rank_components
from termweave.operators.index import with_search_columns
from termweave.operators.joins import lookup_join
from termweave.operators.ordering import order_by_score_desc, with_row_numbers
from termweave.operators.proximity import with_proximity
from termweave.plans.search import score
from termweave.settings import HYBRID
from termweave.sources.tables import read_table
from termweave.sources.workspace import materialize, materialize_with_metrics

IS_RELEVANT = "grade >= 2"


def build_judged_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each judged pair of a query and an existing book, with its mean ``grade`` and match features.

    The pairs are known up front, so no index is needed: each judged book is analyzed once and joined only to
    the queries it was judged for. The parsed query and the book's search vector are retained as columns.
    """
    judgments = read_table(spark, data_dir, "judgments").where("grade BETWEEN 0 AND 3")
    grades = judgments.groupBy("query_text", "book_id").agg(
        F.expr("avg(grade) AS grade")
    )
    judged_ids, metrics = materialize_with_metrics(
        judgments.groupBy("book_id").count(), most="coalesce(max(count), 0)"
    )
    judged_books = read_table(spark, data_dir, "books").join(
        judged_ids, "book_id", "left_semi"
    )
    books = with_search_columns(judged_books, BOOKS_SPEC).selectExpr(
        "book_id",
        "search_vector",
        f"{trigram_set('search_text')} AS trigrams",
        "size(trigrams) AS n_trigrams",
    )
    return (
        parsed(lookup_join(grades, books, ["book_id"], metrics["most"]))
        .selectExpr(
            "*", f"{MATCHES_TEXT} AS by_text", f"{trigram_set('trigram_text')} AS asked"
        )
        .selectExpr("*", f"{intersection_size('trigrams', 'asked')} AS n_shared")
        .selectExpr(
            "*", f"{jaccard('n_shared', 'n_trigrams', 'size(asked)')} AS similarity"
        )
    )


def _ranked_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the judged pairs with ``is_hit`` and the unrounded components of their hybrid score."""
    component_exprs = (
        f"{expr} AS {name}" for name, expr in frequency_rank_components().items()
    )
    pairs = build_judged_pairs(spark, data_dir).selectExpr(
        "query_text", "book_id", "grade", "by_text", "similarity", *component_exprs
    )
    return with_proximity(pairs).selectExpr(
        "*",
        f"if(by_text, {saturate_rank('(frequency + proximity)')}, 0D) AS text_rank",
        f"by_text OR similarity >= {double(HYBRID.trigram_threshold)} AS is_hit",
    )


def score_judged_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hybrid score and its components for all judged pairs, including non-hits, to explain and tune rankings."""
    component_exprs = (
        f"{round_half_up(column)} AS {column}" for column in ("text_rank", "similarity")
    )
    return _ranked_pairs(spark, data_dir).selectExpr(
        "query_text",
        "book_id",
        "grade",
        "by_text",
        "is_hit",
        *component_exprs,
        f"{score(HYBRID)} AS score",
    )


def evaluate_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first-page nDCG and overall recall per judged query for the full-text and hybrid strategies."""
    unpivot_expr = f"""stack(3,
        'fts_only', by_text, {score(HYBRID, similarity="0D")},
        'hybrid', is_hit, {score(HYBRID)},
        'ideal', true, grade) AS (strategy, is_listed, score)"""
    strategy_scores = materialize(
        _ranked_pairs(spark, data_dir).selectExpr(
            "query_text", "book_id", "grade", unpivot_expr
        )
    )
    group_cols = ["query_text", "strategy"]
    dcg = (
        with_row_numbers(
            strategy_scores.where("is_listed"),
            group_cols,
            order_by_score_desc("score", "book_id"),
            PAGE_SIZE,
        )
        .groupBy(*group_cols)
        .agg(F.expr("sum(grade / log2(place + 1)) AS gain"))
    )
    ideal_dcg_expr = (
        "max(if(strategy = 'ideal', gain, NULL)) OVER (PARTITION BY query_text)"
    )
    return (
        strategy_scores.groupBy(*group_cols)
        .agg(
            F.expr("count_if(is_listed) AS n_hits"),
            F.expr(
                f"try_divide(count_if(is_listed AND {IS_RELEVANT}), count_if({IS_RELEVANT})) AS recall"
            ),
        )
        .join(dcg, group_cols, "left")
        .selectExpr(
            *group_cols,
            "n_hits",
            f"try_divide(coalesce(gain, 0D), {ideal_dcg_expr}) AS ndcg",
            "recall",
        )
        .where("strategy != 'ideal'")
    )


JOBS = (score_judged_pairs, evaluate_ranking)
