"""Jobs that list all matches of the saved queries for each matching mode."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.concurrency import run_concurrently
from termweave.functions.matching import (
    completions,
    count_matching_groups,
    matches,
    phrase_start_positions,
)
from termweave.functions.query_forms import (
    get_prefix_term,
    web_form,
    drop_negated_clauses,
)
from termweave.functions.sql import Sql, let, struct
from termweave.jobs.corpora import BOOKS_SPEC, TRACKS_SPEC, book_queries, track_queries
from termweave.operators.batch import QueryBatch
from termweave.operators.fulltext import (
    BOTH_FORMS,
    MATCHES_PREFIX_FORM,
    MATCHES_WEB_FORM,
    find_candidates,
)
from termweave.operators.fuzzy import find_fuzzy_hits
from termweave.operators.index import Index
from termweave.operators.substring import find_substring_matches
from termweave.settings import DEFAULT_SETTINGS
from termweave.sources.tables import read_table


def evaluate_book_matches(
    books: DataFrame, queries: DataFrame, results_expr: Sql, form: Sql = BOTH_FORMS
) -> DataFrame:
    """Evaluate ``results_expr`` for each query and every candidate book for its ``form``.

    ``results_expr`` reads the parsed query and the book's search vector and returns an array of structs. Each
    struct is exploded into a row with ``query_id`` and ``book_id``, so an empty array filters out the book.
    """
    index, batch = run_concurrently(
        books.sparkSession,
        Index.of(books, BOOKS_SPEC).materialized,
        lambda: QueryBatch.of(queries),
    )
    results = find_candidates(index, batch, form).selectExpr(
        "search_no", "row_key AS book_id", f"inline({results_expr})"
    )
    return batch.for_requests(results, "query_id")


def evaluate_all_book_matches(
    spark: SparkSession, data_dir: str, results_expr: Sql, form: Sql = BOTH_FORMS
) -> DataFrame:
    """Run ``evaluate_book_matches`` on the saved queries and the full catalogue, including soft-deleted books."""
    return evaluate_book_matches(
        read_table(spark, data_dir, "books"),
        book_queries(spark, data_dir),
        results_expr,
        form,
    )


def match_web_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the books that match each query in web search syntax, with the number of matching OR groups."""
    result_struct = struct(
        {
            "n_groups": f"if(is_certain AND size(web_form) = 1, 1, {count_matching_groups('web_form')})"
        }
    )
    return evaluate_all_book_matches(
        spark,
        data_dir,
        f"filter(array({result_struct}), it -> it.n_groups > 0)",
        "web_form",
    )


def match_prefix_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the books that match each search-as-you-type query, with the number of terms that complete its prefix."""
    result_struct = struct(
        {"n_completions": f"size({completions(get_prefix_term('prefix_form'))})"}
    )
    results_expr = (
        f"if(is_certain OR {MATCHES_PREFIX_FORM}, array({result_struct}), array())"
    )
    return evaluate_all_book_matches(spark, data_dir, results_expr, "prefix_form")


def match_full_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's full-text matches, flagging whether its web form and its prefix form matched."""
    result_struct = struct(
        {"by_web": MATCHES_WEB_FORM, "by_prefix": MATCHES_PREFIX_FORM}
    )
    return evaluate_all_book_matches(
        spark,
        data_dir,
        f"filter(array({result_struct}), it -> it.by_web OR it.by_prefix)",
    )


def match_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the occurrence count and first position of each query phrase per book, including negated phrases."""
    any_phrase_form = """transform(
        filter(flatten(web_form).terms, phrase -> size(phrase) > 1),
        phrase -> array(named_struct('terms', phrase, 'negated', false)))"""
    result_struct = let(
        {
            "starts": f"if(size(clause.terms) > 1, {phrase_start_positions('clause.terms')}, array())"
        },
        """named_struct('group_no', g + 1, 'clause_no', c + 1,
            'n_occurrences', size(starts), 'first_position', array_min(starts))""",
    )
    clause_results = f"flatten(transform(web_form, (clauses, g) -> transform(clauses, (clause, c) -> {result_struct})))"
    results = evaluate_all_book_matches(
        spark,
        data_dir,
        f"filter({clause_results}, it -> it.n_occurrences > 0)",
        any_phrase_form,
    )
    return results.select(
        "query_id",
        "group_no",
        "clause_no",
        "book_id",
        "n_occurrences",
        "first_position",
    )


def match_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the books excluded by each query's negations, and how many of those still match its prefix form."""
    negation_queries = (
        book_queries(spark, data_dir)
        .withColumn(
            "negates",
            F.expr(f"array_contains(flatten({web_form('query_text')}).negated, true)"),
        )
        .where("negates")
    )
    result_struct = let(
        {"excluded": f"NOT {MATCHES_WEB_FORM}"},
        f"struct(excluded, excluded AND {MATCHES_PREFIX_FORM} AS readmitted)",
    )
    positive_form = drop_negated_clauses("web_form")
    results_expr = (
        f"if(is_certain OR {matches(positive_form)}, array({result_struct}), array())"
    )
    counts = (
        evaluate_book_matches(
            read_table(spark, data_dir, "books"),
            negation_queries,
            results_expr,
            positive_form,
        )
        .groupBy("query_id")
        .agg(
            F.expr("count(*) AS n_candidates"),
            F.expr("count_if(excluded) AS n_excluded"),
            F.expr("count_if(readmitted) AS n_readmitted"),
        )
    )
    return (
        negation_queries.select("query_id").join(counts, "query_id", "left").fillna(0)
    )


def match_substring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the books that contain each query as a literal substring, with the first matching column."""
    books = read_table(spark, data_dir, "books")
    return find_substring_matches(
        book_queries(spark, data_dir), books, BOOKS_SPEC.key, list(BOOKS_SPEC.weights)
    ).drop("query_text")


def _find_similar_tracks(
    spark: SparkSession, data_dir: str, trigram_function: str, output_col: str
) -> DataFrame:
    batch = QueryBatch.of(track_queries(spark, data_dir))
    index = Index.of(read_table(spark, data_dir, "tracks"), TRACKS_SPEC)
    hits = find_fuzzy_hits(
        index, batch, DEFAULT_SETTINGS.override(trigram_function=trigram_function)
    )
    query_hits = batch.for_requests(hits, "query_id")
    return query_hits.selectExpr(
        "query_id", "row_key AS track_id", f"similarity AS {output_col}"
    )


def match_trigram_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracks whose entire text is similar to each query, tolerating typos."""
    return _find_similar_tracks(spark, data_dir, "similarity", "similarity")


def match_word_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracks similar to any contiguous span of each query, so extra query words are not penalized."""
    return _find_similar_tracks(spark, data_dir, "word_similarity", "word_similarity")


def match_strict_word_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracks similar to any contiguous span of whole words in each query."""
    return _find_similar_tracks(
        spark, data_dir, "strict_word_similarity", "strict_similarity"
    )


JOBS = (
    match_web_queries,
    match_prefix_queries,
    match_full_text,
    match_phrases,
    match_exclusions,
    match_substring,
    match_trigram_similarity,
    match_word_similarity,
    match_strict_word_similarity,
)
