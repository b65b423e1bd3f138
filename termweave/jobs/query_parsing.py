"""Jobs that show how the logged query strings are cleaned, parsed and routed."""

from pyspark.sql import DataFrame, SparkSession

from termweave.functions import query_forms
from termweave.functions.sql import Sql
from termweave.functions.text import trim_whitespace
from termweave.operators.joins import repartition_after_grouping
from termweave.sources.tables import read_table


def logged_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct non-null ``query_text`` values in the search log."""
    return repartition_after_grouping(
        read_table(spark, data_dir, "search_log")
        .select("query_text")
        .dropna()
        .distinct()
    )


def read_deduplicated_requests(
    spark: SparkSession, data_dir: str, *columns: Sql
) -> DataFrame:
    """Return ``request_id`` and ``columns`` for each logged request, dropping duplicate deliveries."""
    return (
        read_table(spark, data_dir, "search_log")
        .selectExpr("request_id", *columns)
        .distinct()
    )


def _explode_query_terms(queries: DataFrame, form: Sql) -> DataFrame:
    return (
        queries.selectExpr("query_text", f"{form} AS form")
        .selectExpr("query_text", "posexplode(form) AS (g, clauses)")
        .selectExpr(
            "query_text", "g + 1 AS group_no", "posexplode(clauses) AS (c, clause)"
        )
        .selectExpr(
            "query_text",
            "group_no",
            "c",
            "clause.negated",
            "posexplode(clause.terms) AS (t, term)",
        )
        .selectExpr(
            "query_text",
            "group_no",
            "c + 1 AS clause_no",
            "t + 1 AS term_no",
            "term",
            "negated",
        )
    )


def clean_query_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct query stripped of operator characters, as a prefix query, and normalized for fuzzy matching."""
    return (
        logged_texts(spark, data_dir)
        .selectExpr("query_text", f"{query_forms.cleaned('query_text')} AS cleaned")
        .selectExpr(
            "*",
            f"{query_forms.prefix_query('cleaned')} AS prefix_query",
            f"{query_forms.trigram_text('query_text')} AS trigram_text",
        )
    )


def parse_web_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct query into one row per term, by OR group and clause, preserving phrases and negation."""
    return _explode_query_terms(
        logged_texts(spark, data_dir), query_forms.web_form("query_text")
    )


def parse_prefix_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct query for search-as-you-type: all terms are required and the last may be a prefix."""
    return _explode_query_terms(
        logged_texts(spark, data_dir), query_forms.prefix_form("query_text")
    ).selectExpr(
        "query_text",
        "clause_no",
        "term_no",
        f"{query_forms.strip_prefix_marker('term')} AS term",
        f"{query_forms.is_prefix('term')} AS is_prefix",
    )


def route_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each request is blank, takes the short prefix route or runs the full strategy."""
    route_expr = query_forms.route("query_text")
    length_expr = f"length({trim_whitespace('query_text')})"
    return read_deduplicated_requests(
        spark, data_dir, f"{route_expr} AS route", f"{length_expr} AS n_characters"
    )


JOBS = (clean_query_strings, parse_web_queries, parse_prefix_queries, route_queries)
