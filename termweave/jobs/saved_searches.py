"""Jobs that validate and run saved searches, each with its own filters, sort order and pagination."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.functions.conditions import FilterFields
from termweave.functions.sql import Sql
from termweave.jobs.corpora import SHOP_SCOPE, get_result_table, get_or_create_table
from termweave.operators.joins import spread
from termweave.operators.ordering import SortKey
from termweave.operators.selectivity import count_matching_rows
from termweave.plans.paging import Paging
from termweave.plans.search import search
from termweave.sources.tables import read_table
from termweave.sources.workspace import materialize_with_metrics, resolve_output_dir

FILTER_FIELDS = FilterFields(
    texts=("title", "subtitle", "author", "status", "genre"),
    numbers=("price", "pub_year"),
    scale=2,
)
FILTER_OPTIONS = ("conditions", "trashed")
PASSES_FILTERS = f"""
    CASE trashed WHEN 'with' THEN true WHEN 'only' THEN deleted_at IS NOT NULL ELSE deleted_at IS NULL END
    AND {FILTER_FIELDS.passes("conditions")}"""


def judged_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved searches and add a ``verdict`` column with the first validation error, or 'ok'."""
    verdict_expr = f"coalesce({FILTER_FIELDS.verdict()}, if(take < 0 OR per_page < 1, 'bad_limit', 'ok'))"
    return spread(
        read_table(spark, data_dir, "saved_searches"), "search_id"
    ).selectExpr("*", f"{verdict_expr} AS verdict")


def to_search_requests(searches: DataFrame, *extra_columns: Sql) -> DataFrame:
    """Convert valid searches to requests with the options ``PASSES_FILTERS`` reads, plus ``extra_columns``."""
    conditions = f"concat({FILTER_FIELDS.comparisons()}, {FILTER_FIELDS.value_lists()}) AS conditions"
    return searches.where("verdict = 'ok'").selectExpr(
        "search_id", "shop_id", "query_text", conditions, "trashed", *extra_columns
    )


def validate_saved_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each saved search for unknown fields, unsafe operators and invalid values, sort orders or limits."""
    return judged_searches(spark, data_dir).select("search_id", "verdict")


def run_saved_searches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run every valid saved search against the stored index, scoped to its shop, and write the hits.

    Filters and sort orders are passed as column values, so all searches share one query plan. Invalid
    searches are written to a quarantine table with their validation error.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    index = get_or_create_table(spark, data_dir, "books", out_dir).index()
    searches = judged_searches(spark, data_dir)
    get_result_table(spark, "rejected_searches", out_dir).replace(
        searches.where("verdict != 'ok'")
    )
    requests, metrics = materialize_with_metrics(
        to_search_requests(
            searches,
            f"{FILTER_FIELDS.sort_levels()} AS sort_levels",
            "take",
            "per_page",
            "page",
            "total_count",
        ),
        n_levels="coalesce(max(size(sort_levels)), 0)",
    )
    sort_keys = [
        SortKey(*key)
        for n in range(metrics["n_levels"])
        for key in FILTER_FIELDS.sort_values("sort_levels", n)
    ]
    results = search(
        index,
        requests,
        order=[
            *sort_keys,
            SortKey("if(size(sort_levels) = 0, hit.score, NULL)", descending=True),
        ],
        paging=Paging(
            F.col("take"), F.col("per_page"), F.col("page"), F.col("total_count")
        ),
        scope=SHOP_SCOPE,
        options=(*FILTER_OPTIONS, "sort_levels"),
        accept=PASSES_FILTERS,
    )
    hits = results.hits().selectExpr(
        "search_id", "int(place) AS place", "book_id", "score", "total"
    )
    return get_result_table(spark, "saved_search_hits", out_dir).replace(hits)


def filter_by_comparisons(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each valid saved search, count the books in its shop that pass its comparison filters."""
    return _compute_selectivity(spark, data_dir, FILTER_FIELDS.comparisons())


def filter_by_value_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each valid saved search, count the books in its shop that pass its IN and NOT IN filters."""
    return _compute_selectivity(spark, data_dir, FILTER_FIELDS.value_lists())


def _compute_selectivity(
    spark: SparkSession, data_dir: str, conditions: Sql
) -> DataFrame:
    valid_searches = judged_searches(spark, data_dir).where("verdict = 'ok'")
    searches = valid_searches.selectExpr(
        "search_id", "shop_id", f"{conditions} AS conditions"
    )
    counts = count_matching_rows(
        searches,
        read_table(spark, data_dir, "books"),
        FILTER_FIELDS,
        "shop_id",
        "book_id",
    )
    return counts.selectExpr(
        "search_id", "n_rows AS n_books", "n_passing", "first_key AS min_book_id"
    )


JOBS = (
    validate_saved_searches,
    run_saved_searches,
    filter_by_comparisons,
    filter_by_value_lists,
)
