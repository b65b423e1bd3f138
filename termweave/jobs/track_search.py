"""Jobs that search the race track directory using its settings overrides."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from termweave.jobs.corpora import (
    SETTINGS_OVERRIDES,
    PAGE_SIZE,
    PLACE_AS_INT,
    TRACKS_SPEC,
    get_or_create_table,
    track_queries,
)
from termweave.operators.filters import equals, one_of
from termweave.operators.index import Index
from termweave.operators.ordering import order_by
from termweave.plans.paging import Paging
from termweave.plans.results import Results
from termweave.plans.search import search
from termweave.sources.tables import read_table

TOP_TRACKS_PAGING = Paging(limit=5)


def search_tracks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the top five tracks for each query, using the stored index and the settings saved with it."""
    index = get_or_create_table(spark, data_dir, "tracks", out_dir).index()
    results = search(index, track_queries(spark, data_dir), paging=TOP_TRACKS_PAGING)
    return results.hits("name", "city").selectExpr(
        "query_id", PLACE_AS_INT, "track_id", "score", "mode", "name", "city"
    )


def _search_ad_hoc_index(
    spark: SparkSession, data_dir: str, **search_kwargs: Any
) -> Results:
    index = Index.of(
        read_table(spark, data_dir, "tracks"),
        TRACKS_SPEC,
        **SETTINGS_OVERRIDES["tracks"]
    )
    return search(index, track_queries(spark, data_dir), **search_kwargs)


def paginate_active_tracks(
    spark: SparkSession, data_dir: str, page: int = 1
) -> DataFrame:
    """Return one page of active tracks for each query, with the exact total hit count."""
    paging = Paging(per_page=PAGE_SIZE, page=page, total_count=True)
    results = _search_ad_hoc_index(
        spark, data_dir, where=[equals("active", True)], paging=paging
    )
    return results.hits().selectExpr(
        "query_id", PLACE_AS_INT, "track_id", "score", "mode", "total"
    )


def search_tracks_ordered(
    spark: SparkSession, data_dir: str, countries: tuple[str, ...] = ("de", "be", "nl")
) -> DataFrame:
    """Return each query's hits in ``countries``, ordered by descending track length instead of relevance."""
    longest_first = order_by("length_km", "desc")
    results = _search_ad_hoc_index(
        spark, data_dir, where=[one_of("country", countries)], order=[longest_first]
    )
    return results.hits("length_km").selectExpr(
        "query_id", "bigint(place) AS place", "track_id", "length_km", "score"
    )


JOBS = (search_tracks, paginate_active_tracks, search_tracks_ordered)
