"""Index specs, search settings and storage locations of the searchable tables."""

from pyspark.sql import DataFrame, SparkSession

from termweave.operators.filters import trashed
from termweave.operators.index import Index
from termweave.operators.trigram_order import TrigramOrder
from termweave.plans.paging import Paging
from termweave.settings import DEFAULT_SETTINGS, IndexSpec
from termweave.sources.result_table import ResultTable
from termweave.sources.searchable_table import SearchableTable
from termweave.sources.tables import read_table
from termweave.sources.workspace import resolve_output_dir

BOOKS_SPEC = IndexSpec(
    "book_id",
    {"title": "A", "subtitle": "B", "author": "B", "summary": "C"},
    include=("shop_id", "genre", "deleted_at"),
    cluster_by="shop_id",
)
TRACKS_SPEC = IndexSpec("track_id", {"name": "A", "city": "B", "country": "C"})
DOCUMENTS_SPEC = IndexSpec("doc_id", {"text": "A"})
ARTICLES_SPEC = IndexSpec("article_id", {"title": "A", "body": "B"})
INDEX_SPECS = {"books": BOOKS_SPEC, "tracks": TRACKS_SPEC}
# Analyzer name for each language code.
LANGUAGES = {"en": "english", "de": "german"}

# Track names are short, so exact word matches get more weight and a looser fuzzy match is still meaningful.
SETTINGS_OVERRIDES = {
    "books": {},
    "tracks": {"fts_weight": 3.0, "trigram_weight": 0.5, "trigram_threshold": 0.25},
}
# Any two long texts share many trigrams, so the fuzzy threshold is stricter.
DOCUMENT_SETTINGS = DEFAULT_SETTINGS.override(trigram_threshold=0.45)

PAGE_SIZE = 20
FIRST_PAGE = Paging(limit=PAGE_SIZE)
# A hit's rank cast to int, as reported by jobs that return a limited number of pages.
PLACE_AS_INT = "int(place) AS place"
SHOP_SCOPE = ("shop_id",)


def read_active_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the books that are not soft-deleted."""
    return read_table(spark, data_dir, "books").where("deleted_at IS NULL")


def load_active_books_index(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> Index:
    """Load the index of active books from ``out_dir``, or build it from the input table if none is stored."""
    if out_dir and get_searchable_table(spark, "books", out_dir).exists:
        return (
            get_searchable_table(spark, "books", out_dir)
            .index()
            .where(trashed("without"))
        )
    return Index.of(read_active_books(spark, data_dir), BOOKS_SPEC)


def load_trigram_order(spark: SparkSession, out_dir: str | None) -> TrigramOrder | None:
    """Load the trigram order of the catalog stored in ``out_dir``, or return None if there is none."""
    is_stored = out_dir and get_searchable_table(spark, "books", out_dir).exists
    return (
        get_searchable_table(spark, "books", out_dir).index().trigram_order()
        if is_stored
        else None
    )


def book_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``query_id`` and ``query_text`` of the saved book queries."""
    return read_table(spark, data_dir, "book_queries").drop("label")


def track_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``query_id`` and ``query_text`` of the saved track queries."""
    return read_table(spark, data_dir, "track_queries").drop("label")


def get_searchable_table(
    spark: SparkSession, name: str, out_dir: str | None
) -> SearchableTable:
    """Return a handle to the searchable table ``name``, which may not exist yet."""
    return SearchableTable(spark, f"{resolve_output_dir(spark, out_dir)}/{name}")


def get_or_create_table(
    spark: SparkSession, data_dir: str, name: str, out_dir: str | None
) -> SearchableTable:
    """Return the searchable 'books' or 'tracks' table in ``out_dir``, creating it from the input table if missing."""
    table = get_searchable_table(spark, name, out_dir)
    return (
        table
        if table.exists
        else table.create(
            read_table(spark, data_dir, name),
            INDEX_SPECS[name],
            **SETTINGS_OVERRIDES[name],
        )
    )


def get_result_table(
    spark: SparkSession, name: str, out_dir: str | None
) -> ResultTable:
    """Return a handle to the result table ``name`` in ``out_dir``."""
    return ResultTable(spark, f"{resolve_output_dir(spark, out_dir)}/{name}")
