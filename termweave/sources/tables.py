"""The input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

_BOOK_SCHEMA = """book_id bigint, shop_id bigint, title string, subtitle string, author string, summary string,
    status string, genre string, price decimal(8,2), pub_year int,
    deleted_at timestamp_ntz, created_at timestamp_ntz, updated_at timestamp_ntz"""

SCHEMAS = {
    "books": _BOOK_SCHEMA,
    "book_changes": f"change_id bigint, op string, {_BOOK_SCHEMA}, changed_at timestamp_ntz, received_at timestamp_ntz",
    "book_feed": "line_id bigint, book_id bigint, shop_id bigint, payload string",
    "book_queries": "query_id bigint, label string, query_text string",
    "tracks": "track_id string, name string, city string, country string, active boolean, length_km double",
    "track_queries": "query_id bigint, label string, query_text string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "search_log": """request_id bigint, shop_id bigint, visitor_id bigint, query_text string, per_page int,
        page int, driver string, latency_ms double, requested_at timestamp_ntz, received_at timestamp_ntz""",
    "saved_searches": """search_id bigint, shop_id bigint, query_text string,
        wheres array<struct<field: string, operator: string, value: string>>,
        where_ins array<struct<field: string, choices: array<string>>>,
        where_not_ins array<struct<field: string, choices: array<string>>>,
        sorts array<struct<field: string, direction: string>>,
        trashed string, take int, per_page int, page int, total_count boolean""",
    "judgments": "judgment_id bigint, query_text string, book_id bigint, grade int",
    "index_specs": """spec_id bigint, table_name string, weights array<struct<field: string, weight: string>>,
        analyzer string, max_length int""",
    "search_profiles": "profile string, settings string",
    "articles": "article_id bigint, lang string, title string, body string",
    "article_queries": "query_id bigint, lang string, query_text string",
    "dictionary_words": "entry_id bigint, dictionary string, kind string, word string, replacement string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table's Parquet file or folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
