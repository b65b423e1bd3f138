"""Jobs that validate, load and link the JSON book records uploaded by shops."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.functions.json_members import as_string, is_string_or_null, members
from termweave.functions.vectors import search_text
from termweave.jobs.corpora import (
    SHOP_SCOPE,
    read_active_books,
    get_result_table,
    get_or_create_table,
    load_trigram_order,
)
from termweave.operators.changes import get_latest_per_key
from termweave.operators.joins import spread
from termweave.operators.similarity_join import scoped_similarity_join
from termweave.settings import DEFAULT_SETTINGS
from termweave.sources.tables import read_table
from termweave.sources.workspace import materialize, resolve_output_dir

FEED_FIELDS = ("title", "subtitle", "author", "summary")
MAX_SHORT_TEXT_LENGTH = 255


def parse_feed(feed_df: DataFrame) -> DataFrame:
    """Parse the title, subtitle, author and summary of each line and add its validation status as ``verdict``."""
    has_invalid_type = " OR ".join(
        f"NOT {is_string_or_null(f'record.{name}')}" for name in FEED_FIELDS
    )
    verdict_expr = f"""CASE
        WHEN book_id IS NULL THEN 'no_key'
        WHEN record IS NULL THEN 'bad_json'
        WHEN title IS NULL OR length(title) > {MAX_SHORT_TEXT_LENGTH} THEN 'bad_title'
        WHEN {has_invalid_type} OR greatest(length(subtitle), length(author)) > {MAX_SHORT_TEXT_LENGTH} THEN 'bad_field'
        ELSE 'ok' END"""
    return (
        spread(feed_df, "line_id")
        .selectExpr("*", f"{members('payload', FEED_FIELDS)} AS record")
        .selectExpr(
            "*", *(f"{as_string(f'record.{name}')} AS {name}" for name in FEED_FIELDS)
        )
        .selectExpr("* EXCEPT (record)", f"{verdict_expr} AS verdict")
    )


def validate_book_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each uploaded line against the book schema, including the title for valid lines."""
    parsed_df = parse_feed(read_table(spark, data_dir, "book_feed"))
    return parsed_df.selectExpr(
        "line_id", "verdict", "if(verdict = 'ok', title, NULL) AS title"
    )


def load_book_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest valid line for each book into the stored catalog and quarantine invalid lines.

    For existing books, only the four text fields are updated. Returns every book with the action applied to it.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    table = get_or_create_table(spark, data_dir, "books", out_dir)
    parsed_df = materialize(parse_feed(read_table(spark, data_dir, "book_feed")))
    get_result_table(spark, "rejected_lines", out_dir).replace(
        parsed_df.where("verdict != 'ok'").drop(*FEED_FIELDS)
    )

    valid_df = parsed_df.where("verdict = 'ok'").selectExpr(
        "line_id", "book_id", "shop_id AS uploader", *FEED_FIELDS
    )
    existing_df = (
        table.index().rows.drop(*FEED_FIELDS).withColumn("action", F.lit("updated"))
    )
    upserts_df = materialize(
        get_latest_per_key(valid_df, ["book_id"], "line_id")
        .join(existing_df, "book_id", "left")
        .withColumns(
            {
                "shop_id": F.coalesce("shop_id", "uploader"),
                "action": F.expr("coalesce(action, 'inserted')"),
            }
        )
    )
    table.upsert(upserts_df)
    return (
        table.rows()
        .join(
            upserts_df.select("book_id", "action").hint("shuffle_hash"),
            "book_id",
            "left",
        )
        .selectExpr(
            "book_id",
            "coalesce(action, 'kept') AS action",
            "shop_id",
            "title",
            "search_text",
            "size(search_vector) AS n_terms",
        )
    )


def link_feed_to_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match each valid line with an unknown book ID to its shop's most similar active book by title and author."""
    known_ids_df = read_table(spark, data_dir, "books").select("book_id")
    unmatched_df = read_table(spark, data_dir, "book_feed").join(
        known_ids_df, "book_id", "left_anti"
    )
    search_text_expr = f"{search_text(['title', 'author'], 0)} AS search_text"
    parsed_df = materialize(
        parse_feed(unmatched_df).selectExpr(
            "line_id", "shop_id", search_text_expr, "verdict"
        )
    )
    valid_df = parsed_df.where("verdict = 'ok'").drop("verdict")
    books_df = spread(read_active_books(spark, data_dir), "book_id").selectExpr(
        "book_id", "shop_id", search_text_expr
    )
    best_matches_df = (
        scoped_similarity_join(
            valid_df,
            books_df,
            SHOP_SCOPE,
            DEFAULT_SETTINGS.trigram_threshold,
            load_trigram_order(spark, out_dir),
        )
        .groupBy("line_id")
        .agg(
            F.expr("min(struct(-similarity, book_id)).book_id AS match_book_id"),
            F.expr("max(similarity) AS similarity"),
            F.expr("count(*) AS n_candidates"),
        )
    )
    return (
        valid_df.select("line_id")
        .join(best_matches_df, "line_id", "left")
        .fillna(0, ["n_candidates"])
    )


JOBS = (validate_book_feed, load_book_feed, link_feed_to_catalog)
