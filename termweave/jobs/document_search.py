"""Jobs that search long articles with long natural-language queries."""

from dataclasses import replace

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.jobs.corpora import (
    DOCUMENTS_SPEC,
    DOCUMENT_SETTINGS,
    FIRST_PAGE,
    PLACE_AS_INT,
)
from termweave.operators.index import Index
from termweave.operators.lexicon import stop_list
from termweave.plans.search import search
from termweave.sources.tables import read_table


def _search_first_pages(spark: SparkSession, data_dir: str, index: Index) -> DataFrame:
    queries_df = read_table(spark, data_dir, "benchmark").selectExpr(
        "item_id", "text AS query_text"
    )
    hits_df = search(index, queries_df, DOCUMENT_SETTINGS, paging=FIRST_PAGE).hits()
    return hits_df.selectExpr("item_id", PLACE_AS_INT, "doc_id", "score", "mode")


def search_long_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of matching documents for each passage, using its full text as the query."""
    return _search_first_pages(
        spark,
        data_dir,
        Index.of(read_table(spark, data_dir, "documents"), DOCUMENTS_SPEC),
    )


def search_stemmed_language(
    spark: SparkSession,
    data_dir: str,
    language: str = "english",
    stop_words: DataFrame | None = None,
) -> DataFrame:
    """Search long documents with 'english' or 'german' stemming; stop words are dropped but keep their positions.

    ``stop_words`` must have a ``word`` column and defaults to Spark's built-in list for the language.
    """
    if stop_words is None:
        default_stop_words = F.lit(StopWordsRemover.loadDefaultStopWords(language))
        stop_words = spark.range(0, 1, 1, 1).select(
            F.explode(default_stop_words).alias("word")
        )
    spec = replace(
        DOCUMENTS_SPEC, analyzer=language, dictionary=stop_list(stop_words, language)
    )
    return _search_first_pages(
        spark, data_dir, Index.of(read_table(spark, data_dir, "documents"), spec)
    )


JOBS = (search_long_documents, search_stemmed_language)
