"""Jobs that index and search with language-specific stop words and stemming, or with a custom dictionary."""

import logging
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.concurrency import map_concurrently, run_concurrently
from termweave.functions.analyzers import terms
from termweave.functions.vectors import format_vector, search_text
from termweave.jobs.corpora import (
    ARTICLES_SPEC,
    BOOKS_SPEC,
    DOCUMENTS_SPEC,
    FIRST_PAGE,
    LANGUAGES,
    PLACE_AS_INT,
    book_queries,
    get_result_table,
    get_searchable_table,
)
from termweave.operators.batch import QueryBatch
from termweave.operators.filters import trashed
from termweave.operators.fulltext import text_hits
from termweave.operators.index import Index
from termweave.operators.joins import spread
from termweave.operators.lexicon import (
    dictionary_of,
    validate_entries,
    stop_list,
    with_term,
)
from termweave.plans.search import search
from termweave.settings import IndexSpec
from termweave.sources.tables import read_table
from termweave.sources.workspace import materialize, resolve_output_dir

logger = logging.getLogger(__name__)

# The documents table also contains languages that have no stop words in ``dictionary_words``.
DOCUMENT_LANGUAGES = LANGUAGES | {"fr": "french", "es": "spanish"}
STOP_WORDS = {
    "fr": "au dans de des du en est et la le les par pour que qui un une".split(),
    "es": "con de del el en es la las los no por que se su un una y".split(),
}


def build_language_spec(
    spark: SparkSession, data_dir: str, lang: str, base_spec: IndexSpec = ARTICLES_SPEC
) -> IndexSpec:
    """Return a copy of ``base_spec`` that uses the stemmer and stop words for ``lang``."""
    if lang in STOP_WORDS:
        stop_words = spark.range(0, 1, 1, 1).select(
            F.explode(F.lit(STOP_WORDS[lang])).alias("word")
        )
    else:
        entries = read_table(spark, data_dir, "dictionary_words")
        stop_words = entries.where(F.col("dictionary") == lang).where("kind = 'stop'")
    return replace(
        base_spec,
        analyzer=DOCUMENT_LANGUAGES[lang],
        dictionary=stop_list(stop_words, DOCUMENT_LANGUAGES[lang]),
    )


def _read_language_rows(
    spark: SparkSession, data_dir: str, table_name: str, lang: str
) -> DataFrame:
    return read_table(spark, data_dir, table_name).where(F.col("lang") == lang)


def stem_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each language's article words with their stem (null for stop words) and the number of forms per stem."""

    def build_vocabulary(lang: str) -> DataFrame:
        spec = build_language_spec(spark, data_dir, lang)
        word_counts = (
            spread(_read_language_rows(spark, data_dir, "articles", lang), spec.key)
            .selectExpr(
                "lang",
                f"explode({terms(search_text(spec.weights, 0), spec.analyzer)}) AS word",
            )
            .groupBy("lang", "word")
            .agg(F.expr("count(*) AS n_occurrences"))
        )
        return materialize(with_term(word_counts, spec.analyzer, spec.dictionary))

    n_forms_expr = "count(*) OVER (PARTITION BY lang, term, if(term = '', word, NULL))"
    return reduce(
        DataFrame.unionByName, map_concurrently(spark, LANGUAGES, build_vocabulary)
    ).selectExpr(
        "lang",
        "word",
        "nullif(term, '') AS term",
        "n_occurrences",
        f"if(term = '', NULL, {n_forms_expr}) AS n_forms",
    )


def stemming_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the full-text matches each query keeps, gains and loses with its language's stemming and stop words."""

    def find_matches(variant: tuple[str, bool]) -> DataFrame:
        lang, is_stemmed = variant
        spec = (
            build_language_spec(spark, data_dir, lang) if is_stemmed else ARTICLES_SPEC
        )
        queries = _read_language_rows(spark, data_dir, "article_queries", lang)
        index, batch = run_concurrently(
            spark,
            Index.of(
                _read_language_rows(spark, data_dir, "articles", lang), spec
            ).materialized,
            lambda: QueryBatch.of(queries, spec.analyzer, dictionary=spec.dictionary),
        )
        hits = batch.for_requests(text_hits(index, batch, None), "query_id")
        return hits.select("query_id", "row_key", F.lit(is_stemmed).alias("is_stemmed"))

    variants = [
        (lang, is_stemmed) for lang in LANGUAGES for is_stemmed in (True, False)
    ]
    counts = (
        reduce(DataFrame.union, map_concurrently(spark, variants, find_matches))
        .groupBy("query_id", "row_key")
        .agg(
            F.expr("bool_or(is_stemmed) AS stemmed"),
            F.expr("bool_or(NOT is_stemmed) AS plain"),
        )
        .groupBy("query_id")
        .agg(
            F.expr("count_if(stemmed AND plain) AS n_both"),
            F.expr("count_if(NOT plain) AS n_gained"),
            F.expr("count_if(NOT stemmed) AS n_lost"),
        )
    )
    queries = read_table(spark, data_dir, "article_queries").where(
        F.col("lang").isin(*LANGUAGES)
    )
    return queries.select("query_id", "lang").join(counts, "query_id", "left").fillna(0)


def search_articles_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of articles for each query, using the stop words and stemmer of its language."""

    def search_language(lang: str) -> DataFrame:
        index = Index.of(
            _read_language_rows(spark, data_dir, "articles", lang),
            build_language_spec(spark, data_dir, lang),
        )
        results = search(
            index,
            _read_language_rows(spark, data_dir, "article_queries", lang),
            paging=FIRST_PAGE,
        )
        return results.hits().selectExpr(
            "query_id", "lang", PLACE_AS_INT, "article_id", "score", "mode"
        )

    return reduce(DataFrame.union, map_concurrently(spark, LANGUAGES, search_language))


def search_custom_dictionary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Index the catalogue with custom stop words and synonyms, and return each query's first page and hit count.

    Invalid dictionary entries are written to the ``unusable_dictionary_entries`` table.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    entries = read_table(spark, data_dir, "dictionary_words").where(
        "dictionary = 'books'"
    )
    rejects_table = get_result_table(spark, "unusable_dictionary_entries", out_dir)
    if n_invalid := rejects_table.replace(
        validate_entries(entries).where("verdict != 'ok'")
    ).count():
        logger.warning(
            "skipping %d dictionary entries; see the table unusable_dictionary_entries",
            n_invalid,
        )
    table = get_searchable_table(spark, "books_with_dictionary", out_dir)
    table.create(
        read_table(spark, data_dir, "books"),
        replace(BOOKS_SPEC, dictionary=dictionary_of(entries)),
    )
    paging = replace(FIRST_PAGE, total_count=True)
    results = search(
        table.index(),
        book_queries(spark, data_dir),
        where=[trashed("without")],
        paging=paging,
    )
    return results.hits().selectExpr(
        "query_id", PLACE_AS_INT, "book_id", "score", "mode", "total AS n_hits"
    )


def index_multilingual_corpus(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the documents to one searchable table per language and return all stored search vectors.

    The tables are named ``documents_<language>`` and persist their stemmer and stop words for later searches
    and writes. Documents with an unsupported or missing language go to ``documents_simple_unaccent``.
    """
    out_dir, documents = resolve_output_dir(spark, out_dir), read_table(
        spark, data_dir, "documents"
    )
    analyzer_col = F.when(
        F.col("lang").isin(*DOCUMENT_LANGUAGES), F.col("lang")
    ).otherwise(DOCUMENTS_SPEC.analyzer)

    def index_documents(name: str) -> DataFrame:
        spec = (
            build_language_spec(spark, data_dir, name, DOCUMENTS_SPEC)
            if name in DOCUMENT_LANGUAGES
            else DOCUMENTS_SPEC
        )
        rows = (
            get_searchable_table(spark, f"documents_{name}", out_dir)
            .create(documents.where(analyzer_col == name), spec)
            .rows()
        )
        return rows.selectExpr(
            "doc_id",
            f"'{name}' AS analyzer",
            f"{format_vector('search_vector')} AS search_vector",
        )

    return reduce(
        DataFrame.union,
        map_concurrently(
            spark, [*DOCUMENT_LANGUAGES, DOCUMENTS_SPEC.analyzer], index_documents
        ),
    )


JOBS = (
    stem_vocabulary,
    stemming_gain,
    search_articles_by_language,
    search_custom_dictionary,
    index_multilingual_corpus,
)
