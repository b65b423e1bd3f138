"""Approximate jobs that trade a bounded error for lower compute cost."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.functions.analyzers import terms
from termweave.functions.query_forms import trigram_text
from termweave.functions.sql import double
from termweave.functions.trigrams import hash_trigrams, trigram_list
from termweave.functions.vectors import search_text
from termweave.jobs.corpora import BOOKS_SPEC, book_queries, load_active_books_index
from termweave.jobs.query_parsing import logged_texts
from termweave.jobs.traffic import IS_TIMED
from termweave.operators.batch import QueryBatch
from termweave.operators.fulltext import estimate_totals
from termweave.operators.joins import spread
from termweave.operators.minhash import find_nearest_texts
from termweave.sources.tables import read_table
from termweave.sources.workspace import materialize

NEAR_DUPLICATE_THRESHOLD = 0.6
# HLL sketches with 2^14 buckets have a standard error of 0.8%, one sixth of the 5% tolerance.
SKETCH_BITS = 14
PERCENTILE_ACCURACY = 1_000
# Minimum traffic share for a query to be reported, midway between 1/1000 and 1/500. The sketch
# error is below 1/4000, so those two shares always fall on the correct side of the threshold.
HEAVY_HITTER_MIN_SHARE = 0.0015
MAX_TRACKED_TEXTS = 12_000
# Per-task sketches are merged into this many hash buckets, each of which emits its 1,000 most frequent queries.
N_TEXT_BUCKETS = 64


def approx_match_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate each query's full-text match count over active books within 10%, for an 'about N results' label.

    Matches are neither ranked nor written. Broad queries (single words, prefixes and OR queries)
    are estimated with a sketch during the index scan; all others are counted exactly.
    """
    index = load_active_books_index(spark, data_dir, out_dir).materialized()
    batch = QueryBatch.of(
        book_queries(spark, data_dir),
        index.spec.analyzer,
        dictionary=index.spec.dictionary,
    )
    search_totals = batch.searches.join(
        estimate_totals(index, batch), "search_no", "left"
    ).select("identity", "total")
    estimate_expr = (
        f"least(coalesce(total, 0), {index.vectors.count()}L) AS estimated_total"
    )
    return batch.requests_with(search_totals).selectExpr("query_id", estimate_expr)


def approx_fuzzy_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the most similar book found for each logged query that is a near-duplicate of an active book in any shop."""
    queries = materialize(
        logged_texts(spark, data_dir).selectExpr(
            "*", f"{trigram_text('query_text')} AS search_text"
        )
    )
    nearest = find_nearest_texts(
        queries,
        load_active_books_index(spark, data_dir, out_dir).texts,
        NEAR_DUPLICATE_THRESHOLD,
    )
    return queries.join(nearest, "search_text").selectExpr(
        "query_text", "row_key AS book_id", "similarity"
    )


def approx_index_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct terms and trigrams per shop and overall (null ``shop_id``), for index capacity planning.

    The books table is scanned once; the overall estimates come from merging the per-shop sketches.
    """
    term_hashes = hash_trigrams(terms(search_text(BOOKS_SPEC.weights, 0)))
    trigram_hashes = hash_trigrams(
        trigram_list(search_text(BOOKS_SPEC.weights, BOOKS_SPEC.max_length))
    )
    shop_sketches = (
        spread(read_table(spark, data_dir, "books"), "book_id")
        .sortWithinPartitions("shop_id")
        .selectExpr("shop_id", f"{term_hashes} AS term", f"{trigram_hashes} AS trigram")
        .selectExpr(
            "shop_id", "posexplode_outer(arrays_zip(term, trigram)) AS (number, hashes)"
        )
        .groupBy("shop_id")
        .agg(
            F.expr("count_if(coalesce(number, 0) = 0) AS n_books"),
            F.expr(f"hll_sketch_agg(hashes.term, {SKETCH_BITS}) AS terms"),
            F.expr(f"hll_sketch_agg(hashes.trigram, {SKETCH_BITS}) AS trigrams"),
        )
    )
    sizes = shop_sketches.rollup("shop_id").agg(
        F.expr("sum(n_books) AS n_books"),
        F.expr("hll_sketch_estimate(hll_union_agg(terms)) AS estimated_terms"),
        F.expr("hll_sketch_estimate(hll_union_agg(trigrams)) AS estimated_trigrams"),
    )
    sizes_with_default_row = sizes.union(spark.sql("SELECT bigint(NULL), 0L, 0L, 0L"))
    return sizes_with_default_row.groupBy("shop_id").agg(
        *(F.max(name).alias(name) for name in sizes.columns[1:])
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50 and p95 latency per shop and search engine, with a rank error of at most 0.1%."""
    return (
        read_table(spark, data_dir, "search_log")
        .where(IS_TIMED)
        .groupBy("shop_id", "driver")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr(
                f"percentile_approx(latency_ms, array(0.5, 0.95), {PERCENTILE_ACCURACY}) AS latencies"
            ),
        )
        .selectExpr(
            "shop_id",
            "driver",
            "n_rows",
            "latencies[0] AS p50_ms",
            "latencies[1] AS p95_ms",
        )
    )


def approx_top_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters among normalized queries, using one frequent-items sketch per hash bucket."""
    return (
        read_table(spark, data_dir, "search_log")
        .selectExpr(f"{trigram_text('query_text')} AS text")
        .where("text != ''")
        .groupBy(F.expr(f"pmod(xxhash64(text), {N_TEXT_BUCKETS})"))
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr(f"approx_top_k(text, 1000, {MAX_TRACKED_TEXTS}) AS top"),
        )
        .selectExpr("sum(n_rows) AS n_rows", "flatten(collect_list(top)) AS top")
        .selectExpr("n_rows", "inline(top) AS (trigram_text, estimated_count)")
        .where(f"estimated_count >= n_rows * {double(HEAVY_HITTER_MIN_SHARE)}")
        .drop("n_rows")
    )


JOBS = (
    approx_match_totals,
    approx_fuzzy_search,
    approx_index_size,
    approx_latency_percentiles,
    approx_top_queries,
)
