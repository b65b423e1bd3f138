"""Count each query's hits by facet value, without materializing the individual hits.

Row sets are sparse bitmaps over row numbers, split into 64-bit words of which only the non-zero ones are stored.
A count is the popcount of the intersection of a query's bitmap and a value's. Unlike Spark's 4 kB bitmaps,
single words stay cheap for sparse keys, selective queries and high-cardinality columns.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from termweave.concurrency import run_concurrently
from termweave.functions.sql import Sql, identifier
from termweave.operators.batch import QueryBatch
from termweave.operators.filters import Filter
from termweave.operators.fulltext import find_text_matches
from termweave.operators.fuzzy import find_fuzzy_hits
from termweave.operators.index import Index
from termweave.plans.search import to_requests_df
from termweave.settings import DEFAULT_SETTINGS, Settings
from termweave.sources.workspace import materialize

_OUTPUT_COLUMNS = ("facet", "facet_value", "n_hits")


def facet_counts(
    index: Index,
    queries: str | DataFrame,
    facets: Sequence[str] | Mapping[str, Column | Sql],
    settings: Settings = DEFAULT_SETTINGS,
    *,
    where: Sequence[Filter] = (),
) -> DataFrame:
    """Return each request's columns with ``n_hits`` for every ``facet`` and ``facet_value`` among its hits.

    The hits are those that ``search`` returns without a limit. Facets are table columns, or named
    expressions over them. Values are cast to strings, and null is counted as a separate value.
    """
    if not facets:
        raise ValueError("name at least one facet")
    if not isinstance(facets, Mapping):
        facets = {column: identifier(column) for column in facets}
    requests = to_requests_df(index, queries, _OUTPUT_COLUMNS)
    spec = index.spec
    settings = settings.override(**index.overrides)
    build_batch = partial(
        QueryBatch.of,
        requests,
        spec.analyzer,
        settings.short_length,
        dictionary=spec.dictionary,
    )
    index, batch = run_concurrently(
        requests.sparkSession, index.where(*where).materialized, build_batch
    )
    rows, row_numbers = _assign_row_numbers(index, facets)

    def build_hit_bitmaps(hits: DataFrame) -> DataFrame:
        numbered = (
            hits.selectExpr("*", "row_key AS row_no")
            if row_numbers is None
            else hits.join(row_numbers, "row_key")
        )
        return _build_bitmaps(numbered, "search_no")

    hit_bitmaps = build_hit_bitmaps(find_text_matches(index, batch))
    fuzzy_batch = batch.where("route = 'full'")
    if settings.query_strategy == "adaptive":
        hit_bitmaps = materialize(hit_bitmaps)
        hit_bitmaps = hit_bitmaps.union(
            build_hit_bitmaps(
                find_fuzzy_hits(index, fuzzy_batch.without(hit_bitmaps), settings)
            )
        )
    elif settings.query_strategy == "hybrid":
        hit_bitmaps = hit_bitmaps.union(
            build_hit_bitmaps(find_fuzzy_hits(index, fuzzy_batch, settings))
        )
        hit_bitmaps = hit_bitmaps.groupBy("search_no", "word").agg(
            F.expr("bit_or(bits) AS bits")
        )
    value_bitmaps = _build_bitmaps(
        rows.selectExpr("row_no", "explode(facets) AS (facet, facet_value)"),
        "facet",
        "facet_value",
    )
    counts = (
        hit_bitmaps.join(value_bitmaps.withColumnRenamed("bits", "value_bits"), "word")
        .where("bits & value_bits != 0")
        .groupBy("search_no", "facet", "facet_value")
        .agg(F.expr("sum(bit_count(bits & value_bits)) AS n_hits"))
    )
    return batch.for_requests(counts, *requests.columns).select(
        *map(identifier, requests.columns), *_OUTPUT_COLUMNS
    )


def _assign_row_numbers(
    index: Index, facets: Mapping[str, Column | Sql]
) -> tuple[DataFrame, DataFrame | None]:
    """Return each row's ``row_no`` and ``facets`` map, and a key-to-number lookup (None if the key is an integer)."""
    values = (
        (F.expr(value) if isinstance(value, str) else value).cast("string")
        for value in facets.values()
    )
    facet_map = F.map_from_arrays(F.lit(list(facets)), F.array(*values)).alias("facets")
    rows = index.rows.select(
        F.col(identifier(index.spec.key)).alias("row_key"), facet_map
    )
    if isinstance(rows.schema["row_key"].dataType, IntegralType):
        return rows.withColumnRenamed("row_key", "row_no"), None
    rows = materialize(rows.withColumn("row_no", F.monotonically_increasing_id()))
    return rows, rows.select("row_key", "row_no")


def _build_bitmaps(df: DataFrame, *group_keys: str) -> DataFrame:
    """Aggregate each group's ``row_no`` values into a sparse bitmap, with one row of ``bits`` per 64-bit ``word``."""
    grouped = df.groupBy(*group_keys, F.expr("shiftright(bigint(row_no), 6) AS word"))
    return grouped.agg(F.expr("bit_or(shiftleft(1L, int(row_no & 63))) AS bits"))
