"""Storage layout of the term index: short posting lists and a term dictionary with statistics for each list.

Rows are hashed into *blocks* of a few hundred, and no block spans two values of the table's clustering
column. A *posting list* holds the entries of one term in one block. Lists are bucketed, so a frequent term is
spread over all files and no join key is hot. Every row also has the empty term, to support negation-only searches.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.functions.ranking import term_value, top_weight_class
from termweave.functions.sql import Sql, identifier
from termweave.operators import parcels
from termweave.operators.joins import broadcast_or_salted_join

ROWS_PER_BLOCK = 256
POSTING_LIST_KEYS = ("term", "block")

# Binary encoding of a posting list's key that sorts by term first, whatever characters the term contains.
_POSTING_LIST_BINARY_KEY = (
    "binary(concat(replace(term, chr(0), chr(0) || chr(1)), chr(0), chr(0), block))"
)


@dataclass(frozen=True)
class Postings:
    """Readers for one stored segment.

    Attributes:
        dictionary: reads the term dictionary (see ``described_lists``), skipping files in which no term
            starts with one of the given sorted prefixes; None reads all files.
        entries: reads the entries in the given buckets or, for None, all entries as a bucketed table.
        n_blocks: returns an upper bound on the number of blocks.
        is_exact: whether the dictionary's counts exclude all stale and filtered-out entries.
    """

    dictionary: Callable[[Sequence[str] | None], DataFrame]
    entries: Callable[[Collection[int] | None], DataFrame]
    n_blocks: Callable[[], int]
    is_exact: bool

    def where(self, condition: Column, is_on_cluster: bool) -> Postings:
        """Filter the entries. A condition on only the clustering column also prunes whole posting lists."""
        filtered = replace(
            self, entries=lambda buckets: self.entries(buckets).where(condition)
        )
        if not is_on_cluster:
            return replace(filtered, is_exact=False)
        return replace(
            filtered,
            dictionary=lambda prefixes: self.dictionary(prefixes).where(condition),
        )


def with_blocks(rows: DataFrame, n_rows: int, cluster_by: str | None) -> DataFrame:
    """Add each row's ``block`` ID. The number of blocks per cluster scales with its row count."""
    cluster, size = "''", f"{n_rows}L"
    if cluster_by:
        rows = rows.selectExpr(
            "*", f"concat_ws('/', '', string({identifier(cluster_by)})) AS _cluster"
        )
        large_clusters = (
            rows.groupBy("_cluster")
            .agg(F.expr("count(*) AS _size"))
            .where(f"_size > {ROWS_PER_BLOCK}")
        )
        rows = broadcast_or_salted_join(
            rows, large_clusters, ["_cluster"], n_rows // ROWS_PER_BLOCK, "left"
        )
        cluster, size = "_cluster", "coalesce(_size, 1)"
    block_number = (
        f"pmod(xxhash64(row_key), greatest(ceil({size} / {ROWS_PER_BLOCK}), 1))"
    )
    return rows.selectExpr("*", f"concat({block_number}, {cluster}) AS block").drop(
        "_cluster", "_size"
    )


def with_empty_terms(entries: DataFrame, vectors: DataFrame) -> DataFrame:
    """Append one empty-term entry, with no occurrences, for each row of ``vectors``."""
    return entries.unionByName(
        vectors.selectExpr("* EXCEPT (search_vector)", "'' AS term"),
        allowMissingColumns=True,
    )


def row_bloom_bits(key: Sql) -> Sql:
    """Hash a row key to two bits, one in each half of a long. ORing them over a posting list gives a Bloom filter."""
    return f"(shiftleft(1L, hash({key}) & 31) | shiftleft(1L, 32 + shiftrightunsigned(hash({key}), 27)))"


def described_lists(
    entries: DataFrame, cluster_by: str | None, n_buckets: int, n_entries: int = 0
) -> DataFrame:
    """Build the term dictionary, sorted by term: one row per ``term`` and ``block``, with the clustering column.

    Entries read from a bucketed table are aggregated locally and only the result is shuffled, in
    compressed batches (see ``parcels``) if ``n_entries`` is large.

    ``bucket`` is where the posting list is stored and ``n_rows`` is its length. ``marks`` (a Bloom filter) and
    ``first_key`` (the minimum key) indicate which rows it may contain. The other columns bound those rows'
    rank: ``best_value`` (the highest term value under the default weights), ``best_key`` (the lowest key with
    that value), ``best_letter`` and ``most_occurrences``.
    """
    cluster_columns = [identifier(cluster_by)] if cluster_by else []
    sort_columns = ["term", *cluster_columns, "block"]
    n_tasks = (
        [n_buckets]
        if n_buckets > entries.sparkSession.sparkContext.defaultParallelism
        else []
    )
    entry_stats = entries.selectExpr(
        *sort_columns,
        "row_key",
        f"if(term = '', 0D, {term_value('occurrences')}) AS best_value",
        f"{top_weight_class('occurrences')} AS best_letter",
        "size(occurrences) AS most_occurrences",
    )
    best_entry = "min(named_struct('cost', -best_value, 'key', row_key))"
    aggregates = {
        **{column: f"first({column})" for column in cluster_columns},
        "bucket": f"pmod(hash({', '.join(POSTING_LIST_KEYS)}), {n_buckets})",
        "n_rows": "int(count(*))",
        "marks": f"bit_or({row_bloom_bits('row_key')})",
        "first_key": "min(row_key)",
        "best_value": f"-{best_entry}.cost",
        "best_key": f"{best_entry}.key",
        "best_letter": "max(best_letter)",
        "most_occurrences": "max(most_occurrences)",
    }
    list_stats = entry_stats.groupBy(*POSTING_LIST_KEYS).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in aggregates.items())
    )
    if n_entries >= parcels.MIN_PACKED_ENTRIES and parcels.can_pack(
        list_stats, n_buckets
    ):
        bounds = parcels.sample_range_bounds(
            entries, F.expr(_POSTING_LIST_BINARY_KEY), n_entries, n_buckets
        )
        return parcels.partition_by_range(
            list_stats, F.expr(_POSTING_LIST_BINARY_KEY), bounds
        ).sortWithinPartitions(*sort_columns)
    return list_stats.repartitionByRange(*n_tasks, *sort_columns).sortWithinPartitions(
        *sort_columns
    )


def dictionary_schema(key_type: str) -> str:
    """Return the DDL schema of ``described_lists``, excluding the clustering column."""
    return f"""term string, block string, bucket int, n_rows int, marks bigint, first_key {key_type},
        best_value double, best_key {key_type}, best_letter int, most_occurrences int"""
