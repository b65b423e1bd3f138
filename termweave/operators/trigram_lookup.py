"""Count the trigrams that searches share with rows by joining against the trigram index.

``entries`` always has ``trigram``, ``n_trigrams``, the batch's scope keys, and columns that identify
each row's trigram set.
"""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions.sql import Sql, double
from termweave.functions.trigrams import (
    min_overlap_for_jaccard,
    min_overlap_for_fraction,
)
from termweave.operators.batch import (
    CHARACTERS_PER_SEARCH,
    LONG_QUERY_CHARACTERS,
    QueryBatch,
)
from termweave.operators.index import explode_trigram_sets, to_trigram_sets
from termweave.operators.trigram_order import TrigramOrder

# With at least this many searches over the same rows, or this much text in long searches, it is cheaper
# to join on rare trigrams only and then verify the candidates.
MIN_CROWDED_SEARCHES = 5_000
MIN_DENSE_BATCH_CHARACTERS = 30_000
# Percentage of a pair's required overlap that is assumed rather than counted. All but one trigram could be
# assumed, but then nearly every incidental match would have to be verified.
TRUSTED_PERCENT = 75
# With at least this many long searches over the same rows, bit-packed counters are cheaper.
MIN_PACKED_SEARCHES = 300
_LONGS_PER_BLOCK = 16


@dataclass(frozen=True)
class OverlapRequirement:
    """The overlap required between a row's ``n_trigrams`` and a search's ``n_asked`` trigrams, and how it is counted.

    With an ``order``, a pair that needs k shared trigrams skips the s < k most frequent trigrams of either set.
    At most s shared trigrams are skipped, so the count must still reach k - s (the prefix and positional filters
    of Xiao et al., 2008, with the longer prefixes of Wang, Li and Feng, 2012).

    Attributes:
        is_mutual: use Jaccard similarity. Otherwise the search must contain ``threshold`` of the row's trigrams.
        order: the ordering used to compute the entries' ``n_commoner``. If None, all shared trigrams are counted.
    """

    threshold: float
    is_mutual: bool = True
    order: TrigramOrder | None = None

    def largest_partner(self, n_asked: int) -> int:
        """Return the largest set size that a search with ``n_asked`` trigrams can match."""
        return ceil(n_asked / self.threshold)

    def size_fits(self, min_query_size: Sql, max_query_size: Sql) -> Sql:
        """Build the length filter: whether a set's size is compatible with any search in the given size range."""
        threshold = double(self.threshold)
        is_large_enough = (
            f"n_trigrams >= {min_query_size} * {threshold} - 1e-9"
            if self.is_mutual
            else "true"
        )
        return (
            f"{is_large_enough} AND n_trigrams * {threshold} <= {max_query_size} + 1e-9"
        )

    def offered(self, entries: DataFrame) -> DataFrame:
        """Return the entries that pass the prefix filter for the smallest overlap any search could require."""
        if not self.order:
            return entries
        return entries.where(
            f"n_commoner >= {self._trusted(min_overlap_for_fraction('n_trigrams', self.threshold))}"
        )

    def probes(self, batch: QueryBatch) -> DataFrame:
        """Return one row per search and ``trigram`` that can count toward an overlap."""
        if not self.order:
            return explode_trigram_sets(
                get_query_trigram_sets(batch)
            ).withColumnRenamed("n_trigrams", "n_asked")
        entries = self.order.entries(get_query_trigram_sets(batch))
        filtered = self.offered(entries) if self.is_mutual else entries
        return filtered.withColumnsRenamed(
            {"n_trigrams": "n_asked", "n_commoner": "n_commoner_asked"}
        )

    @property
    def is_counted(self) -> Sql:
        """Predicate for whether an entry joined to a probe on ``trigram`` counts toward the overlap."""
        is_rare = (
            f"least(n_commoner, n_commoner_asked) >= {self._trusted(self._needed)}"
            if self.order
            else "true"
        )
        return f"{self.size_fits('n_asked', 'n_asked')} AND {is_rare}"

    @property
    def may_suffice(self) -> Sql:
        """Predicate for whether a pair can still reach the required overlap, given its ``n_shared`` count."""
        return f"n_shared + {self._trusted(self._needed)} >= {self._needed}"

    @property
    def _needed(self) -> Sql:
        if self.is_mutual:
            return min_overlap_for_jaccard("n_trigrams", "n_asked", self.threshold)
        return min_overlap_for_fraction("n_trigrams", self.threshold)

    def _trusted(self, needed: Sql) -> Sql:
        return f"({needed} * {TRUSTED_PERCENT}L div 100)" if self.order else "0"


def get_query_trigram_sets(batch: QueryBatch) -> DataFrame:
    """Return ``search_no``, the scope keys and the ``trigrams`` of each search."""
    texts = batch.searches.selectExpr(
        "search_no", *batch.scope_of("identity."), "trigram_text AS search_text"
    )
    return to_trigram_sets(texts)


def is_dense_batch(batch: QueryBatch) -> bool:
    """Return whether frequent trigrams would cause a large join fan-out, with one output row per entry and probe."""
    if _should_pack_counters(batch):
        return False
    if (
        not batch.scope
        and min(batch.n_long_characters, batch.n_characters)
        >= MIN_DENSE_BATCH_CHARACTERS
    ):
        return True
    if batch.n_characters < MIN_CROWDED_SEARCHES * CHARACTERS_PER_SEARCH:
        return False
    scope_counts = batch.searches.groupBy(
        *map(F.expr, batch.scope_of("identity."))
    ).count()
    return not scope_counts.where(f"count >= {MIN_CROWDED_SEARCHES}").isEmpty()


def _should_pack_counters(batch: QueryBatch) -> bool:
    return batch.is_small and not batch.scope and batch.n_long >= MIN_PACKED_SEARCHES


def overlaps(
    entries: DataFrame, batch: QueryBatch, requirement: OverlapRequirement
) -> DataFrame:
    """Return the (search, set) pairs that may meet ``requirement``, with ``n_asked`` and the ``n_shared`` count."""
    entries = requirement.offered(
        entries.where(f"n_trigrams <= {requirement.largest_partner(batch.longest + 1)}")
    )
    short_batch, long_batch = batch.split_by_length()
    if _should_pack_counters(batch) and not requirement.order:
        counts = _count_with_packed_counters(entries, batch, requirement)
    elif batch.is_small or not long_batch.is_small:
        counts = _counted(entries, batch, requirement)
    else:
        # Most entries belong to sets that only the few long searches can match, so avoid shuffling them.
        small_sets = entries.where(
            f"n_trigrams <= {requirement.largest_partner(LONG_QUERY_CHARACTERS)}"
        )
        counts = _counted(small_sets, short_batch, requirement)
        if batch.n_long:
            counts = counts.unionByName(_counted(entries, long_batch, requirement))
    return counts.where(requirement.may_suffice)


def _counted(
    entries: DataFrame, batch: QueryBatch, requirement: OverlapRequirement
) -> DataFrame:
    """Count shared trigrams, with ``is_large`` in the join key so the many short searches never join large sets."""
    size_bands = (
        f"if(n_asked > {LONG_QUERY_CHARACTERS}, array(false, true), array(false))"
    )
    probes = requirement.probes(batch).selectExpr(
        "*", f"explode({size_bands}) AS is_large"
    )
    banded_entries = entries.selectExpr(
        "*",
        f"n_trigrams > {requirement.largest_partner(LONG_QUERY_CHARACTERS)} AS is_large",
    )
    return (
        batch.look_up(banded_entries, probes, "trigram", "is_large")
        .where(requirement.is_counted)
        .groupBy(
            "search_no",
            "n_asked",
            *entries.drop("trigram", "n_commoner", *batch.scope_keys).columns,
        )
        .agg(F.expr("count(*) AS n_shared"))
    )


def _count_with_packed_counters(
    entries: DataFrame, batch: QueryBatch, requirement: OverlapRequirement
) -> DataFrame:
    """Count shared trigrams for blocks of similarly sized searches, with their counters bit-packed into longs.

    Long texts have most of their trigrams in common, so an entry would otherwise join hundreds of probes.
    Here it joins one probe per block, which holds a 1 in the counter of every search with that trigram.
    """
    counter_bits = (batch.longest + 1).bit_length()
    counters_per_long = 63 // counter_bits
    block_size = counters_per_long * _LONGS_PER_BLOCK
    word_index = f"int(slot div {counters_per_long})"
    bit_offset = f"slot % {counters_per_long} * {counter_bits}"
    search_slots = (
        get_query_trigram_sets(batch)
        .selectExpr("*", "int(log2(size(trigrams) + 1)) AS band")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY band ORDER BY size(trigrams), search_no) - 1 AS number",
        )
        .selectExpr(
            "*",
            f"number div {block_size} * 32 + band AS block",
            f"number % {block_size} AS slot",
        )
    )
    block_members = search_slots.groupBy("block").agg(
        F.expr(
            "collect_list(struct(slot, search_no, size(trigrams) AS n_asked)) AS members"
        )
    )
    packed_columns = [f"pack_{n}" for n in range(_LONGS_PER_BLOCK)]
    increments = (
        F.expr(
            f"sum(if({word_index} = {n}, shiftleft(1L, {bit_offset}), 0)) AS {column}"
        )
        for n, column in enumerate(packed_columns)
    )
    probes = (
        explode_trigram_sets(search_slots)
        .groupBy("block", "trigram")
        .agg(
            F.expr("min(n_trigrams) AS smallest"),
            F.expr("max(n_trigrams) AS largest"),
            *increments,
        )
        .withColumn("smallest", F.expr("min(smallest) OVER (PARTITION BY block)"))
        .withColumn("largest", F.expr("max(largest) OVER (PARTITION BY block)"))
    )
    set_columns = entries.drop("trigram").columns
    n_shared = f"shiftright(packs[{word_index}], {bit_offset}) & {2**counter_bits - 1} AS n_shared"
    return (
        entries.join(F.broadcast(probes), "trigram")
        .where(requirement.size_fits("smallest", "largest"))
        .groupBy("block", *set_columns)
        .agg(F.array(*map(F.sum, packed_columns)).alias("packs"))
        .join(F.broadcast(block_members), "block")
        .selectExpr(*set_columns, "packs", "inline(members)")
        .selectExpr("search_no", "n_asked", *set_columns, n_shared)
    )
