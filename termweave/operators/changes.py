"""Resolve a change log of versioned writes to the current rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions.sql import identifier
from termweave.operators import joins
from termweave.operators.joins import (
    broadcast_if_few,
    is_binary_comparable,
    hint_hash_join_if_large,
)
from termweave.operators.postings import row_bloom_bits

# Column holding the patch layer of a stored row or index entry; 0 is the base table.
LAYER_COLUMN = "_layer"
# Size of the Bloom filter of changed keys, in longs. Two million keys give a false positive rate of about 5%.
FILTER_LONGS = 2**18


@dataclass(frozen=True)
class Patches:
    """Changed keys as ``n_keys`` rows of ``_touched_key`` and ``_touched_in``, each superseding its key in lower layers."""

    touched: DataFrame
    n_keys: int

    def current(self, layered: DataFrame, key: str = "row_key") -> DataFrame:
        """Filter out superseded rows and drop the layer column.

        Spark would push an anti-join down to the scan and, with many keys, shuffle the entire input.
        An outer join stays above the joins that have already reduced the row count.
        """
        is_superseded = F.expr(
            f"{identifier(key)} = _touched_key AND {LAYER_COLUMN} < _touched_in"
        )
        changed_keys = broadcast_if_few(
            hint_hash_join_if_large(self.touched, self.n_keys), self.n_keys
        )
        joined = layered.join(changed_keys, is_superseded, "left")
        return joined.where("_touched_key IS NULL").drop(
            LAYER_COLUMN, *self.touched.columns
        )

    def current_stored(self, layered: DataFrame, key: str = "row_key") -> DataFrame:
        """Apply ``current`` to an entire stored DataFrame, which is cheaper to scan twice than to shuffle.

        If there are too many keys to broadcast, a Bloom filter of them is broadcast instead. Only its
        possible hits are shuffled for the exact join with the keys.
        """
        if self.n_keys <= joins.BROADCAST_ROWS or not is_binary_comparable(
            layered, key
        ):
            return self.current(layered, key)
        bloom_filter = self.touched.groupBy(
            F.expr(f"pmod(xxhash64(_touched_key), {FILTER_LONGS}) AS _long_no")
        ).agg(
            F.expr(f"bit_or({row_bloom_bits('_touched_key')}) AS _marks"),
            F.expr("max(_touched_in) AS _newest"),
        )
        join_condition = F.expr(
            f"pmod(xxhash64({identifier(key)}), {FILTER_LONGS}) = _long_no"
        )
        is_possible_hit = F.expr(
            f"({LAYER_COLUMN} < _newest AND ~_marks & {row_bloom_bits(identifier(key))} = 0) IS TRUE"
        )
        joined = layered.join(F.broadcast(bloom_filter), join_condition, "left")
        misses, possible_hits = (
            joined.where(cond).drop(*bloom_filter.columns)
            for cond in (~is_possible_hit, is_possible_hit)
        )
        return misses.drop(LAYER_COLUMN).unionByName(self.current(possible_hits, key))


def get_latest_per_key(rows: DataFrame, key: Sequence[str], version: str) -> DataFrame:
    """Return the row with the highest version for each key.

    Unlike a window function, this aggregates partially before the shuffle, so skewed keys add no extra cost.
    """
    latest = F.expr(
        f"max_by(struct({', '.join(map(identifier, rows.columns))}), {identifier(version)}) AS _latest"
    )
    return rows.groupBy(*map(identifier, key)).agg(latest).select("_latest.*")
