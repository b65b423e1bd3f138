"""Join and partitioning helpers for large inputs and skewed keys."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from termweave.functions.sql import Sql, identifier
from termweave.sources.files import estimate_input_size

# Maximum row count for broadcasting a DataFrame with a few narrow columns.
BROADCAST_ROWS = 300_000
# A join key is salted so that each task gets about this many of its probes.
PROBES_PER_SALT = 1_000
# Only this many of the hottest keys are salted; each remaining key has too few of the rows to matter.
MAX_HOT_KEYS = 10_000
# One task can join this many rows of one key, with a few matches each, without becoming a straggler.
MAX_UNSPLIT_ROWS = 50_000
# Minimum stored input size that justifies a separate task.
MIN_BYTES_PER_TASK = 32 * 1024
# One task can sort or group the data derived from this much stored text without spilling.
BYTES_PER_TASK = 4 * 2**20


def broadcast_if_few(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its known row count is small enough."""
    return F.broadcast(df) if n_rows <= BROADCAST_ROWS else df


def hint_hash_join_if_large(df: DataFrame, n_rows: int) -> DataFrame:
    """Hint a large, narrow DataFrame with few rows per key as the hash join build side, to avoid sorting the other."""
    return df if n_rows <= BROADCAST_ROWS else df.hint("shuffle_hash")


def is_binary_comparable(rows: DataFrame, key: str) -> bool:
    """Return whether a key is an integer or an uncollated string, so its bytes alone determine equality and order."""
    data_type = rows.schema[key].dataType
    return isinstance(data_type, IntegralType) or data_type == StringType()


def spread(table: DataFrame, key: str) -> DataFrame:
    """Repartition a table with only a few files across all cores before expensive per-row work.

    Partitioning by ``key`` avoids another shuffle when grouping by it later. A table with a file per core
    already has enough parallelism and is returned unchanged.
    """
    n_files, n_tasks = _estimate_files_and_tasks(table)
    return table.repartition(n_tasks, identifier(key)) if n_tasks > n_files else table


def repartition_after_grouping(grouped_df: DataFrame) -> DataFrame:
    """Like ``spread``, for aggregation output that adaptive execution would coalesce into a few tasks by size."""
    n_files, n_tasks = _estimate_files_and_tasks(grouped_df)
    return (
        grouped_df.repartition(n_tasks)
        if n_tasks > 1 and n_files <= 4 * n_tasks
        else grouped_df
    )


def get_task_count(df: DataFrame, size: int, size_per_task: int) -> int:
    """Return the task count needed to keep each task within ``size_per_task``, with at least one task per core."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism, ceil(size / size_per_task)
    )


def get_task_count_if_large(df: DataFrame, size: int, size_per_task: int) -> list[int]:
    """Return ``[n_tasks]`` for a large repartition, or an empty list to let Spark choose.

    Adaptive execution sizes tasks by compressed bytes, which can be a small fraction of the memory a sort needs.
    """
    n_tasks = get_task_count(df, size, size_per_task)
    return (
        [n_tasks] if n_tasks > df.sparkSession.sparkContext.defaultParallelism else []
    )


def get_task_count_by_bytes(table: DataFrame) -> list[int]:
    """Return ``get_task_count_if_large`` for data derived from the stored text of a table."""
    return get_task_count_if_large(table, estimate_input_size(table)[1], BYTES_PER_TASK)


def _estimate_files_and_tasks(df: DataFrame) -> tuple[int, int]:
    n_files, n_bytes = estimate_input_size(df)
    return n_files, min(
        df.sparkSession.sparkContext.defaultParallelism, n_bytes // MIN_BYTES_PER_TASK
    )


def salted_join(
    probes: DataFrame, entries: DataFrame, keys: Sequence[str], probe_id: Sequence[str]
) -> DataFrame:
    """Inner join narrow probes with a much larger set of entries, where a key may be skewed on both sides.

    Adaptive execution splits partitions by input size, so it misses a key whose two modest sides multiply into a
    large output. Salting bounds the output per entry, leaving it to handle only keys with very many entries.
    """
    salted_probes, replicated_entries = _salt_hot_keys(probes, entries, keys, probe_id)
    return (
        salted_probes.hint("shuffle_hash")
        .join(replicated_entries, [*keys, "salt"])
        .drop("salt")
    )


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    largest_group: int | None,
    how: str = "inner",
) -> DataFrame:
    """Run an 'inner' or 'left' join, salted if ``largest_group``, the maximum rows per key, is large or unknown.

    Adaptive execution cannot split a hot key when the join directly follows an aggregation or window.
    """
    if largest_group is not None and largest_group <= MAX_UNSPLIT_ROWS:
        return rows.join(lookup_df, list(keys), how)
    salted_rows, replicated_lookup = _salt_hot_keys(rows, lookup_df, keys, rows.columns)
    return salted_rows.join(replicated_lookup, [*keys, "salt"], how).drop("salt")


def broadcast_or_salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    n_lookup_rows: int,
    how: str = "inner",
) -> DataFrame:
    """Run an 'inner' or 'left' join with at most ``n_lookup_rows`` narrow rows: broadcast if small, else salted."""
    if n_lookup_rows <= BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup_df), list(keys), how)
    return lookup_join(rows, lookup_df, keys, None, how)


def salt_expr(rows: DataFrame, column: str) -> Sql:
    """Return an expression that hashes a column's values into as many buckets as there are shuffle partitions."""
    return f"pmod(hash({identifier(column)}), {int(rows.sparkSession.conf.get('spark.sql.shuffle.partitions'))})"


def _salt_hot_keys(
    probes: DataFrame, entries: DataFrame, keys: Sequence[str], probe_id: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add ``salt`` to both sides: a hot key's probes are hashed by ``probe_id`` and its entries replicated per salt."""
    hot_keys = F.broadcast(
        probes.groupBy(*keys)
        .agg(F.expr(f"int(ceil(count(*) / {PROBES_PER_SALT})) AS n_salts"))
        .where("n_salts > 1")
        .orderBy(F.desc("n_salts"), *keys)
        .limit(MAX_HOT_KEYS)
    )
    max_salts = 4 * int(probes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_salts = f"least(coalesce(n_salts, 1), {max_salts})"
    salted_probes = probes.join(hot_keys, list(keys), "left").selectExpr(
        "* EXCEPT (n_salts)",
        f"pmod(hash({', '.join(map(identifier, probe_id))}), {n_salts}) AS salt",
    )
    replicated_entries = entries.join(hot_keys, list(keys), "left").selectExpr(
        "* EXCEPT (n_salts)", f"explode(sequence(0, {n_salts} - 1)) AS salt"
    )
    return salted_probes, replicated_entries
