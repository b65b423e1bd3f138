"""Exact deduplication by deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, which are sorted to assign each distinct block an integer ID (the
``name`` column). Adjacent IDs are then paired and encoded in the same way until each document has a single
ID. Equal IDs imply equal bytes, so duplicate detection does not rely on hash equality.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termweave.functions.sql import identifier
from termweave.llm.tasks import Batches, map_in_arrow, settle, utf8_bytes
from termweave.operators.joins import broadcast_if_few, lookup_join

# Rows are keyed by id; ``variant`` only disambiguates different texts that share an id.
_ROW_KEY_COLUMNS = ["id", "variant"]
_IDENTITY_COLUMNS = ["level", "name"]
_UNPAIRED_SENTINEL = -1
# A content ID is the sort partition ID followed by this many bits for the rank within that partition.
_RANK_BITS = 36


def find_exact_duplicates(
    docs_df: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = 2048,
) -> DataFrame:
    """Group documents with identical texts and keep the one with the largest id.

    Returns each row's id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, which lets other
    systems identify the text; other columns are ignored. Null texts are treated as empty, and all empty
    texts form one group. Rows with a null id are dropped. Duplicate rows each count towards the group
    size and get the same result. The number of passes is logarithmic in the length of the longest text,
    and passes after the first shuffle only IDs. Empty input produces an empty result.
    """
    texts_df = docs_df.selectExpr(
        f"{identifier(id_col)} AS id", f"{utf8_bytes(text_col)} AS bytes"
    ).where("id IS NOT NULL")
    texts_df = texts_df.withColumn("variant", F.xxhash64("bytes"))
    digests_df = texts_df.select(
        *_ROW_KEY_COLUMNS, F.sha2("bytes", 256).alias("text_sha256")
    )
    members_df, _ = settle(
        digests_df.join(assign_content_ids(texts_df, block_bytes), _ROW_KEY_COLUMNS)
    )
    groups_df, metrics = settle(
        members_df.groupBy(*_IDENTITY_COLUMNS).agg(
            F.max("id").alias("keep_id"), F.count("*").alias("group_size")
        ),
        largest_group="coalesce(max(group_size), 0)",
    )
    return lookup_join(
        members_df, groups_df, _IDENTITY_COLUMNS, metrics["largest_group"]
    ).selectExpr(
        f"id AS {identifier(id_col)}",
        "keep_id",
        "group_size",
        "id = keep_id AS kept",
        "text_sha256",
    )


def assign_content_ids(texts_df: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each (``id``, ``variant``) a (``level``, ``name``) key that matches if and only if ``bytes`` match."""
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive")
    n_blocks = (
        f"greatest(int((length(bytes) + {block_bytes - 1}L) DIV {block_bytes}), 1)"
    )
    block_sql = f"substring(bytes, position * {block_bytes} + 1, {block_bytes})"
    parts_df = texts_df.selectExpr(
        *_ROW_KEY_COLUMNS,
        "bytes",
        f"{n_blocks} AS n_parts",
        f"explode(sequence(0, {n_blocks} - 1)) AS position",
    ).selectExpr(*_ROW_KEY_COLUMNS, "n_parts", "position", f"{block_sql} AS block")
    content_cols, level_dfs = ["block"], []
    while True:
        encoded_df, max_parts = _dictionary_encode(parts_df, content_cols)
        level_dfs.append(
            encoded_df.where("n_parts = 1").select(
                *_ROW_KEY_COLUMNS, F.lit(len(level_dfs)).alias("level"), "name"
            )
        )
        if max_parts <= 1:
            return reduce(DataFrame.union, level_dfs).distinct()
        parts_df = _pair_adjacent_blocks(encoded_df.where("n_parts > 1"))
        content_cols = ["left", "right"]


def _pair_adjacent_blocks(encoded_df: DataFrame) -> DataFrame:
    pair_keys = F.expr("int((n_parts + 1) DIV 2) AS n_parts"), F.expr(
        "int(position DIV 2) AS position"
    )
    return encoded_df.groupBy(*_ROW_KEY_COLUMNS, *pair_keys).agg(
        F.expr(f"max(if(position % 2 = 0, name, {_UNPAIRED_SENTINEL})) AS left"),
        F.expr(f"max(if(position % 2 = 1, name, {_UNPAIRED_SENTINEL})) AS right"),
    )


def _dictionary_encode(
    parts_df: DataFrame, content_cols: list[str]
) -> tuple[DataFrame, int]:
    """Replace ``content_cols`` with an integer ID, ``name``, based on the value's first position in sort order.

    Rows are range-partitioned by a short sort key, document id and position, so a skewed value is spread
    over several partitions. Each partition assigns IDs locally. Only values with a partition's first or last
    key can also occur in another partition; these boundary values are reconciled afterwards to their minimum
    ID. Also returns the maximum ``n_parts``.
    """
    position_cols = [*_ROW_KEY_COLUMNS, "n_parts", "position"]
    sorted_df = (
        parts_df.withColumn("key", _sort_key(content_cols))
        .repartitionByRange("key", "id", "position")
        .sortWithinPartitions("key", *content_cols)
        .select(
            *position_cols,
            *content_cols,
            "key",
            F.expr(f"shiftleft(bigint(spark_partition_id()), {_RANK_BITS}) AS name"),
        )
    )

    def encode_partition(batches: Batches) -> Batches:
        return _assign_local_ids(batches, content_cols)

    schema = f"{sorted_df.drop('key').schema.toNullable().toDDL()}, is_edge boolean"
    encoded_df, metrics = settle(
        map_in_arrow(sorted_df, encode_partition, schema),
        most_parts="coalesce(max(n_parts), 0)",
        n_edges="count_if(is_edge)",
    )
    min_ids_df = encoded_df.where("is_edge").select(
        "name", F.min("name").over(Window.partitionBy(*content_cols)).alias("lowest")
    )
    merged_df = encoded_df.where("NOT is_edge").join(
        broadcast_if_few(min_ids_df, metrics["n_edges"]), "name", "left"
    )
    return (
        merged_df.select(*position_cols, F.coalesce("lowest", "name").alias("name")),
        metrics["most_parts"],
    )


def _sort_key(content_cols: list[str]) -> Column:
    return F.xxhash64(*content_cols)


def _assign_local_ids(batches: Batches, content_cols: list[str]) -> Batches:
    """Add each sorted row's dense rank to ``name`` and null out its content columns.

    Afterwards, emit each distinct partition-boundary value once, with its content intact and ``is_edge`` set.
    """
    last_row, first_key, boundary_batches = None, None, []
    for batch in batches:
        is_new = np.zeros(len(batch), bool)
        for column in content_cols:
            values = batch[column]
            is_new[1:] |= pc.not_equal(values[1:], values[:-1]).to_numpy(
                zero_copy_only=False
            )
            is_new[0] |= last_row is None or values[0] != last_row[column][0]
        local_ids = (
            np.cumsum(is_new)
            + (batch if last_row is None else last_row)["name"][0].as_py()
        )
        batch = batch.drop_columns("name").append_column("name", pa.array(local_ids))
        first_key = batch["key"][0] if last_row is None else first_key
        last_row = batch.take([len(batch) - 1])
        boundary_keys = pa.array([first_key, last_row["key"][0]])
        candidates = [
            *boundary_batches,
            batch.filter(pc.and_(pc.is_in(batch["key"], boundary_keys), is_new)),
        ]
        boundary_batches = [
            pa.concat_batches(
                [
                    rows.filter(pc.is_in(rows["key"], boundary_keys))
                    for rows in candidates
                ]
            )
        ]
        yield _build_flagged_batch(batch, is_edge=False, blanked=content_cols)
    yield from (
        _build_flagged_batch(rows, is_edge=True, blanked=[])
        for rows in boundary_batches
    )


def _build_flagged_batch(
    batch: pa.RecordBatch, is_edge: bool, blanked: list[str]
) -> pa.RecordBatch:
    columns = {name: batch[name] for name in batch.column_names if name != "key"}
    null_columns = {name: pa.nulls(len(batch), batch[name].type) for name in blanked}
    return pa.record_batch(
        columns | null_columns | {"is_edge": np.full(len(batch), is_edge)}
    )
