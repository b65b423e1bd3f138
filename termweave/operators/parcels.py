"""Repartition large DataFrames by shuffling compressed batches of rows.

A regular shuffle serializes rows individually, at several times their size in a columnar file. Here each task
packs the rows for each target partition into one Parquet blob (a *parcel*), and Spark shuffles the blobs.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

# Below this many index entries, or stored bytes of a table, packing is not worth the Python overhead.
MIN_PACKED_ENTRIES = 200_000
MIN_PACKED_BYTES = 4 * 2**20
# With more partitions than this, each blob would hold too few rows to compress well.
MAX_PARTITIONS = 4096
# Approximate number of bytes of rows that a task buffers before packing them.
BYTES_PER_STEP = 32 * 2**20

_SAMPLES_PER_PARTITION = 200
_PACKABLE_TYPES = (
    StringType(),
    BinaryType(),
    BooleanType(),
    DateType(),
    TimestampType(),
    TimestampNTZType(),
)


def can_pack(rows: DataFrame, n_partitions: int) -> bool:
    """Return whether the partition count is low enough for packing and every column round-trips losslessly."""
    column_types = (field.dataType for field in rows.schema)
    value_types = (
        dtype.elementType if isinstance(dtype, ArrayType) else dtype
        for dtype in column_types
    )
    is_supported = all(
        isinstance(dtype, NumericType) or dtype in _PACKABLE_TYPES
        for dtype in value_types
    )
    return is_supported and n_partitions <= MAX_PARTITIONS


def partition_by_hash(
    rows: DataFrame, n_partitions: int, keys: Sequence[str]
) -> DataFrame:
    """Hash-partition rows as ``repartition`` would, so each row's partition is also its bucket in a bucketed table."""
    return partition_by_range(
        rows, F.pmod(F.hash(*keys), F.lit(n_partitions)), range(1, n_partitions)
    )


def sample_range_bounds(
    rows: DataFrame, key: Column, n_rows: int, n_partitions: int
) -> list[int] | list[bytes]:
    """Estimate, by sampling, bounds that split the distinct keys of about ``n_rows`` rows into even ranges."""
    sample_modulus = max(1, n_rows // (_SAMPLES_PER_PARTITION * n_partitions))
    sample = rows.select(key.alias("key")).where(
        f"key IS NOT NULL AND pmod(xxhash64(key), {sample_modulus}) = 0"
    )
    sorted_keys = sorted(sample.distinct().toArrow()["key"].to_pylist())
    return sorted(
        {
            sorted_keys[len(sorted_keys) * i // n_partitions]
            for i in range(1, n_partitions)
            if sorted_keys
        }
    )


def partition_by_range(
    rows: DataFrame, key: Column, bounds: Sequence[int] | Sequence[bytes]
) -> DataFrame:
    """Range-partition rows by an integer or binary key.

    Each of the sorted ``bounds`` starts a new partition. Null keys go to the first partition.
    """
    flush_threshold = BYTES_PER_STEP
    split_points = np.array(
        bounds, object if bounds and isinstance(bounds[0], bytes) else np.int64
    )

    def to_parquet_bytes(table: pa.Table) -> bytes:
        sink = pa.BufferOutputStream()
        encodings = {
            field.name: "BYTE_STREAM_SPLIT"
            for field in table.schema
            if pa.types.is_integer(field.type)
        }
        write_options = {
            "use_dictionary": False,
            "write_statistics": False,
            "store_schema": False,
        }
        pq.write_table(
            table, sink, compression="zstd", column_encoding=encodings, **write_options
        )
        return sink.getvalue().to_pybytes()

    def serialize_by_partition(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        keys = table.column(0)
        partitions = np.zeros(len(table), np.int32)
        partitions[keys.is_valid().to_numpy()] = np.searchsorted(
            split_points, keys.drop_null().to_numpy(), "right"
        )
        order = np.argsort(partitions, kind="stable")
        table, (partition_ids, offsets) = table.remove_column(0).take(order), np.unique(
            partitions[order], return_index=True
        )
        blobs = [
            to_parquet_bytes(table[start:end])
            for start, end in pairwise([*offsets, len(table)])
        ]
        return pa.record_batch({"partition": partition_ids, "parcel": blobs})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered, n_bytes = [], 0
        for batch in filter(len, batches):
            buffered.append(batch)
            n_bytes += batch.nbytes
            if n_bytes >= flush_threshold:
                yield serialize_by_partition(buffered)
                buffered, n_bytes = [], 0
        if buffered:
            yield serialize_by_partition(buffered)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for blob in batch["parcel"]:
                yield from pq.ParquetFile(blob.as_buffer()).read(
                    use_threads=False
                ).to_batches()

    keyed_rows = rows.select(key, "*").toDF(
        *(f"_{i}" for i in range(len(rows.columns) + 1))
    )
    packed = keyed_rows.mapInArrow(pack, "partition int, parcel binary")
    return packed.repartitionById(len(bounds) + 1, "partition").mapInArrow(
        unpack, rows.schema.toNullable()
    )
