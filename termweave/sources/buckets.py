"""Bucketed Parquet I/O. Spark keeps bucketing metadata in its catalog, so reads and writes use a temporary table."""

import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from termweave.functions.sql import string
from termweave.operators import parcels


def write_buckets(
    rows: DataFrame,
    folder: str,
    keys: Sequence[str],
    n_buckets: int,
    n_rows: int = 0,
    **options: str,
) -> None:
    """Write one file per bucket, sorted by ``keys``. If ``n_rows`` is large, pack rows into batches for the shuffle."""
    should_pack = n_rows >= parcels.MIN_PACKED_ENTRIES and parcels.can_pack(
        rows, n_buckets
    )
    partitioned_df = (
        parcels.partition_by_hash(rows, n_buckets, keys)
        if should_pack
        else rows.repartition(n_buckets, *keys)
    )
    with _temporary_external_table(rows.sparkSession) as table_name:
        writer = partitioned_df.write.bucketBy(n_buckets, *keys).sortBy(*keys)
        writer.saveAsTable(table_name, format="parquet", path=folder, **options)


def read_bucketed(
    spark: SparkSession, folder: str, schema: str, keys: Sequence[str], n_buckets: int
) -> DataFrame:
    """Read the output of ``write_buckets`` as a bucketed table, so a join on exactly ``keys`` does not shuffle it."""
    with _temporary_external_table(spark) as table_name:
        bucket_spec = f"CLUSTERED BY ({', '.join(keys)}) INTO {n_buckets} BUCKETS"
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_spec} LOCATION {string(folder)}"
        )
        return spark.table(table_name)


def get_bucket_file_patterns(folder: str, buckets: Collection[int]) -> list[str]:
    """Return a list with one glob for the files of the given non-empty buckets, or an empty list if none are given."""
    return (
        [f"{folder}/*_{{{','.join(f'{bucket:05d}' for bucket in buckets)}}}.c*.parquet"]
        if buckets
        else []
    )


@contextmanager
def _temporary_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop it on exit. Its files and DataFrames remain usable."""
    table_name = f"spark_catalog.default.termweave_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
