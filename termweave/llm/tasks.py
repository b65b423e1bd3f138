"""Shared utilities for corpus operators: shipping code to executors, Arrow helpers, and materialization."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from threading import Lock
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

import termweave
from termweave.functions.sql import Sql, identifier
from termweave.sources.files import FileSystemClient
from termweave.sources.workspace import materialize_with_metrics, resolve_output_dir

Batches = Iterator[pa.RecordBatch]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_distribution_lock = Lock()
_distributed_app_ids: set[str] = set()


def distribute_library(spark: SparkSession) -> None:
    """Ship this library to the Python workers, once per Spark application."""
    with _distribution_lock:
        if spark.sparkContext.applicationId in _distributed_app_ids:
            return
        staging_dir = resolve_output_dir(spark, None)
        fs = FileSystemClient(spark, staging_dir)
        fs.discard_at_exit(staging_dir)
        spark.sparkContext.addPyFile(
            fs.create(
                f"{staging_dir}/{Path(staging_dir).name}.zip", _build_library_zip()
            )
        )
        _distributed_app_ids.add(spark.sparkContext.applicationId)


def _build_library_zip() -> bytes:
    package_dir = Path(termweave.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source_path in package_dir.rglob("*.py"):
            archive.write(source_path, source_path.relative_to(package_dir.parent))
    return buffer.getvalue()


def map_in_arrow(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Call ``mapInArrow`` after ensuring this library is importable on the workers."""
    distribute_library(rows.sparkSession)
    return rows.mapInArrow(func, schema)


def settle(rows: DataFrame, **aggregates: Sql) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame to shared storage, collect metrics, and clean up its upstream shuffle files.

    The metrics are ``n_rows`` and the given aggregates. Without the cleanup, Spark keeps the shuffle files,
    often a full copy of the corpus, until its next garbage collection.
    """
    conf = rows.sparkSession.conf
    cleanup_was_disabled = conf.get(_SHUFFLE_CLEANUP_CONF) == "false"
    if cleanup_was_disabled:
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize_with_metrics(rows, n_rows="count(*)", **aggregates)
    finally:
        if cleanup_was_disabled:
            conf.set(_SHUFFLE_CLEANUP_CONF, "false")


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, for stages too compute-intensive to coalesce by data size."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def utf8_bytes(text_col: str) -> Sql:
    """Return a SQL expression that casts a text column to UTF-8 bytes, treating null as empty."""
    return f"CAST(coalesce({identifier(text_col)}, '') AS binary)"


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array (the inverse of ``flatten_binary_array``); ``offsets`` count elements of ``data``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the end offset of the last value."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def iter_bounded_slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices of values totaling at most ``max_size`` elements; a larger value gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Rebatch input sorted by ``key`` so that no group is split across batches."""
    buffered = None
    for batch in batches:
        buffered = batch if buffered is None else pa.concat_batches([buffered, batch])
        keys = buffered[key].to_numpy()
        if len(keys) and (last_group_start := int(np.searchsorted(keys, keys[-1]))):
            yield buffered.slice(0, last_group_start)
            buffered = buffered.slice(last_group_start)
    if buffered is not None and len(buffered):
        yield buffered
