"""Intermediate tables in the cluster's shared checkpoint directory, ``spark.checkpoint.dir``.

Results that are read more than once are materialized there as Parquet. This truncates their lineage,
survives executor loss and provides exact sizes for choosing the next join strategy.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from termweave.functions.sql import Sql
from termweave.session import get_checkpoint_dir
from termweave.sources.files import FileSystemClient, unique_folder_path

_scoped_scratch_dir: ContextVar[str | None] = ContextVar("scoped_scratch", default=None)
_app_scratch_dirs: dict[str, str] = {}
_written_to: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def resolve_output_dir(spark: SparkSession, chosen: str | None) -> str:
    """Return a job's output directory: ``chosen`` if given, otherwise a new path in the checkpoint directory."""
    return (
        chosen.rstrip("/")
        if chosen
        else unique_folder_path(f"{get_checkpoint_dir(spark)}/termweave-output-")
    )


def new_scratch_path(spark: SparkSession) -> str:
    """Return a new path for intermediate data, which is deleted when its scope or the application ends."""
    parent = _scoped_scratch_dir.get()
    if parent is None:
        checkpoint_dir = get_checkpoint_dir(spark)
        if checkpoint_dir not in _app_scratch_dirs:
            folder = unique_folder_path(f"{checkpoint_dir}/termweave-scratch-")
            FileSystemClient(spark, checkpoint_dir).discard_at_exit(folder)
            _app_scratch_dirs[checkpoint_dir] = folder
        parent = _app_scratch_dirs[checkpoint_dir]
    return unique_folder_path(f"{parent}/")


@contextmanager
def gathered_scratch(spark: SparkSession) -> Iterator[Callable[[], None]]:
    """Write the block's intermediate tables under one folder, and yield a cleanup function that deletes it."""
    folder = new_scratch_path(spark)
    token = _scoped_scratch_dir.set(folder)
    try:
        yield lambda: FileSystemClient(spark, folder).discard(folder)
    finally:
        _scoped_scratch_dir.reset(token)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables written inside the block on exit."""
    with gathered_scratch(spark) as cleanup:
        try:
            yield
        finally:
            cleanup()


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to scratch storage and return a DataFrame that reads it back."""
    spark = frame.sparkSession
    path = new_scratch_path(spark)
    frame.write.parquet(path)
    table = spark.read.schema(frame.schema).parquet(path)
    _written_to[table] = path
    return table


def release(*tables: DataFrame) -> None:
    """Delete tables returned by ``materialize``, which must not be read again. Other DataFrames are ignored."""
    for table in tables:
        if path := _written_to.pop(table, None):
            FileSystemClient(table.sparkSession, path).discard(path)


def materialize_with_metrics(
    frame: DataFrame, **aggregates: Sql
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also compute ``aggregates`` as observed metrics during the write."""
    observation = Observation()
    metrics = [
        F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    ]
    return materialize(frame.observe(observation, *metrics)), observation.get
