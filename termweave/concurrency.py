"""Helpers for submitting independent Spark jobs concurrently, so that query planning overlaps with execution."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from itertools import batched
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

Item = TypeVar("Item")
Outcome = TypeVar("Outcome")

MAX_CONCURRENT_JOBS = 5
DEFINITION_BATCH_SIZE = 100


def map_concurrently(
    spark: SparkSession, items: Iterable[Item], func: Callable[[Item], Outcome]
) -> list[Outcome]:
    """Apply ``func`` to each item in a thread pool, inheriting the caller's job group and scratch scope."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently and return their results in order."""
    return map_concurrently(spark, jobs, lambda job: job())


def map_rows_concurrently(
    definitions: DataFrame, func: Callable[[Row], Outcome]
) -> list[Outcome]:
    """Apply ``map_concurrently`` to definition rows that each need their own query plan, fetching them in batches."""
    batches = batched(definitions.toLocalIterator(), DEFINITION_BATCH_SIZE)
    return [
        result
        for batch in batches
        for result in map_concurrently(definitions.sparkSession, batch, func)
    ]
