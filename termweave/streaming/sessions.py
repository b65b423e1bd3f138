"""Skew-tolerant sessionization of activity intervals, even for continuously active visitors."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions.sql import Sql

_TIME_BUCKET_SECONDS = 3600


def merge_sessions(
    intervals: DataFrame,
    key_cols: Sequence[str],
    gap_seconds: int,
    aggregations: Mapping[str, str],
) -> DataFrame:
    """Merge each key's intervals (``started_at``, ``ended_at``) that are at most ``gap_seconds`` apart.

    An interval is a single event or an existing session. ``aggregations`` maps the other columns to their
    aggregate functions. Intervals are first merged within hourly buckets, and only sessions at a bucket
    boundary are merged again by key, so no single task holds all events of a hot key.
    """
    first_bucket = _time_bucket("started_at")
    last_bucket = _time_bucket(f"ended_at + INTERVAL {gap_seconds} SECONDS")
    first_bucket_values = (
        f"if(slot = {first_bucket}, {name}, NULL) AS {name}" for name in aggregations
    )
    bucketed = intervals.selectExpr(
        "*", f"explode(sequence({first_bucket}, {last_bucket})) AS slot"
    ).selectExpr(*key_cols, "slot", "started_at", "ended_at", *first_bucket_values)
    hourly = _merged(bucketed, [*key_cols, "slot"], gap_seconds, aggregations).drop(
        "slot"
    )
    spans_buckets = f"{first_bucket} != {last_bucket}"
    return hourly.where(f"NOT {spans_buckets}").unionByName(
        _merged(hourly.where(spans_buckets), key_cols, gap_seconds, aggregations)
    )


def _time_bucket(timestamp: Sql) -> Sql:
    return (
        f"(bigint({timestamp} - TIMESTAMP_NTZ '1970-01-01') div {_TIME_BUCKET_SECONDS})"
    )


def _merged(
    intervals: DataFrame,
    group_cols: Sequence[str],
    gap_seconds: int,
    aggregations: Mapping[str, str],
) -> DataFrame:
    seconds = f"CAST(ended_at - started_at AS decimal(17, 6)) + {gap_seconds}"
    return (
        intervals.groupBy(
            *group_cols,
            F.session_window(
                "started_at", F.expr(f"make_interval(0, 0, 0, 0, 0, 0, {seconds})")
            ),
        )
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(
                F.expr(f"{func}({name}) AS {name}")
                for name, func in aggregations.items()
            ),
        )
        .drop("session_window")
    )
