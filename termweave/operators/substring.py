"""Literal substring matching, the baseline against which ranked search is compared."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions.sql import identifier, string
from termweave.functions.text import lowered, trim_whitespace
from termweave.operators.joins import broadcast_or_salted_join, salted_join, spread

# Up to this many distinct queries are matched in a single table scan, like the patterns of a LIKE ANY.
MAX_SCANNED_NEEDLES = 300
_NGRAM_LENGTH = 4


def find_substring_matches(
    queries: DataFrame, table: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Join each query to the rows that contain its trimmed ``query_text`` in one of ``columns``.

    Matching is case-insensitive but otherwise exact. Returns the query's columns, the key and ``first_column``.
    """
    normalized_queries = queries.selectExpr(
        "*", f"lower({trim_whitespace('query_text')}) AS needle"
    ).where("needle != ''")
    needles = normalized_queries.select("needle").distinct()
    aliases = [f"part_{i}" for i in range(len(columns))]
    rows = (
        spread(table, key)
        .selectExpr(
            identifier(key),
            *(
                f"{lowered(identifier(c))} AS {alias}"
                for c, alias in zip(columns, aliases)
            ),
        )
        .selectExpr("*", f"concat({', '.join(aliases)}) AS haystack")
    )
    collected = [row.needle for row in needles.limit(MAX_SCANNED_NEEDLES + 1).collect()]
    candidates = (
        _match_by_scan(rows, collected)
        if len(collected) <= MAX_SCANNED_NEEDLES
        else _match_by_ngram_join(rows, needles, key)
    )
    when_clauses = " ".join(
        f"WHEN contains({alias}, needle) THEN {string(c)}"
        for c, alias in zip(columns, aliases)
    )
    matches = candidates.selectExpr(
        "needle", identifier(key), f"CASE {when_clauses} END AS first_column"
    )
    joined = broadcast_or_salted_join(
        matches.where("first_column IS NOT NULL"),
        normalized_queries,
        ["needle"],
        normalized_queries.count(),
    )
    return joined.select(
        *map(identifier, queries.columns), identifier(key), "first_column"
    )


def _match_by_scan(rows: DataFrame, needles: list[str]) -> DataFrame:
    matched_needles = F.filter(
        F.lit(needles).cast("array<string>"),
        lambda needle: F.contains("haystack", needle),
    )
    return rows.withColumn("needle", F.explode(matched_needles))


def _match_by_ngram_join(rows: DataFrame, needles: DataFrame, key: str) -> DataFrame:
    """Find candidates by joining on each needle's trailing 4-gram, or on its last character if it is shorter."""
    ngrams_expr = f"regexp_extract_all(haystack, '(?s)(?=(.{{{_NGRAM_LENGTH}}})).', 1)"
    grams = rows.selectExpr(
        identifier(key),
        f"explode(array_distinct(concat({ngrams_expr}, split(haystack, '')))) AS gram",
    )
    suffix_length = f"if(length(needle) < {_NGRAM_LENGTH}, 1, {_NGRAM_LENGTH})"
    probes = needles.selectExpr("needle", f"right(needle, {suffix_length}) AS gram")
    return salted_join(probes, grams, ["gram"], ["needle"]).join(rows, key)
