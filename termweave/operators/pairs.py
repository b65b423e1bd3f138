"""Aggregate the index entries matched by searches (see ``term_lookup``) into (search, row) pairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.functions.matching import matches
from termweave.functions.ranking import term_value
from termweave.functions.sql import Sql, identifier, let
from termweave.operators.batch import MAX_PROBE_TERMS_PER_GROUP, QueryBatch
from termweave.operators.index import Index
from termweave.operators.joins import salt_expr, salted_join, get_task_count_if_large
from termweave.operators.probes import TRUTH_TABLE_ROW, RANK_CONTRIBUTION

_PAIR_KEYS = ("search_no", "row_key", "share", "depth")
# Searches that need at most this many results are never joined to pairs known to rank beyond this depth.
MAX_SHALLOW_DEPTH = 64
# Number of joined (entry, probe) rows that one task can sort in memory.
MEETINGS_PER_TASK = 300_000


def candidate_pairs(
    index: Index, met: DataFrame, weights: Sequence[float] | None = None, n_met: int = 0
) -> DataFrame:
    """Return ``search_no``, ``row_key``, ``share`` and ``depth`` for every pair that may match.

    ``is_certain`` marks confirmed matches. For those, ``n_found`` counts the row's terms that contribute to
    the rank and, with ``weights``, ``frequency`` is the rank unless the search is ``conjunctive``. If
    ``may_complete`` is false, the row has no term that starts with the prefix and is longer than it.
    ``n_met`` is an upper bound on the row count of ``met``, the entries joined to their probes.
    """
    scored = _with_entry_scores(index, met, weights)
    return _aggregate_per_pair(
        scored, n_met, ["is_certain", "conjunctive"], ["count_if(part > 0) AS n_found"]
    )


def tested_pairs(
    index: Index, met: DataFrame, weights: Sequence[float] | None, n_met: int = 0
) -> DataFrame:
    """Like ``candidate_pairs``, but also check term positions if the search has few enough terms.

    This confirms phrase matches too. With ``weights``, a conjunctive search also gets ``lists``, one
    occurrence list per term.
    """
    affects_rank = (
        "is_complete AND conjunctive AND own_part > 0" if weights else "false"
    )
    slotted = _with_entry_scores(index, met, weights).selectExpr(
        "*",
        "xxhash64(search_no, row_key) AS sort_prefix",
        f"if(term = wanted, variable, {MAX_PROBE_TERMS_PER_GROUP}) AS slot",
        f"if(form IS NOT NULL OR {affects_rank}, struct(term, occurrences, {affects_rank} AS ranks), NULL) AS entry",
    )
    # One slot per probe term, plus a final slot for any completion of the prefix.
    slot_columns = [f"found_{slot}" for slot in range(MAX_PROBE_TERMS_PER_GROUP + 1)]
    slot_aggregates = [
        f"min(if(slot = {slot}, entry, NULL)) AS {name}"
        for slot, name in enumerate(slot_columns)
    ]
    pairs = _aggregate_per_pair(
        slotted, n_met, ["sort_prefix", "is_complete", "form"], slot_aggregates
    )
    entries = f"transform(array_compact(array({', '.join(slot_columns)})), it -> struct(it.term AS a, it.occurrences AS b))"
    is_match = let(
        {"search_vector": f"map_from_entries(array_distinct({entries}))"},
        matches("form"),
    )
    occurrence_lists = ", ".join(
        f"if({name}.ranks, {name}.occurrences, array())" for name in slot_columns[:-1]
    )
    return pairs.where(f"form IS NULL OR {is_match}").selectExpr(
        *_PAIR_KEYS,
        "is_complete AS is_certain",
        "may_complete",
        "frequency",
        f"array_remove(array({occurrence_lists}), array()) AS lists",
    )


def accepted(
    pairs: DataFrame,
    index: Index,
    batch: QueryBatch,
    accept: Column | Sql,
    always: Sql | None = None,
) -> DataFrame:
    """Fan out each pair of ``batch.by_text`` to the searches with the same text whose filter accepts its row.

    Each row is joined once per text, and only the columns the filter reads are carried along. ``always`` is a
    predicate for rows that pass every filter. If it is given, pairs must have a ``score`` (null if not yet
    known), and searches that need no total count skip pairs outranked by at least ``depth`` such rows.
    """
    search_columns = [
        column for column in ("search_no", "depth") if column in pairs.columns
    ]
    options = (f"identity.{identifier(option)}" for option in batch.options)
    searches = batch.searches.selectExpr(
        f"{batch.text_no} AS _text_no",
        f"struct({', '.join(search_columns)}) AS _asker",
        "if(is_counted, NULL, depth) AS _n_needed",
        *options,
    )
    hits = pairs.selectExpr("search_no AS _text_no", "row_key", "struct(*) AS hit")
    hit_rows = hits.join(index.keyed_rows("*"), "row_key")
    join_keys = ["_text_no"]
    is_needed = "true"
    if always:
        window_spec = "ORDER BY hit.score DESC NULLS LAST, hit.row_key ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        n_preceding = f"if(hit.score IS NULL, 0, count_if({always}) OVER (PARTITION BY _text_no {window_spec})) AS _n_ahead"
        hit_rows = hit_rows.selectExpr("*", n_preceding).selectExpr(
            "*", f"_n_ahead >= {MAX_SHALLOW_DEPTH} AS _is_deep"
        )
        tiers = (
            f"if(_n_needed <= {MAX_SHALLOW_DEPTH}, array(false), array(false, true))"
        )
        searches = searches.selectExpr("*", f"explode({tiers}) AS _is_deep")
        join_keys = [*join_keys, "_is_deep"]
        is_needed = "(_n_ahead >= _n_needed) IS NOT TRUE"
    if batch.is_small:
        joined = hit_rows.join(F.broadcast(searches), join_keys)
    else:
        joined = salted_join(searches, hit_rows, join_keys, ["_asker"])
    hit_columns = (
        f"hit.{name}" for name in pairs.columns if name not in search_columns
    )
    return joined.where(is_needed).where(accept).selectExpr("_asker.*", *hit_columns)


def _with_entry_scores(
    index: Index, met: DataFrame, weights: Sequence[float] | None
) -> DataFrame:
    score = (
        f"if(conjunctive OR {RANK_CONTRIBUTION} = 0, 0D, {term_value('occurrences', weights)} * {RANK_CONTRIBUTION})"
        if weights
        else "0D"
    )
    return index.admitted(met).selectExpr(
        "*",
        f"{salt_expr(index.rows, 'row_key')} AS share",
        f"{RANK_CONTRIBUTION} AS part",
        f"{score} AS value",
        f"{TRUTH_TABLE_ROW} AS line",
        "term != wanted OR prefix_is_unnamed AS may_complete",
    )


def _aggregate_per_pair(
    met: DataFrame, n_met: int, constant_columns: list[str], aggregates: list[Sql]
) -> DataFrame:
    """Aggregate entries per (search, row) pair and keep the pairs that satisfy the truth table.

    Partitions by search and salt (``share``), so ranking and limiting need no further shuffle.
    """
    base_aggregates = [
        "bit_or(line) AS line",
        "bool_or(may_complete) AS may_complete",
        "sum(value) AS frequency",
    ]
    n_tasks = get_task_count_if_large(met, n_met, MEETINGS_PER_TASK)
    grouped = met.repartition(*n_tasks, "search_no", "share").groupBy(
        *constant_columns, *_PAIR_KEYS, "truth"
    )
    return (
        grouped.agg(*map(F.expr, base_aggregates + aggregates))
        .where("getbit(truth, line) = 1")
        .drop("truth", "line")
    )
