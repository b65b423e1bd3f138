"""Build the term index lookups (probes) for a batch of searches.

Each group of a query probes its three longest required terms, so a long query costs no more index
work than a short one. The probe terms and the prefix are the variables of a boolean formula whose
truth table fits in one long. A row sets one bit per variable it contains, and the resulting bitmask
indexes the truth table. Conditions the table cannot express, such as word order, are assumed true,
or are checked against the entries' positions if all of the query's terms are probed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame

from termweave.functions.query_forms import (
    matches_on_any_term,
    strip_prefix_marker,
    distinct_terms,
    is_prefix,
    get_prefix_term,
    drop_negated_clauses,
)
from termweave.functions.sql import Sql, let, mark_non_nullable, string, string_literals
from termweave.operators.batch import (
    IS_COMPLEX_QUERY,
    MAX_PROBE_TERMS_PER_GROUP,
    QueryBatch,
)
from termweave.operators.filters import build_pushdown_filter
from termweave.sources.workspace import materialize_with_metrics

# For a probe joined to a matching term: the truth table index bits it sets, and its weight in the frequency rank.
TRUTH_TABLE_ROW = "(completion_bits | if(term = wanted, bits, 0))"
RANK_CONTRIBUTION = "if(term = wanted, own_part, completion_part)"

# Probe terms beyond this count share variables, which allows more false positives. The prefix has its own variable.
_TERM_VARIABLES = 5
# The truth table of each individual variable, as a signed long.
_VARIABLE_TRUTH_TABLES = [
    f"{sum(1 << row for row in range(64) if row >> variable & 1) - 2**64}L"
    for variable in range(6)
]
# The join key (``head``) is a term's first this many characters. A shorter query prefix uses a key ending in '*':
# the whole prefix if the probes are collected to the driver, and otherwise the prefix truncated to the longest
# default length that fits. In the latter case every term is emitted under each default length.
_TERM_PREFIX_LENGTH = 6
_DEFAULT_PREFIX_LENGTHS = (1, 3)


@dataclass(frozen=True)
class Probes:
    """The probes of a batch: ``rows`` has one row per search and probe term, ``n_rows`` in total.

    If ``batch.is_listed``, the rows are also collected to the driver in ``listed``.
    """

    batch: QueryBatch
    rows: DataFrame
    n_rows: int
    listed: pa.Table | None

    @classmethod
    def of(cls, batch: QueryBatch, form: Sql) -> Probes:
        """Materialize the probes for a query form, keeping their expressions out of downstream query plans."""
        rows = _build_probe_rows(batch, form)
        if batch.is_listed:
            collected = rows.toArrow()
            return cls(
                batch,
                rows.sparkSession.createDataFrame(collected, rows.schema),
                len(collected),
                collected,
            )
        rows, metrics = materialize_with_metrics(rows, n_rows="count(*)")
        return cls(batch, rows, metrics["n_rows"], None)

    @cached_property
    def words(self) -> list[str] | None:
        """The sorted distinct probe terms and prefixes, or None if the batch is too large to broadcast."""
        if not self.batch.is_small:
            return None
        collected = (
            self.rows.select("wanted").distinct().toArrow()
            if self.listed is None
            else self.listed
        )
        return sorted(set(collected["wanted"].to_pylist()))

    def on_their_pages(self, sorted_rows: DataFrame) -> DataFrame:
        """Apply pushdown filters to rows stored in term order, so a tiny batch reads only the pages it needs."""
        if not (self.batch.is_tiny and self.batch.is_listed):
            return sorted_rows
        for key in set(self.batch.scope_keys).intersection(sorted_rows.columns):
            sorted_rows = sorted_rows.where(
                build_pushdown_filter(key, self.listed[key].to_pylist())
            )
        predicates = (
            f"startswith(term, {string(word)})" if word else "term = ''"
            for word in self.words
        )
        return sorted_rows.where(" OR ".join(predicates) or "false")

    def offered(self, term_rows: DataFrame) -> DataFrame:
        """Keep the rows whose ``term`` may match a probe, exploded to one row per candidate join key (``head``)."""
        key_conditions = (
            _all_term_prefixes()
            if self.listed is None
            else _requested_term_prefixes(set(self.listed["head"].to_pylist()))
        )
        key_exprs = ", ".join(
            f"if({condition}, {join_key}, NULL)"
            for join_key, condition in key_conditions.items()
        )
        candidates = term_rows.where(" OR ".join(key_conditions.values()))
        return candidates.selectExpr("*", f"explode(array({key_exprs})) AS head").where(
            "head IS NOT NULL"
        )

    def meet(self, term_rows: DataFrame) -> DataFrame:
        """Join each row to every probe that matches its ``term`` and any scope keys the row has."""
        joined = self.batch.look_up(
            self.offered(term_rows), self.rows, "head", n_probes=self.n_rows
        )
        return joined.where(
            "if(completion_bits = 0, term = wanted, startswith(term, wanted))"
        )


def _select_probe_terms(form: Sql) -> Sql:
    """Select all terms of a short form, including negated ones, or else each group's longest required terms."""
    by_length = f"""sort_array(transform(
        {distinct_terms("array(clauses)")}, word -> named_struct('length', length(word), 'word', word)), false).word"""
    longest = f"flatten(transform({drop_negated_clauses(form)}, clauses -> slice({by_length}, 1, {MAX_PROBE_TERMS_PER_GROUP})))"
    probe_terms = f"if(size(every) <= {MAX_PROBE_TERMS_PER_GROUP}, every, array_distinct({longest}))"
    return let({"every": distinct_terms(form)}, probe_terms)


def _build_truth_table(form: Sql, probe_terms: Sql) -> Sql:
    """Evaluate a form for all truth table rows at once using bitwise operators; -1 is true in every row."""
    *term_tables, prefix_table = _VARIABLE_TRUTH_TABLES
    word_table = let(
        {
            "number": f"int(array_position({probe_terms}, {strip_prefix_marker('word')}))"
        },
        f"""CASE WHEN number = 0 THEN -1L WHEN {is_prefix("word")} THEN {prefix_table}
            ELSE array({", ".join(term_tables)})[(number - 1) % {_TERM_VARIABLES}] END""",
    )
    can_exclude = f"present != -1 AND size(clause.terms) = 1 AND size({probe_terms}) <= {_TERM_VARIABLES}"
    clause_table = f"""aggregate(clause.terms, -1L, (so_far, word) -> so_far & {word_table},
        present -> CASE WHEN NOT clause.negated THEN present WHEN {can_exclude} THEN ~present ELSE -1L END)"""
    group_table = (
        f"aggregate(clauses, -1L, (required, clause) -> required & {clause_table})"
    )
    return mark_non_nullable(
        f"aggregate({form}, 0L, (possible, clauses) -> possible | {group_table})"
    )


def _superset_closure(truth_table: Sql) -> Sql:
    """Extend a truth table to be true for every superset of a satisfying set of variables.

    A true bit means that a row containing some subset of those terms could match.
    """
    with_variable = f"shiftleft(lines & ~array({', '.join(_VARIABLE_TRUTH_TABLES)})[v], shiftleft(1, v))"
    return mark_non_nullable(
        f"aggregate(sequence(0, {_TERM_VARIABLES}), {truth_table}, (lines, v) -> lines | {with_variable})"
    )


def _build_probe_rows(batch: QueryBatch, form: Sql) -> DataFrame:
    """Build one row per search and probe term.

    A search that can match without any probe term also probes the empty term, which every row contains.
    """
    prefix_lengths = (
        range(1, _TERM_PREFIX_LENGTH) if batch.is_listed else _DEFAULT_PREFIX_LENGTHS
    )
    wildcard_cases = " ".join(
        f"WHEN length(wanted) >= {n} THEN concat(substring(wanted, 1, {n}), '*')"
        for n in prefix_lengths[::-1]
    )
    join_key = f"""CASE WHEN NOT wanted <=> unfinished OR length(wanted) >= {_TERM_PREFIX_LENGTH}
        THEN substring(wanted, 1, {_TERM_PREFIX_LENGTH}) {wildcard_cases} END"""
    is_completion = "coalesce(wanted != prefix AND startswith(wanted, prefix), false)"
    is_certain = """size(named) = size(all_terms) AND (has_own_bits OR any_term)
        AND size(flatten(form)) = size(flatten(flatten(form).terms))"""
    bits = f"if(wanted = '', 0, shiftleft(1, int(array_position(named, wanted) - 1) % {_TERM_VARIABLES}))"
    completion_bits = f"if(wanted = unfinished, {1 << _TERM_VARIABLES}, 0)"
    return (
        batch.searches.selectExpr(
            "*", f"{form} AS form", f"{_select_probe_terms('form')} AS named"
        )
        .selectExpr(
            "*",
            f"{_build_truth_table('form', 'named')} AS truth",
            f"size(named) <= {_TERM_VARIABLES} AS has_own_bits",
            f"{matches_on_any_term('form')} AS any_term",
            f"{get_prefix_term('prefix_form')} AS unfinished",
        )
        .selectExpr(
            "*",
            f"{is_certain} AS is_certain",
            f"{_superset_closure('truth')} AS possible",
            "explode(if(getbit(truth, 0) = 1, array_append(named, ''), named)) AS wanted",
        )
        .selectExpr(
            "search_no",
            *batch.scope_of("identity."),
            "depth",
            "is_counted",
            "truth",
            "possible",
            "any_term",
            f"(is_certain AND NOT conjunctive) OR NOT {IS_COMPLEX_QUERY} AS is_complete",
            "is_certain",
            f"if(NOT is_certain AND NOT {IS_COMPLEX_QUERY}, form, NULL) AS form",
            "conjunctive",
            "wanted",
            "coalesce(NOT array_contains(named, unfinished), false) AS prefix_is_unnamed",
            f"{join_key} AS head",
            "int(array_position(named, wanted)) - 1 AS variable",
            f"{bits} AS bits",
            f"{completion_bits} AS completion_bits",
            f"has_own_bits AND getbit(possible, 63 - {bits} - {completion_bits}) = 0 AS is_required",
            f"if(array_contains(terms, wanted) AND NOT {is_completion}, 1 / size(terms), 0D) AS own_part",
            "if(wanted = prefix, 1 / size(terms), 0D) AS completion_part",
        )
    )


def _term_prefix(length: int) -> Sql:
    return f"substring(term, 1, {length})"


def _all_term_prefixes() -> dict[Sql, Sql]:
    """Map each join key expression for a term to the condition under which it applies."""
    return {_term_prefix(_TERM_PREFIX_LENGTH): "true"} | {
        f"{_term_prefix(n)} || '*'": f"length(term) >= {n}"
        for n in _DEFAULT_PREFIX_LENGTHS
    }


def _requested_term_prefixes(requested_keys: set[str]) -> dict[Sql, Sql]:
    """Map each join key expression for a term to a condition that checks whether the key was requested."""
    exact_keys = sorted(key for key in requested_keys | {""} if not key.endswith("*"))
    key_conditions = {
        _term_prefix(
            _TERM_PREFIX_LENGTH
        ): f"{_term_prefix(_TERM_PREFIX_LENGTH)} IN ({string_literals(exact_keys)})"
    }
    for length in range(1, _TERM_PREFIX_LENGTH):
        if prefixes := sorted(
            key[:-1]
            for key in requested_keys
            if key.endswith("*") and len(key) == length + 1
        ):
            key_conditions[f"{_term_prefix(length)} || '*'"] = (
                f"{_term_prefix(length)} IN ({string_literals(prefixes)})"
            )
    return key_conditions
