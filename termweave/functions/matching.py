"""Expressions that match a query form against the term vector in a row's ``search_vector`` column."""

from termweave.functions.query_forms import strip_prefix_marker, is_prefix
from termweave.functions.sql import Sql, let
from termweave.functions.vectors import position

_MAX_SMALL_SUBVECTOR_TERMS = 4


def small_subvector(terms: Sql, needs_completions: Sql) -> Sql:
    """Restrict the term vector to a small set of distinct terms, mapping terms absent from the row to null.

    Map lookups are linear scans and run interpreted inside a lambda. Doing them here lets the full-vector
    scans use codegen and run only once. Returns the full vector if there are too many terms or if prefix
    completions may be needed.
    """
    lookups = ", ".join(
        f"search_vector[get({terms}, {i})]" for i in range(_MAX_SMALL_SUBVECTOR_TERMS)
    )
    subvector = f"map_from_arrays({terms}, slice(array({lookups}), 1, size({terms})))"
    return f"if({needs_completions} OR size({terms}) > {_MAX_SMALL_SUBVECTOR_TERMS}, search_vector, {subvector})"


def large_subvector(terms: Sql, prefix: Sql) -> Sql:
    """Restrict the term vector to ``terms`` and ``prefix`` completions if ``terms`` exceeds the ``small_subvector`` limit."""
    bindings = {
        "kept": f"array_union(array_intersect(map_keys(search_vector), {terms}), map_keys({completions(prefix)}))"
    }
    subvector = let(
        bindings,
        "map_from_arrays(kept, transform(kept, known -> search_vector[known]))",
    )
    return (
        f"if(size({terms}) > {_MAX_SMALL_SUBVECTOR_TERMS}, {subvector}, search_vector)"
    )


def completions(prefix: Sql) -> Sql:
    """Filter the term vector to the terms that start with ``prefix``."""
    matches_prefix = "startswith(known, stem) AND codes IS NOT NULL"
    return let(
        {"stem": prefix},
        f"map_filter(search_vector, (known, codes) -> {matches_prefix})",
    )


def occurrence_lists(terms: Sql, prefix: Sql) -> Sql:
    """Return an occurrence list for each of the row's terms that is in ``terms`` or starts with a non-null ``prefix``."""
    lookups = f"transform({terms}, word -> if(startswith(word, {prefix}), NULL, search_vector[word]))"
    exact_matches = f"filter({lookups}, codes -> codes IS NOT NULL)"
    return f"if({prefix} IS NULL, {exact_matches}, concat({exact_matches}, map_values({completions(prefix)})))"


def phrase_start_positions(terms: Sql) -> Sql:
    """Return the start positions at which ``terms`` occur consecutively in the row."""
    prefix_occurrences = (
        f"flatten(map_values({completions(strip_prefix_marker('word'))}))"
    )
    occurrences = f"if({is_prefix('word')}, {prefix_occurrences}, coalesce(search_vector[word], array()))"
    candidate_starts = f"if(word = '', NULL, transform({occurrences}, code -> {position('code')} - offset))"
    return f"""aggregate(
        transform({terms}, (word, offset) -> {candidate_starts}),
        CAST(NULL AS array<int>),
        (agreed, implied) -> coalesce(array_intersect(agreed, implied), agreed, implied))"""


def _group_matches(clauses: Sql) -> Sql:
    first_term = "clause.terms[0]"
    clause_occurs = f"""CASE
        WHEN size(clause.terms) > 1 THEN size({phrase_start_positions("clause.terms")}) > 0
        WHEN {is_prefix(first_term)} THEN search_vector[{strip_prefix_marker(first_term)}] IS NOT NULL OR size({completions(strip_prefix_marker(first_term))}) > 0
        ELSE search_vector[{first_term}] IS NOT NULL END"""
    return f"forall({clauses}, clause -> clause.negated != {clause_occurs})"


def matches(form: Sql) -> Sql:
    """Check whether any group in a form matches: all its positive clauses occur and none of its negated ones do."""
    return f"exists({form}, clauses -> {_group_matches('clauses')})"


def count_matching_groups(form: Sql) -> Sql:
    """Count the groups in a form that match the row."""
    return f"size(filter({form}, clauses -> {_group_matches('clauses')}))"
