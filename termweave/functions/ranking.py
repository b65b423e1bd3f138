"""Ranking functions: term frequency, term proximity, cover density and length normalization.

Throughout, ``occurrence_lists`` is an array with one occurrence list per query term present in the row (see
``matching.occurrence_lists``), and ``weights`` holds the multipliers for the weight labels D, C, B and A.
"""

from collections.abc import Sequence

from termweave.functions.matching import phrase_start_positions
from termweave.functions.query_forms import drop_negated_clauses
from termweave.functions.sql import Sql, double, let, total
from termweave.functions.vectors import weight_label_index, position

DEFAULT_WEIGHTS = (0.1, 0.2, 0.4, 1.0)
# The sum of 1/j^2 over all j, which is the upper bound on the score of a repeated term.
FREQUENCY_CEILING = 1.64493406685
# Words further apart than this are considered unrelated for proximity ranking.
MAX_DISTANCE = 100
_POSITION_SENTINEL = 2**30


def letter_weight(label_index: Sql, weights: Sequence[float]) -> Sql:
    """Return the multiplier for the weight label at ``label_index``."""
    return f"array({', '.join(map(double, weights))})[{label_index}]"


def _occurrence_weight(occurrence: Sql, weights: Sequence[float]) -> Sql:
    return letter_weight(weight_label_index(occurrence), weights)


def top_weight_class(occurrences: Sql) -> Sql:
    """Return the index of the highest weight label among a term's occurrences."""
    max_label_index = (
        f"array_max(transform({occurrences}, code -> {weight_label_index('code')}))"
    )
    return f"if(size({occurrences}) = 1, {weight_label_index(f'{occurrences}[0]')}, {max_label_index})"


def term_value(occurrences: Sql, weights: Sequence[float] = DEFAULT_WEIGHTS) -> Sql:
    """Score one term in a row. The j-th occurrence is scaled by 1/j^2, but the highest-weighted one counts in full."""
    multi_score = let(
        {
            "heights": f"transform({occurrences}, code -> {_occurrence_weight('code', weights)})"
        },
        f"""{total("transform(heights, (height, j) -> height / ((j + 1) * (j + 1)))")}
            + array_max(heights) - array_max(heights) / pow(array_position(heights, array_max(heights)), 2)""",
    )
    single_score = _occurrence_weight(f"{occurrences}[0]", weights)
    return f"(if(size({occurrences}) = 1, {single_score}, {multi_score}) / {double(FREQUENCY_CEILING)})"


def frequency_rank(
    occurrence_lists: Sql, n_terms: Sql, weights: Sequence[float] = DEFAULT_WEIGHTS
) -> Sql:
    """Compute the mean term score over a query's ``n_terms`` distinct terms."""
    term_scores = (
        f"transform({occurrence_lists}, listed -> {term_value('listed', weights)})"
    )
    return f"({total(term_scores)} / greatest({n_terms}, 1))"


def pair_proximity_score(
    a: Sql, b: Sql, distance: Sql, weights: Sequence[float] = DEFAULT_WEIGHTS
) -> Sql:
    """Score a pair of occurrences based on their weights and distance."""
    return _proximity_score(
        f"{_occurrence_weight(a, weights)} * {_occurrence_weight(b, weights)}", distance
    )


def proximity_bound(n_pairs: Sql, weight_product: Sql) -> Sql:
    """Compute the proximity rank of ``n_pairs`` pairs of adjacent occurrences with the given weight product."""
    return f"(1 - pow(1 - {_proximity_score(weight_product, '1')}, {n_pairs}))"


def _proximity_score(weight_product: Sql, distance: Sql) -> Sql:
    return f"sqrt({weight_product} / (1.005D + 0.05D * exp({distance} / 1.5D - 2)))"


def find_covers(form: Sql) -> Sql:
    """Find the minimal ranges ``struct<first, last>`` that contain all positive clauses of some group.

    For each clause start position, find the nearest end position that completes a group. End positions
    are non-decreasing, so a range is minimal if and only if the next start has a later end.
    """
    clause_positions = f"named_struct('starts', {phrase_start_positions('clause.terms')}, 'span', size(clause.terms) - 1)"
    clause_end = f"coalesce(array_min(filter(phrase.starts, start -> start >= opening)) + phrase.span, {_POSITION_SENTINEL})"
    matched_groups = f"""filter(
        transform({drop_negated_clauses(form)}, clauses -> transform(clauses, clause -> {clause_positions})),
        phrases -> size(phrases) > 0 AND forall(phrases, phrase -> size(phrase.starts) > 0))"""
    nearest_end = f"""if(size(all_phrases) = 1,
        opening + all_phrases[0].span,
        array_min(transform(whole_groups, phrases -> array_max(transform(phrases, phrase -> {clause_end})))))"""
    ranges = f"""transform(
        sort_array(array_distinct(flatten(all_phrases.starts))),
        opening -> named_struct('first', opening, 'last', {nearest_end}))"""
    return let(
        {
            "whole_groups": matched_groups,
            "all_phrases": "flatten(whole_groups)",
            "ranges": ranges,
        },
        f"filter(ranges, (range, i) -> range.last < coalesce(get(ranges, i + 1).last, {_POSITION_SENTINEL}))",
    )


def cover_rank(
    covers: Sql, occurrence_lists: Sql, weights: Sequence[float] = DEFAULT_WEIGHTS
) -> Sql:
    """Compute cover density: the sum of each cover's harmonic mean query term weight, penalized for non-query words.

    For a single term where every occurrence is its own cover, this reduces to the sum of the occurrence weights.
    """
    inverse_weights = f"""transform(
        filter(found, code -> {position("code")} >= cover.first AND {position("code")} <= cover.last),
        code -> 1 / {_occurrence_weight("code", weights)})"""
    n_non_query_words = "(cover.last - cover.first + 1 - size(inside))"
    noise = (
        f"if({n_non_query_words} < 0, (size(inside) - 1) div 2, {n_non_query_words})"
    )
    density = let(
        {"inside": inverse_weights}, f"size(inside) / {total('inside')} / (1 + {noise})"
    )
    densities = f"""if(size({occurrence_lists}) = 1 AND size({covers}) = size(found),
        transform(found, code -> {_occurrence_weight("code", weights)}),
        transform({covers}, cover -> {density}))"""
    return let({"found": f"flatten({occurrence_lists})"}, total(densities))


def cover_spread(covers: Sql) -> Sql:
    """Divide the cover count by the sum of inverse distances between consecutive covers; 1 for fewer than two."""
    inverse_distances = f"""transform(slice({covers}, 2, size({covers})),
        (cover, i) -> 2 / (cover.first + cover.last - {covers}[i].first - {covers}[i].last))"""
    return f"if(size({covers}) < 2, 1D, size({covers}) / {total(inverse_distances)})"


def normalize_rank(
    rank: Sql, mask: int, length: Sql, n_terms: Sql, spread: Sql | None = None
) -> Sql:
    """Normalize a rank according to the bitmask ``mask``. Pass ``spread`` only for cover density ranks.

    Flag 1 divides by the log of the row length, 2 by the row length, 4 by the cover spread, 8 by the
    row's distinct term count and 16 by the log of that count. Flag 32 maps the result into [0, 1).
    """
    length = f"greatest({length}, 1)"
    n_terms = f"greatest({n_terms}, 1)"
    divisors = {
        1: f"ln({length} + 1)" if spread else f"log2({length} + 1)",
        2: length,
        4: spread,
        8: n_terms,
        16: f"log2({n_terms} + 1)",
    }
    for bit, divisor in divisors.items():
        if mask & bit and divisor:
            rank = f"({rank} / {divisor})"
    return saturate_rank(rank) if mask & 32 else rank


def saturate_rank(rank: Sql) -> Sql:
    """Map a rank into [0, 1), which is the default normalization."""
    return f"({rank} / ({rank} + 1))"
