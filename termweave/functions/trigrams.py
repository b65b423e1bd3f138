"""Trigram sets and the similarity measures behind typo-tolerant search."""

from termweave.functions.sql import Sql, double, let
from termweave.functions.text import lowered, words


def _join_with_padding(word_array: Sql) -> Sql:
    return f"concat('  ', array_join({word_array}, '  '), ' ')"


def _extract_trigrams(word_array: Sql) -> Sql:
    return f"regexp_extract_all({_join_with_padding(word_array)}, '(?=(.[^ ].|  [^ ])).', 1)"


def padded_words(text: Sql) -> Sql:
    """What a text's trigrams are cut from: any three characters with no space in the middle, or two in front."""
    return _join_with_padding(words(lowered(text)))


def trigram_list(text: Sql) -> Sql:
    """The trigrams of a text, word by word and with repeats: 'Ab' gives '  a', ' ab', 'ab '."""
    return _extract_trigrams(words(lowered(text)))


def trigram_set(text: Sql) -> Sql:
    """The distinct trigrams of a text."""
    distinct_words = f"array_distinct({words(lowered(text))})"
    return f"array_distinct({_extract_trigrams(distinct_words)})"


def encode_trigram(trigram: Sql) -> Sql:
    """A trigram as 60 bits, which sort as it does but faster. No letter or digit needs more than 20."""
    first, second, third = (
        f"bigint(ascii(substring({trigram}, {i}, 1)))" for i in (1, 2, 3)
    )
    return f"(shiftleft({first}, 40) | shiftleft({second}, 20) | {third})"


def hash_trigrams(trigrams: Sql) -> Sql:
    """The set of 64-bit hashes of some trigrams, which intersects several times faster than strings."""
    return f"array_distinct(transform({trigrams}, gram -> xxhash64(gram)))"


def intersection_size(set_a: Sql, set_b: Sql) -> Sql:
    """How many trigrams two sets share. The second is hashed, so it should be the smaller."""
    return f"size(array_intersect({set_a}, {set_b}))"


def jaccard(shared: Sql, size_a: Sql, size_b: Sql) -> Sql:
    """Trigrams in both sets over trigrams in either; 0 if a set is empty.

    Division rounds correctly, so comparing this with a decimal threshold decides as the exact
    fraction would.
    """
    return f"({shared} / greatest({size_a} + {size_b} - {shared}, 1))"


def set_similarity(set_a: Sql, set_b: Sql) -> Sql:
    """The ``jaccard`` similarity of two sets."""
    return jaccard(intersection_size(set_a, set_b), f"size({set_a})", f"size({set_b})")


def passes_size_filter(size_a: Sql, size_b: Sql, threshold: float) -> Sql:
    """Whether sets of these sizes could be similar enough, were one contained in the other."""
    return f"least({size_a}, {size_b}) + 1e-9 >= {double(threshold)} * greatest({size_a}, {size_b})"


def min_overlap_for_fraction(size: Sql, part: float) -> Sql:
    """The fewest trigrams that make up ``part`` of a set. A set shares that many with any that is so similar."""
    return f"int(ceil({size} * {double(part)} - 1e-9))"


def min_overlap_for_jaccard(size_a: Sql, size_b: Sql, threshold: float) -> Sql:
    """The fewest trigrams that two sets of these sizes must share for their ``jaccard`` to reach a threshold."""
    return min_overlap_for_fraction(
        f"({size_a} + {size_b})", threshold / (1 + threshold)
    )


def best_extent_similarity(row_set: Sql, query_trigrams: Sql, whole_words: bool) -> Sql:
    """The highest similarity between a row's ``fingerprints`` and any stretch of the query's trigram list.

    With ``whole_words`` a stretch starts and ends at word boundaries. Each possible start takes
    one pass over the rest of the list, in which a trigram counts only the first time it is seen.
    """
    opens = "startswith(opening.gram, '  ')" if whole_words else "opening.found"
    closes = "endswith(step.gram, ' ')" if whole_words else "true"
    shared = "(seen.shared + int(step.previous < start AND step.found))"
    extra = "(seen.extra + int(step.previous < start AND NOT step.found))"
    distance_back = f"array_position(reverse(slice({query_trigrams}, 1, i)), gram)"
    steps = f"""transform({query_trigrams}, (gram, i) -> named_struct(
        'gram', gram,
        'found', array_contains(common, xxhash64(gram)),
        'previous', if(array_position({query_trigrams}, gram) > i, -1, i - {distance_back})))"""
    best_from_start = f"""aggregate(
        slice(steps, start + 1, size(steps)),
        named_struct('shared', 0, 'extra', 0, 'best', 0D),
        (seen, step) -> named_struct(
            'shared', {shared},
            'extra', {extra},
            'best', if({closes}, greatest(seen.best, {shared} / (size({row_set}) + {extra})), seen.best))).best"""
    return let(
        {
            "common": f"array_intersect({row_set}, {hash_trigrams(query_trigrams)})",
            "steps": steps,
        },
        f"coalesce(array_max(transform(steps, (opening, start) -> if({opens}, {best_from_start}, 0D))), 0D)",
    )
