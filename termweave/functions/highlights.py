"""Query term highlighting and snippet selection for stored text."""

from termweave.functions.sql import Sql, let, struct
from termweave.functions.text import WORD_CHARACTERS, folded, words

OPENING, CLOSING = "<b>", "</b>"

# Matches a word in unnormalized text, where accents may be separate combining marks.
_RAW_WORD_PATTERN = rf"[{WORD_CHARACTERS}\p{{Mn}}]+"


def mark_matching_words(text: Sql, terms: Sql, prefix: Sql) -> Sql:
    """Tokenize text into a struct of ``words``, the separators around them (``gaps``) and ``is_marked`` flags.

    A word is marked if it is in ``terms`` or starts with ``prefix``, ignoring case and accents.
    """
    is_match = (
        f"array_contains({terms}, part) OR coalesce(startswith(part, {prefix}), false)"
    )
    normalized_words = (
        f"slice(split({folded('array_join(stored, chr(32))')}, ' '), 1, size(stored))"
    )
    fields = {
        "words": "stored",
        "gaps": f"split(coalesce({text}, ''), r'{_RAW_WORD_PATTERN}')",
        "is_marked": f"transform({normalized_words}, plain -> exists({words('plain')}, part -> {is_match}))",
    }
    return let(
        {
            "stored": f"regexp_extract_all(coalesce({text}, ''), r'{_RAW_WORD_PATTERN}', 0)"
        },
        struct(fields),
    )


def count_marked_words(tokens: Sql) -> Sql:
    """Count the marked words in a ``mark_matching_words`` result."""
    return f"size(array_remove({tokens}.is_marked, false))"


def render_highlights(tokens: Sql) -> Sql:
    """Reassemble the full text with marked words wrapped in highlight tags. The text is not HTML-escaped."""
    fragments = f"transform({tokens}.words, (word, i) -> concat({_shown(tokens, 'i')}, {tokens}.gaps[i + 1]))"
    return f"concat({tokens}.gaps[0], array_join({fragments}, ''))"


def build_snippet(tokens: Sql, n_words: int) -> Sql:
    """Highlight and return the first ``n_words``-word window with the most marked words, or null if there are no words.

    The best window either starts the text or ends on a marked word, so only those candidates are compared.
    """
    nearby_positions = f"slice(places, greatest(i + 2 - {n_words}, 1), {2 * n_words})"
    candidate = let(
        {"opening": f"greatest(place + 1 - {n_words}, 0)"},
        f"array(-size(filter({nearby_positions}, other -> other >= opening AND other < opening + {n_words})), opening)",
    )
    bindings = {
        "places": f"array_remove(transform({tokens}.is_marked, (is_marked, i) -> if(is_marked, i, -1)), -1)",
        "start": f"coalesce(array_min(transform(places, (place, i) -> {candidate}))[1], 0)",
    }
    fragment = f"concat(if(i = 0, '', {tokens}.gaps[start + i]), {_shown(tokens, 'start + i')})"
    fragments = f"transform(slice({tokens}.words, start + 1, {n_words}), (word, i) -> {fragment})"
    return f"if(size({tokens}.words) = 0, NULL, {let(bindings, f'array_join({fragments}, space(0))')})"


def _shown(tokens: Sql, index: Sql) -> Sql:
    return (
        f"if({tokens}.is_marked[{index}], concat('{OPENING}', word, '{CLOSING}'), word)"
    )
