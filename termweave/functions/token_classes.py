"""A tokenizer that keeps URLs, email addresses, hostnames, numbers and hyphenated compounds as single tokens."""

from termweave.functions.sql import Sql, string
from termweave.functions.text import WORD_CHARACTERS, folded

_WORD = f"[{WORD_CHARACTERS}]++"
_WORD_END = f"(?![{WORD_CHARACTERS}])"
# Lookbehinds restrict address matches to the start of a run of address characters, which keeps matching linear.
_HOST = rf"(?<![a-z0-9][.-])(?<!--)[a-z0-9](?:(?!\.[.-])[a-z0-9.-])*\.[a-z]{{2,}}+{_WORD_END}"
_EMAIL_LOCAL_PART = r"(?<![a-z0-9._+-][._+-])[a-z0-9][a-z0-9._+-]*+@"
_PATH = r"""[^\s<>"']*[^\s<>"'.,;:!?)]"""

# Markup is skipped. Token classes are tried in order, and the first one that matches at a position is used.
MARKUP_PATTERN = r"</?[a-z!][^<>]*+>|&(?:[a-z]++|#[0-9]++|#x[0-9a-f]++);"
TOKEN_CLASSES = {
    "url": rf"[a-z]{{2,}}+://{_PATH}|{_HOST}(?::[0-9]++)?/{_PATH}",
    "email": _EMAIL_LOCAL_PART + _HOST,
    "host": _HOST,
    "version": rf"[0-9]++(?:\.[0-9]++){{2,}}+{_WORD_END}",
    "decimal": rf"[0-9]++\.[0-9]++(?:e[+-]?[0-9]++)?{_WORD_END}",
    "compound": f"{_WORD}(?:-{_WORD})++",
    "integer": f"[0-9]++{_WORD_END}",
    "word": _WORD,
}
_PARTIAL_TOKEN_PATTERN = (
    rf"^[^{WORD_CHARACTERS}]*+({_HOST}/{_PATH}|(?:{_EMAIL_LOCAL_PART})?[a-z0-9]++(?:[.-][a-z0-9]++)*+|{_WORD}(?:-{_WORD})*+)"
    rf"[^{WORD_CHARACTERS}]*+\z"
)


def normalized(text: Sql) -> Sql:
    """Fold case and accents, and replace markup with spaces."""
    return f"regexp_replace({folded(text)}, {string(MARKUP_PATTERN)}, ' ')"


def terms(normalized_text: Sql) -> Sql:
    """Return the term of each token produced by ``classify_tokens``."""
    return f"{classify_tokens(normalized_text)}.term"


def typed_terms(piece: Sql, may_be_unfinished: Sql) -> Sql:
    """Tokenize one normalized word of search-as-you-type input whose colons have already been removed.

    URLs are searched without their scheme. A partially typed address, number or compound yields a single term.
    """
    without_scheme = f"regexp_replace({piece}, '^[a-z]{{2,}}+//', '')"
    partial_token = (
        f"regexp_extract({without_scheme}, {string(_PARTIAL_TOKEN_PATTERN)})"
    )
    return f"if({may_be_unfinished} AND {partial_token} != '', array({partial_token}), {terms(without_scheme)})"


def classify_tokens(normalized_text: Sql) -> Sql:
    """Tokenize normalized text into an ordered array of ``struct<term, token_class>``.

    A compound is followed by its parts, and a URL by its schemeless form and its host, so that a query for
    any of them matches the row. Letters followed by whitespace or a comma can only be a word; that pattern
    is tried first because it is by far the most common case.
    """
    plain_word = r"\p{L}++(?![^\s,])"
    tokens = f"regexp_extract_all({normalized_text}, {string('|'.join([plain_word, *TOKEN_CLASSES.values()]))}, 0)"
    without_scheme = "regexp_extract(token, '^[a-z]+://(.*)')"
    host = "regexp_extract(token, '^(?:[a-z]+://)?([^/:?#]*)')"
    subtokens = {
        "compound": f"transform(split(token, '-'), part -> {_token('part', 'compound_part')})",
        "url": f"array({_token(without_scheme, 'url')}, {_token(host, 'host')})",
    }
    branches = " ".join(
        rf"""WHEN token RLIKE {string(rf"^(?:{pattern})\z")}
            THEN concat(array({_token("token", name)}), {subtokens.get(name, "array()")})"""
        for name, pattern in [("word", plain_word), *TOKEN_CLASSES.items()]
    )
    return f"filter(flatten(transform({tokens}, token -> CASE {branches} END)), found -> found.term != '')"


def _token(term: Sql, token_class: str) -> Sql:
    return f"named_struct('term', {term}, 'token_class', '{token_class}')"
