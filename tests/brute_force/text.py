"""Reference implementations of tokenization, term vectors, trigram similarity and query parsing."""

import re
import unicodedata
from fractions import Fraction
from functools import cache
from itertools import groupby
from typing import NamedTuple

WHITESPACE = " \t\n\x0b\x0c\r"


class Clause(NamedTuple):
    terms: tuple
    negated: bool = False
    ends_in_prefix: bool = False


def strip_accents(text):
    return "".join(
        c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn"
    )


def fold(text):
    replacements = {"ß": "ss", "æ": "ae", "œ": "oe", "ø": "o", "ł": "l", "đ": "d"}
    return "".join(replacements.get(c, c) for c in strip_accents(text.lower()))


def words(text):
    return [
        "".join(chars)
        for is_word, chars in groupby(
            text, lambda c: unicodedata.category(c)[0] in "LN"
        )
        if is_word
    ]


@cache
def terms(text, analyzer="simple_unaccent"):
    """Tokenize text into terms. ``analyzer`` is a name or a callable that emits None for each stop word."""
    if callable(analyzer):
        return tuple(analyzer(text or ""))
    return tuple(
        words((text or "").lower() if analyzer == "simple" else fold(text or ""))
    )


def vector(row, weights, analyzer="simple_unaccent"):
    """Map each term to its (position, weight label) pairs, capping the positions and the occurrences per term."""
    term_vector, token_count = {}, 0
    for column, weight in weights.items():
        for term in terms(row[column], analyzer):
            token_count += 1
            occurrences = term_vector.setdefault(term, [])
            position = min(token_count, 16383)
            if len(occurrences) < 256 and (
                not occurrences or occurrences[-1][0] != position
            ):
                occurrences.append((position, weight))
    term_vector.pop(None, None)
    return term_vector


def format_vector(term_vector):
    return " ".join(
        f"'{t}':" + ",".join(f"{p}{weight}" for p, weight in term_vector[t])
        for t in sorted(term_vector)
    )


def search_text(row, columns, cap=1000):
    text = " ".join(row[column] or "" for column in columns)
    return text[:cap] if cap > 0 else text


def word_trigrams(text):
    return [
        [f"  {word} "[i : i + 3] for i in range(len(word) + 1)]
        for word in words(text.lower())
    ]


@cache
def trigrams(text):
    return frozenset(gram for word in word_trigrams(text) for gram in word)


def jaccard(a, b):
    n_shared = len(a & b)
    return Fraction(n_shared, len(a) + len(b) - n_shared) if n_shared else 0


@cache
def extents(query, measure):
    """Return the query's trigram sets that a row is compared against under the given similarity measure."""
    text = trigram_text(query or "")
    if measure == "similarity":
        return [trigrams(text)]
    units = word_trigrams(text)
    if measure == "word_similarity":
        units = [[gram] for word in units for gram in word]
    spans = (
        units[i:j] for i in range(len(units)) for j in range(i + 1, len(units) + 1)
    )
    return {frozenset(gram for unit in span for gram in unit) for span in spans}


def similarity(text, query, measure="similarity"):
    return max(
        (jaccard(trigrams(text), extent) for extent in extents(query, measure)),
        default=0,
    )


def collapse_whitespace(text):
    return re.sub(f"[{WHITESPACE}]+", " ", text).strip(" ")


def cleaned(query):
    return collapse_whitespace("".join(c for c in query if c not in "&|!()<>:*'\""))


def trigram_text(query):
    return collapse_whitespace(strip_accents(query)).lower()


def route(query, max_short_length=5):
    text = (query or "").strip(WHITESPACE)
    if not text:
        return "blank"
    is_one_word = not any(
        c in "'\"" or (c.isspace() and c not in "\x1c\x1d\x1e\x1f") for c in text
    )
    return "short" if len(text) <= max_short_length and is_one_word else "full"


def _tokenize_query(query):
    pos = 0
    while pos < len(query):
        if query[pos] in WHITESPACE:
            pos += 1
            continue
        if query.startswith(('"', '-"'), pos):
            end = query.find('"', query.index('"', pos) + 1) + 1 or len(query)
        else:
            end = next(
                (i for i in range(pos, len(query)) if query[i] in WHITESPACE + '"'),
                len(query),
            )
        yield query[pos:end]
        pos = end


def _trim_stop_words(tokens):
    term_indices = [i for i, term in enumerate(tokens) if term]
    return tokens[term_indices[0] : term_indices[-1] + 1] if term_indices else ()


@cache
def web_form(query, analyzer="simple_unaccent"):
    tokens = list(_tokenize_query(query or ""))
    groups = [[]]
    is_or_operator = False
    for i, token in enumerate(tokens):
        is_or_operator = (
            token.lower() == "or" and 0 < i < len(tokens) - 1 and not is_or_operator
        )
        if is_or_operator:
            groups.append([])
        elif any(terms(token, analyzer)):
            groups[-1].append(
                Clause(_trim_stop_words(terms(token, analyzer)), token.startswith("-"))
            )
    return [group for group in groups if group]


@cache
def prefix_form(query, analyzer="simple_unaccent"):
    parts = cleaned(query or "").split(" ")
    analyzed = [
        (terms(part, analyzer), n == len(parts)) for n, part in enumerate(parts, 1)
    ]
    clauses = [
        Clause(_trim_stop_words(tokens), False, is_last and bool(tokens[-1]))
        for tokens, is_last in analyzed
        if any(tokens)
    ]
    return [clauses] if clauses else []


def get_query_terms(parsed_query):
    return {
        term for group in parsed_query for clause in group for term in clause.terms
    } - {None}


def get_prefix_term(parsed_query):
    return next(
        (
            clause.terms[-1]
            for group in parsed_query
            for clause in group
            if clause.ends_in_prefix
        ),
        None,
    )
