"""Expressions that parse a raw query string into the query forms used to search the index.

The web form and the prefix form share one schema: an array of OR-ed *groups*, each an array
of AND-ed *clauses* ``struct<terms: array<string>, negated: boolean>``. The terms of a clause
must be adjacent, and a term ending in ``*`` matches any term with that prefix.
An empty term inside a clause is a stop word placeholder that matches any word.
"""

from termweave.functions.analyzers import ANALYZERS, DEFAULT_ANALYZER
from termweave.functions.analyzers import terms as analyzed
from termweave.functions.sql import Sql, let, string, struct
from termweave.functions.text import collapse_whitespace, trim_whitespace, strip_accents

# Query-language operator characters, which are stripped from as-you-type input.
OPERATOR_CHARACTERS = "&|!()<>:*'\""
# Single-word queries with fewer characters than this use the 'short' route.
SHORT_LENGTH = 6


def cleaned(query: Sql) -> Sql:
    """Strip operator characters from the query and collapse its whitespace."""
    return collapse_whitespace(
        f"regexp_replace(coalesce({query}, ''), {string(f'[{OPERATOR_CHARACTERS}]')}, '')"
    )


def prefix_query(cleaned_query: Sql) -> Sql:
    """Format a cleaned query in the conventional prefix query notation, such as ``red & fo:*``."""
    return f"if({cleaned_query} = '', '', concat(replace({cleaned_query}, ' ', ' & '), ':*'))"


def trigram_text(query: Sql) -> Sql:
    """Normalize the query for fuzzy matching: strip combining accents, collapse whitespace and lowercase."""
    return f"lower({collapse_whitespace(strip_accents(query))})"


def route(query: Sql, short_length: int = SHORT_LENGTH) -> Sql:
    """Classify the query as 'blank', 'short' (one unquoted word under ``short_length`` characters) or 'full'."""
    trimmed = trim_whitespace(query)
    quote_or_space = string(r"""['"\p{IsWhite_Space}]""")
    return f"""CASE
        WHEN {trimmed} = '' THEN 'blank'
        WHEN length({trimmed}) < {short_length} AND {trimmed} NOT RLIKE {quote_or_space} THEN 'short'
        ELSE 'full' END"""


def web_form(query: Sql, analyzer: str = DEFAULT_ANALYZER) -> Sql:
    """Parse web search syntax: words are required, quotes delimit phrases, '-' negates and 'or' separates groups.

    Items are prefixed with their sign and joined with newlines, then each 'or' between two newlines is
    replaced with a tab. A leading, trailing or repeated 'or' lacks one newline and remains a search term.
    """
    item_pattern = string(r'-?"[^"]*"?|[^" ]+')
    items = f"regexp_extract_all({collapse_whitespace(trim_whitespace(query))}, {item_pattern}, 0)"
    lines = rf"array_join(transform({items}, item -> if(startswith(item, '-'), item, concat('+', item))), '\n')"
    delimited = ANALYZERS[analyzer].normalize(
        rf"regexp_replace({lines}, r'\n\+[oO][rR]\n', '\t')"
    )
    clause = struct(
        {"terms": ANALYZERS[analyzer].cut("item"), "negated": "startswith(item, '-')"}
    )
    return _drop_empty_parts(
        rf"transform(split({delimited}, '\t'), items -> transform(split(items, '\n'), item -> {clause}))"
    )


def any_word_form(query: Sql, analyzer: str = DEFAULT_ANALYZER) -> Sql:
    """Parse the query as an OR of its distinct words, ignoring any query syntax."""
    clause = struct({"terms": "array(word)", "negated": "false"})
    return f"transform(array_distinct({analyzed(query, analyzer)}), word -> array({clause}))"


def prefix_form(query: Sql, analyzer: str = DEFAULT_ANALYZER) -> Sql:
    """Parse as-you-type input into a single group that requires every word and treats the last as a prefix."""
    steps = ANALYZERS[analyzer]
    is_last = "n = size(pieces) - 1"
    tokens = (
        steps.cut_typed("piece", is_last) if steps.cut_typed else steps.cut("piece")
    )
    marked_terms = f"transform(cut, (word, i) -> if({is_last} AND i = size(cut) - 1, concat(word, '*'), word))"
    clause = struct({"terms": let({"cut": tokens}, marked_terms), "negated": "false"})
    query_words = f"split({steps.normalize(cleaned(query))}, ' ')"
    return _drop_empty_parts(
        let(
            {"pieces": query_words}, f"array(transform(pieces, (piece, n) -> {clause}))"
        )
    )


def map_form_terms(form: Sql, term_map: Sql) -> Sql:
    """Replace each word in a form using ``term_map``. Stop words map to '' and are trimmed from clause boundaries."""
    prefix_marker = f"if(term != '' AND {is_prefix('word')}, '*', '')"
    term = let(
        {"term": f"{term_map}[{strip_prefix_marker('word')}]"},
        f"concat(term, {prefix_marker})",
    )
    joined_terms = f"trim(array_join(transform(clause.terms, word -> {term}), ' '))"
    terms = let(
        {"spelled": joined_terms}, "if(spelled = '', array(), split(spelled, ' '))"
    )
    clause = struct({"terms": terms, "negated": "clause.negated"})
    return _drop_empty_parts(
        f"transform({form}, clauses -> transform(clauses, clause -> {clause}))"
    )


def _drop_empty_parts(form: Sql) -> Sql:
    groups = f"transform({form}, clauses -> filter(clauses, clause -> size(clause.terms) > 0))"
    return f"filter({groups}, clauses -> size(clauses) > 0)"


def is_prefix(term: Sql) -> Sql:
    """Check whether a query term ends with the prefix marker."""
    return f"endswith({term}, '*')"


def strip_prefix_marker(term: Sql) -> Sql:
    """Remove the prefix marker from a query term."""
    return f"replace({term}, '*', '')"


def distinct_terms(form: Sql) -> Sql:
    """Return the distinct terms in a form, including negated ones, with prefix markers removed."""
    return f"array_except(transform(flatten(flatten({form}).terms), word -> {strip_prefix_marker('word')}), array(''))"


def get_prefix_term(form: Sql) -> Sql:
    """Return the prefix term of a prefix form, or null if it has none."""
    return strip_prefix_marker(
        f"get(filter(flatten(flatten({form}).terms), word -> {is_prefix('word')}), 0)"
    )


def drop_negated_clauses(form: Sql) -> Sql:
    """Remove negated clauses from a form. A group that becomes empty matches every row."""
    return (
        f"transform({form}, clauses -> filter(clauses, clause -> NOT clause.negated))"
    )


def matches_on_any_term(form: Sql) -> Sql:
    """Check whether any single term or prefix completion is enough for a row to match the form."""
    return f"forall({form}, clauses -> size(clauses) = 1 AND NOT clauses[0].negated AND size(clauses[0].terms) = 1)"


def is_conjunctive(form: Sql) -> Sql:
    """Check whether a web form is a conjunction of multiple terms, so that term proximity matters."""
    return f"""(size({form}) = 1
        AND size({distinct_terms(form)}) > 1
        AND flatten({form}).negated != array(true))"""
