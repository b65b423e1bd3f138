"""Analyzers that convert text into a sequence of terms."""

from collections.abc import Callable
from dataclasses import dataclass

from termweave.functions import stemming, token_classes
from termweave.functions.sql import Sql
from termweave.functions.text import composed, folded, lowered, words


@dataclass(frozen=True)
class Analyzer:
    """Text analysis steps applied to both indexed rows and queries.

    Attributes:
        normalize: Normalizes the words in a text, preserving the whitespace between them.
        cut: Tokenizes normalized text into words.
        cut_typed: Optional tokenizer for one word of as-you-type input; also takes whether it may be incomplete.
        stem: Optional stemmer applied to each word; see ``operators.lexicon``.
    """

    normalize: Callable[[Sql], Sql]
    cut: Callable[[Sql], Sql] = words
    cut_typed: Callable[[Sql, Sql], Sql] | None = None
    stem: Callable[[Sql], Sql] | None = None


ANALYZERS = {
    "simple": Analyzer(lowered),
    "simple_unaccent": Analyzer(folded),
    "english": Analyzer(composed, stem=stemming.english),
    "german": Analyzer(composed, stem=stemming.german),
    "french": Analyzer(composed, stem=stemming.french),
    "spanish": Analyzer(composed, stem=stemming.spanish),
    "token_classes": Analyzer(
        token_classes.normalized, token_classes.terms, token_classes.typed_terms
    ),
}
DEFAULT_ANALYZER = "simple_unaccent"
# Analyzers allowed in stored profiles and index requests.
PLAIN_ANALYZERS = ("simple", "simple_unaccent")


def terms(text: Sql, analyzer: str = DEFAULT_ANALYZER) -> Sql:
    """Normalize and tokenize text, preserving order and duplicates. No dictionary or stemming is applied."""
    normalize = ANALYZERS[analyzer].normalize
    normalized = normalize(text)
    if normalize in (folded, composed):
        normalized = (
            f"if(octet_length({text}) > length({text}), {normalized}, {lowered(text)})"
        )
    return ANALYZERS[analyzer].cut(normalized)
