"""SQL expressions for normalizing whitespace, case and accents, and for splitting text into words."""

from termweave.functions.sql import Sql, string

WORD_CHARACTERS = r"\p{L}\p{N}"
WHITESPACE = " \t\n\x0b\x0c\r"

# ASCII equivalents of letters that canonical decomposition leaves unchanged.
ASCII_FOLDING_MAP = {"ß": "ss", "æ": "ae", "œ": "oe", "ø": "o", "ł": "l", "đ": "d"}


def trim_whitespace(text: Sql) -> Sql:
    """Remove leading and trailing whitespace, treating null as an empty string."""
    return f"btrim(coalesce({text}, ''), {string(WHITESPACE)})"


def collapse_whitespace(text: Sql) -> Sql:
    """Replace each run of whitespace with a single space and trim both ends."""
    return rf"trim(regexp_replace({text}, r'\s+', ' '))"


def strip_accents(text: Sql) -> Sql:
    """Apply canonical decomposition (NFD) and drop nonspacing marks, treating null as an empty string."""
    return rf"regexp_replace({_normalized(text, 'decompose')}, r'\p{{Mn}}+', '')"


def composed(text: Sql) -> Sql:
    """Apply canonical composition (NFC) and lowercase the result, treating null as an empty string."""
    return f"lower({_normalized(text, 'compose')})"


def _normalized(text: Sql, method: str) -> Sql:
    """Apply Unicode normalization with Spark's bundled ICU library, since Spark has no built-in function for it."""
    return f"java_method('com.ibm.icu.text.Normalizer', '{method}', coalesce({text}, ''), false)"


def lowered(text: Sql) -> Sql:
    """Lowercase text, treating null as an empty string."""
    return f"lower(coalesce({text}, ''))"


def folded(text: Sql) -> Sql:
    """Lowercase text, strip accents and apply ASCII folding."""
    result = strip_accents(f"lower({text})")
    for letter, replacement in ASCII_FOLDING_MAP.items():
        result = f"replace({result}, '{letter}', '{replacement}')"
    return result


def words(text: Sql) -> Sql:
    """Extract all maximal runs of letters and numbers, in order."""
    return f"regexp_extract_all({text}, r'[{WORD_CHARACTERS}]+', 0)"
