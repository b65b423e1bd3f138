"""Strict parsing of JSON objects whose members may have any type.

With a string schema, Spark returns the same value for the JSON string "7" and the number 7. Every JSON string,
including keys, is therefore prefixed with a tag before parsing, so a member's first character identifies its type.
A JSON null is replaced with a sentinel string to distinguish it from a missing member.
"""

from collections.abc import Sequence

from termweave.functions.sql import Sql, identifier, let, string, struct

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'fault')"
_STRING_TAG = "s"
_TAGGED_NULL = f"null{_STRING_TAG}"
_STRING_OR_NULL_PATTERN = r'(?s)(?<!\\)"((?:[^"\\]++|\\.)*+)"|(null)(?!\s*+:)'


def members(text: Sql, names: Sequence[str]) -> Sql:
    """Parse the named top-level members into a struct for the accessors below.

    Returns null unless ``text`` is exactly one JSON object. For duplicate keys, the last value is used.
    Spark's parser ignores anything after the first value, so the text is wrapped in an array and followed
    by its own MD5 digest. The digest is parsed as the second element only if the text is exactly one value.
    """
    fields = ", ".join(f"{identifier(_STRING_TAG + name)}: string" for name in names)
    tagged = f"""regexp_replace({text}, {string(_STRING_OR_NULL_PATTERN)}, '"$2{_STRING_TAG}$1"')"""
    wrapped = (
        f"""concat('{{"items":[', {tagged}, ',{{"_digest":"', md5({text}), '"}}]}}')"""
    )
    schema = f"items array<struct<{fields}, _digest: string>>, fault string"
    extracted = struct(
        {name: f"parsed.items[0].{identifier(_STRING_TAG + name)}" for name in names}
    )
    is_valid = f"parsed.fault IS NULL AND get(parsed.items, 1)._digest = md5({text}) AND parsed.items[0] IS NOT NULL"
    return let(
        {"parsed": f"from_json({wrapped}, '{schema}', {_STRICT_JSON_OPTIONS})"},
        f"if({is_valid}, {extracted}, NULL)",
    )


def is_string_or_null(member: Sql) -> Sql:
    """Check whether the member is missing, null or a JSON string."""
    return f"coalesce(startswith({member}, '{_STRING_TAG}') OR {member} = '{_TAGGED_NULL}', true)"


def as_string(member: Sql) -> Sql:
    """Return the member's value if it is a JSON string, otherwise null."""
    return f"if(startswith({member}, '{_STRING_TAG}'), substring({member}, 2), NULL)"


def as_boolean(member: Sql) -> Sql:
    """Return the member's value if it is a JSON boolean, otherwise null."""
    return f"CASE {member} WHEN 'true' THEN true WHEN 'false' THEN false END"


def as_integer(member: Sql) -> Sql:
    """Return the member's value if it is a number with no fraction or exponent, otherwise null."""
    return f"if({member} RLIKE '^-?[0-9]+$', try_cast({member} AS bigint), NULL)"


def as_number(member: Sql) -> Sql:
    """Return the member's value if it is a number, otherwise null. Strips the quotes Spark adds on overflow."""
    return f"""try_cast(btrim({member}, '"') AS double)"""


def as_array(member: Sql) -> Sql:
    """Return the member's elements if it is an array, otherwise null. Elements use the same accessors as members."""
    return f"if(startswith({member}, '['), from_json({member}, 'array<string>'), NULL)"
