"""Row-level validation and evaluation of saved searches, feed lines, change records and profiles."""

import json
import operator
import re
from dataclasses import asdict
from decimal import Decimal

from tests.brute_force.engine import DEFAULT_CONFIG

TEXT_FIELDS = ("title", "subtitle", "author", "status", "genre")
NUMBER_FIELDS = ("price", "pub_year")
OPERATORS = {
    None: operator.eq,
    "=": operator.eq,
    "!=": operator.ne,
    "<>": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}


def entries(search, *columns):
    return [
        entry
        for column in columns
        for entry in search[column] or []
        if entry and entry["field"]
    ]


def validate_search(search):
    wheres = entries(search, "wheres")
    sorts = entries(search, "sorts")
    list_filters = entries(search, "where_ins", "where_not_ins")
    if any(
        entry["field"] not in TEXT_FIELDS + NUMBER_FIELDS
        for entry in wheres + list_filters + sorts
    ):
        return "bad_field"
    if any(
        e["operator"] not in OPERATORS
        and (e["operator"] != "like" or e["field"] in NUMBER_FIELDS)
        for e in wheres
    ):
        return "bad_operator"
    numeric_values = [e["value"] for e in wheres if e["field"] in NUMBER_FIELDS]
    numeric_values += [
        choice
        for e in list_filters
        if e["field"] in NUMBER_FIELDS
        for choice in e["choices"] or []
    ]
    if any(
        value is not None and not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value)
        for value in numeric_values
    ):
        return "bad_value"
    if any(e["direction"] not in (None, "asc", "desc") for e in sorts) or (
        search["sorts"] and not sorts
    ):
        return "bad_sort"
    if (search["take"] or 0) < 0 or (
        search["per_page"] is not None and search["per_page"] < 1
    ):
        return "bad_limit"
    return "ok"


def _cast_value(field, value):
    return Decimal(value) if field in NUMBER_FIELDS and value is not None else value


def _matches_like(value, pattern):
    wildcards = {"%": ".*", "_": "."}
    regex_parts = [
        wildcards.get(token) or re.escape(token[-1])
        for token in re.findall(r"\\.|.", pattern, re.DOTALL)
    ]
    return re.fullmatch("".join(regex_parts), value, re.DOTALL) is not None


def passes_comparisons(search, book):
    for entry in entries(search, "wheres"):
        left = book[entry["field"]]
        right = _cast_value(entry["field"], entry["value"])
        if (
            left is None
            or right is None
            or not OPERATORS.get(entry["operator"], _matches_like)(left, right)
        ):
            return False
    return True


def passes_lists(search, book):
    for filter_type in ("where_ins", "where_not_ins"):
        for entry in entries(search, filter_type):
            if entry["choices"] is None:
                continue
            value = book[entry["field"]]
            choices = [_cast_value(entry["field"], c) for c in entry["choices"]]
            if filter_type == "where_ins" and (value is None or value not in choices):
                return False
            if (
                filter_type == "where_not_ins"
                and choices
                and (value is None or None in choices or value in choices)
            ):
                return False
    return True


def passes_soft_delete_filter(mode, book):
    return mode == "with" or (book["deleted_at"] is not None) == (mode == "only")


def passes(search, book):
    return (
        passes_soft_delete_filter(search["trashed"], book)
        and passes_comparisons(search, book)
        and passes_lists(search, book)
    )


def parse_json_object(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(payload or "", parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def validate_feed_line(line):
    record = parse_json_object(line["payload"])
    if line["book_id"] is None:
        return "no_key"
    if record is None:
        return "bad_json"
    if not isinstance(record.get("title"), str) or len(record["title"]) > 255:
        return "bad_title"
    optional_values = [record.get(name) for name in ("subtitle", "author", "summary")]
    if any(not isinstance(value, str | None) for value in optional_values) or any(
        len(v or "") > 255 for v in optional_values[:2]
    ):
        return "bad_field"
    return "ok"


def extract_feed_texts(line):
    return {
        name: parse_json_object(line["payload"]).get(name)
        for name in ("title", "subtitle", "author", "summary")
    }


def is_valid_change(change):
    return change["op"] == "delete" or (
        change["op"] in ("insert", "update") and change["title"] is not None
    )


def resolve_profile(settings, site_settings):
    profile_config = parse_json_object(settings) or {}
    site_config = parse_json_object(site_settings) or {}
    resolved = {}
    for name, default in asdict(DEFAULT_CONFIG).items():
        allowed_types = (int, float) if isinstance(default, float) else (type(default),)
        overrides = [
            layer[name]
            for layer in (profile_config, site_config)
            if type(layer.get(name)) in allowed_types and layer[name] != ""
        ]
        resolved[name] = type(default)(overrides[0]) if overrides else default
    weights = profile_config.get("rank_weights", site_config.get("rank_weights"))
    numeric_weights = (
        [float(w) for w in weights if type(w) in (int, float)]
        if isinstance(weights, list)
        else []
    )
    return resolved | {
        "rank_weights": numeric_weights or list(DEFAULT_CONFIG.rank_weights)
    }


def is_valid_profile(profile):
    return (
        profile["text_search_config"] in ("simple", "simple_unaccent")
        and profile["rank_function"] in ("frequency", "cover_density")
        and profile["trigram_function"]
        in ("similarity", "word_similarity", "strict_word_similarity")
        and len(profile["rank_weights"]) == 4
        and all(
            0 < value <= 1
            for value in [*profile["rank_weights"], profile["trigram_threshold"]]
        )
        and 0 <= profile["rank_normalization"] <= 63
    )
