"""Row filters for searches. Values are passed as literals and never interpolated into SQL text."""

import operator
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from itertools import batched
from typing import Any

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from termweave.functions.conditions import LIKE_ESCAPE_REWRITE
from termweave.functions.sql import identifier

# Up to this many values are checked individually against Parquet row group and page min/max statistics.
MAX_INLINE_VALUES = 200
# Spark pushes longer IN lists down to Parquet as a set, which only Bloom filters and dictionaries can prune on.
_VALUES_PER_LIST = 10


def _like(text: Column, pattern: Column) -> Column:
    return F.like(text, F.regexp_replace(pattern, *LIKE_ESCAPE_REWRITE))


def _ilike(text: Column, pattern: Column) -> Column:
    return _like(F.lower(text), F.lower(pattern))


def _regex_matcher(flags: str) -> Callable[[Column, Column], Column]:
    return lambda text, pattern: F.rlike(text, F.concat(F.lit(f"(?{flags})"), pattern))


def _negate(
    predicate: Callable[[Column, Column], Column],
) -> Callable[[Column, Column], Column]:
    return lambda left, right: ~predicate(left, right)


def _null_safe_equals(left: Column, right: Column) -> Column:
    return left.eqNullSafe(right)


_COMPARISONS = {
    "=": operator.eq,
    "!=": operator.ne,
    "<>": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "like": _like,
    "not like": _negate(_like),
    "ilike": _ilike,
    "not ilike": _negate(_ilike),
    "~": _regex_matcher("s"),
    "!~": _negate(_regex_matcher("s")),
    "~*": _regex_matcher("siu"),
    "!~*": _negate(_regex_matcher("siu")),
    "is distinct from": _negate(_null_safe_equals),
    "is not distinct from": _null_safe_equals,
}


@dataclass(frozen=True)
class Filter:
    """A row predicate and the columns that it references."""

    condition: Column
    columns: tuple[str, ...]


def compare(column: str, comparison: str, value: Any) -> Filter:
    """Compare a column with a value. A null on either side never matches, except with 'is [not] distinct from'.

    '~' matches a regular expression anywhere in the text; a '*' suffix ignores case and a '!' prefix negates.
    """
    if comparison not in _COMPARISONS:
        raise ValueError(
            f"comparison must be one of {', '.join(_COMPARISONS)}; not {comparison!r}"
        )
    if "~" in comparison and value is not None:
        try:
            getattr(SparkSession.active()._jvm, "java.util.regex.Pattern").compile(
                str(value)
            )
        except IllegalArgumentException as exc:
            raise ValueError(f"malformed regular expression {value!r}") from exc
    return Filter(
        _COMPARISONS[comparison](F.col(identifier(column)), F.lit(value)), (column,)
    )


def equals(column: str, value: Any) -> Filter:
    """Keep rows where the column equals the given value."""
    return compare(column, "=", value)


def one_of(column: str, values: Iterable[Any]) -> Filter:
    """Keep rows where the column is in ``values``; an empty list matches no rows."""
    value_list = list(values)
    return (
        Filter(F.col(identifier(column)).isin(value_list), (column,))
        if value_list
        else Filter(F.lit(False), ())
    )


def build_pushdown_filter(column: str, values: Iterable[Any]) -> Column:
    """Build the ``one_of`` condition in a form that maximizes data skipping in files sorted by the column."""
    distinct_values = sorted(set(values) - {None})
    chunks = (
        batched(distinct_values, _VALUES_PER_LIST)
        if 0 < len(distinct_values) <= MAX_INLINE_VALUES
        else [distinct_values]
    )
    return reduce(operator.or_, (one_of(column, chunk).condition for chunk in chunks))


def none_of(column: str, values: Iterable[Any]) -> Filter:
    """Keep rows where the column is not in ``values``, with SQL null semantics; an empty list matches all rows."""
    in_filter = one_of(column, values)
    return Filter(~in_filter.condition, in_filter.columns)


def trashed(mode: str = "without", column: str = "deleted_at") -> Filter:
    """Exclude soft-deleted rows ('without'), include them ('with'), or keep only them ('only')."""
    if mode == "with":
        return Filter(F.lit(True), ())
    if mode not in ("without", "only"):
        raise ValueError(f"mode must be 'without', 'with' or 'only', not {mode!r}")
    deleted_at = F.col(identifier(column))
    return Filter(
        deleted_at.isNull() if mode == "without" else deleted_at.isNotNull(), (column,)
    )
