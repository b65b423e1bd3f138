"""Helpers for building Spark SQL expression strings."""

from collections.abc import Iterable, Mapping

Sql = str


def identifier(name: str) -> Sql:
    """Quote a column name."""
    return "`" + name.replace("`", "``") + "`"


def string(value: str) -> Sql:
    """Quote and escape a string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_literals(values: Iterable[str]) -> Sql:
    """Format values as a comma-separated list of string literals."""
    return ", ".join(map(string, values))


def double(value: float) -> Sql:
    """Format a double literal. Without the ``D`` suffix, Spark would parse it as a decimal."""
    return f"{float(value)!r}D"


def struct(fields: Mapping[str, Sql]) -> Sql:
    """Build a ``named_struct`` expression from the given fields."""
    return f"named_struct({', '.join(f'{string(name)}, {value}' for name, value in fields.items())})"


def let(bindings: Mapping[str, Sql], body: Sql) -> Sql:
    """Evaluate each binding once, in order, making it available by name to later bindings and ``body``.

    An expression inlined in a lambda is re-evaluated for every element. To avoid this, each binding uses
    ``aggregate`` over an empty array, which passes its initial value to the finish lambda without copying it.
    """
    for variable, value in reversed(list(bindings.items())):
        body = f"aggregate(array(), {value}, (bound, unused) -> bound, {variable} -> {body})"
    return body


def mark_non_nullable(expr: Sql) -> Sql:
    """Mark a long expression as non-nullable so Spark does not evaluate it a second time for a null check."""
    return f"coalesce({expr}, 0L)"


def force_eager_eval(value: Sql) -> Sql:
    """Evaluate an expression once per row. Codegen would otherwise defer it to the next join, once per joined pair."""
    return let({"computed": value}, "computed")


def total(numbers: Sql) -> Sql:
    """Sum an array of doubles, returning 0 for an empty array."""
    return f"aggregate({numbers}, 0D, (so_far, addend) -> so_far + addend)"


def round_half_up(value: Sql, decimals: int = 6) -> Sql:
    """Round half up using only floating-point arithmetic.

    The relative epsilon is much smaller than the rounding step. It ensures that a value exactly halfway
    between two steps in exact arithmetic rounds up despite floating-point error.
    """
    return f"(rint(({value}) * 1e{decimals}D * 1.00000000000001D) / 1e{decimals}D)"


def is_finite(value: Sql) -> Sql:
    """Check whether a double is finite. Spark orders NaN above infinity, so NaN also returns false."""
    return f"(abs({value}) < double('Infinity'))"
