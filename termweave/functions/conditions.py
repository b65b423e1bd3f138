"""Filters and sort orders that are stored as data and evaluated without being interpolated into SQL.

A stored request contains the lists ``wheres`` (field, operator, value), ``where_ins`` and
``where_not_ins`` (field, choices) and ``sorts`` (field, direction). Null lists are treated as empty,
and entries without a field are skipped.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from termweave.functions.sql import Sql, identifier, let, string, string_literals

COMPARISONS = ("=", "!=", "<>", "<", "<=", ">", ">=")
# Regex and replacement that allow a backslash to escape any character or end the pattern; Spark's LIKE rejects both.
LIKE_ESCAPE_REWRITE = (r"(?s)(\\[%_\\])|\\(.)|(\\)\z", "$1$2$3$3")
_NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


@dataclass(frozen=True)
class FilterFields:
    """The columns that stored requests may reference, and the maximum decimal scale of the numeric ones."""

    texts: tuple[str, ...]
    numbers: tuple[str, ...]
    scale: int

    @property
    def names(self) -> tuple[str, ...]:
        """All field names."""
        return self.texts + self.numbers

    def verdict(self) -> Sql:
        """Validate a request's lists and return the first error code, or null if they are valid."""
        wheres = _entries("wheres")
        sorts = _entries("sorts")
        value_lists = f"concat({_entries('where_ins')}, {_entries('where_not_ins')})"
        referenced_fields = (
            f"concat({wheres}.field, {value_lists}.field, {sorts}.field)"
        )
        is_number = f"entry.field IN ({string_literals(self.numbers)})"
        is_invalid_operator = f"entry.operator NOT IN ({string_literals(COMPARISONS)}) AND (entry.operator != 'like' OR {is_number})"
        numeric_operands = f"""concat(
            filter({wheres}, entry -> {is_number}).value,
            flatten(filter({value_lists}, entry -> {is_number} AND entry.choices IS NOT NULL).choices))"""
        return f"""CASE
            WHEN exists({referenced_fields}, field -> field NOT IN ({string_literals(self.names)})) THEN 'bad_field'
            WHEN exists({wheres}, entry -> {is_invalid_operator}) THEN 'bad_operator'
            WHEN exists({numeric_operands}, number -> number NOT RLIKE r'{_NUMBER_PATTERN}') THEN 'bad_value'
            WHEN exists({sorts}, entry -> entry.direction NOT IN ('asc', 'desc'))
                OR (size(sorts) > 0 AND size({sorts}) = 0) THEN 'bad_sort' END"""

    def comparisons(self) -> Sql:
        """Convert a valid request's ``wheres`` into conditions for ``passes``."""
        operand = f"if(entry.operator = 'like', {_normalize_like_pattern('entry.value')}, entry.value)"
        condition = self._condition(
            "coalesce(entry.operator, '=')", f"array({operand})"
        )
        return f"transform({_entries('wheres')}, entry -> {condition})"

    def value_lists(self) -> Sql:
        """Convert a valid request's ``where_ins`` and ``where_not_ins`` into conditions for ``passes``."""
        conditions = (
            f"""transform(
                filter({_entries(column)}, entry -> entry.choices IS NOT NULL),
                entry -> {self._condition(string(operator), "sort_array(array_distinct(entry.choices))")})"""
            for column, operator in (("where_ins", "in"), ("where_not_ins", "not in"))
        )
        return f"concat({', '.join(conditions)})"

    def passes(self, conditions: Sql) -> Sql:
        """Check whether the row satisfies all conditions. A null result counts as false, as in a SQL WHERE clause."""
        numeric_check = let(
            {"number": self._number("test.field")},
            _evaluate_operator("number", "test.numbers", COMPARISONS),
        )
        text_check = let(
            {"text": self._text("test.field")},
            _evaluate_operator("text", "test.texts", (*COMPARISONS, "like")),
        )
        return f"forall({conditions}, test -> coalesce(if(test.texts IS NULL, {numeric_check}, {text_check}), false))"

    def sort_levels(self) -> Sql:
        """Return a valid request's ``sorts``, dropping skipped entries and keeping the first entry per field."""
        deduplicated = "filter(given, (entry, i) -> array_position(given.field, entry.field) = i + 1)"
        return let({"given": _entries("sorts")}, deduplicated)

    def sort_values(self, levels: Sql, level: int) -> list[tuple[Sql, bool]]:
        """Return the ``(expression, descending)`` sort keys that implement one stored sort level.

        Type and direction vary by request, so each combination gets its own key, which is null when unused.
        """
        entry = f"get({levels}, {level})"
        return [
            (
                f"if(({entry}.direction <=> 'desc') = {descending}, {get_value(f'{entry}.field')}, NULL)",
                descending,
            )
            for get_value in (self._number, self._text)
            for descending in (False, True)
        ]

    def spelled(self, field: Sql) -> Sql:
        """Return the row's value for a field as a string. Equal numbers produce the same string."""
        return f"coalesce({self._text(field)}, string({self._number(field)}))"

    def _condition(self, operator: Sql, operands: Sql) -> Sql:
        is_number = f"entry.field IN ({string_literals(self.numbers)})"
        return f"""named_struct(
            'field', entry.field,
            'operator', {operator},
            'texts', if({is_number}, NULL, {operands}),
            'numbers', if({is_number}, transform({operands}, digits -> {self._comparable_number("digits")}), NULL))"""

    def _text(self, field: Sql) -> Sql:
        return f"CASE {field} {' '.join(f'WHEN {string(n)} THEN {identifier(n)}' for n in self.texts)} END"

    def _number(self, field: Sql) -> Sql:
        cases = (
            f"WHEN {string(n)} THEN CAST({identifier(n)} AS {self._number_type})"
            for n in self.numbers
        )
        return f"CASE {field} {' '.join(cases)} END"

    @property
    def _number_type(self) -> str:
        return f"decimal(38, {self.scale + 1})"

    def _comparable_number(self, digits: Sql) -> Sql:
        """Cast a numeric string of any length to a decimal that preserves comparisons with every numeric field.

        Digits beyond ``scale`` collapse to their first non-zero digit, and out-of-range values are clamped.
        """
        truncated = rf"regexp_replace({digits}, r'(\.[0-9]{{{self.scale}}})0*([1-9])[0-9]*', '$1$2')"
        max_decimal = f"{'9' * (37 - self.scale)}.{'9' * (self.scale + 1)}"
        signed_limit = (
            f"if(startswith({digits}, '-'), '-{max_decimal}', '{max_decimal}')"
        )
        clamped = f"coalesce(try_cast({truncated} AS {self._number_type}), CAST({signed_limit} AS {self._number_type}))"
        return f"if({digits} IS NULL, NULL, {clamped})"


def _entries(column: str) -> Sql:
    return f"filter(coalesce({column}, array()), entry -> entry.field != '')"


def _evaluate_operator(value: Sql, operands: Sql, operators: Sequence[str]) -> Sql:
    binary_cases = " ".join(
        f"WHEN '{operator}' THEN {value} {operator} {operands}[0]"
        for operator in operators
    )
    return f"""CASE test.operator
        WHEN 'in' THEN array_contains({operands}, {value})
        WHEN 'not in' THEN size({operands}) = 0 OR NOT array_contains({operands}, {value})
        {binary_cases} END"""


def _normalize_like_pattern(pattern: Sql) -> Sql:
    return f"regexp_replace({pattern}, {string_literals(LIKE_ESCAPE_REWRITE)})"
