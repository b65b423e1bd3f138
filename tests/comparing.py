"""Order-independent comparison of a job's output with the expected rows."""

import math
from inspect import getmembers, isfunction

from tests.brute_force import (
    index_jobs,
    language_jobs,
    match_jobs,
    request_jobs,
    search_jobs,
)

REFERENCE_JOBS = {
    name: function
    for module in (index_jobs, language_jobs, match_jobs, search_jobs, request_jobs)
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def _order(row):
    return repr([value for value in row if not isinstance(value, float)])


def _is_close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-13) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(actual, expected):
    """Assert that both inputs have the same rows, including duplicates, within floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_order) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"
