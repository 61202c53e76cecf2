"""Helpers for comparing tables regardless of row order."""

import math

from pyspark.sql import DataFrame


def collect_rows(table) -> list[tuple]:
    """Collect a Spark DataFrame or Arrow table into a list of tuples."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def _row_sort_key(row: tuple) -> list:
    """Build a sort key with exact values first, so floating-point error cannot reorder rows."""
    values = sorted(row, key=lambda value: isinstance(value, (float, list)))
    return [
        (value is None, isinstance(value, (float, list)), value) for value in values
    ]


def _is_close(actual, expected, rel: float, absolute: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(a, b, rel, absolute) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=rel, abs_tol=absolute)
    return actual == expected


def assert_rows_equal(
    actual, expected, rel: float = 1e-9, absolute: float = 1e-12
) -> None:
    """Assert that both tables contain the same rows in any order, comparing floats within the tolerances."""
    actual_rows, expected_rows = (
        sorted(t if isinstance(t, list) else collect_rows(t), key=_row_sort_key)
        for t in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for a, b in zip(actual_rows, expected_rows):
        assert _is_close(list(a), list(b), rel, absolute), f"{a} instead of {b}"
