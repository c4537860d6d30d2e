"""Helpers for comparing two results, ignoring row order but not duplicates."""

import numpy as np


def to_dict_rows(result):
    """Convert a DataFrame, an Arrow table or an iterable of dicts to a list of dicts."""
    table = result.toArrow() if hasattr(result, "toArrow") else result
    return table.to_pylist() if hasattr(table, "to_pylist") else list(table)


def assert_rows_equal(actual, expected, tolerance=1e-6):
    actual, expected = (
        sorted(to_dict_rows(result), key=_row_sort_key) for result in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        for column, value in expected_row.items():
            if _is_inexact(value) and actual_row[column] is not None:
                assert np.shape(actual_row[column]) == np.shape(value), (
                    column,
                    actual_row,
                    expected_row,
                )
                assert np.allclose(actual_row[column], value, tolerance, 1e-9), (
                    column,
                    actual_row,
                    expected_row,
                )
            else:
                assert actual_row[column] == value, (column, actual_row, expected_row)


def _is_inexact(value):
    return isinstance(value, float | list | np.floating | np.ndarray)


def _row_sort_key(row):
    exact_values = [str(value) for value in row.values() if not _is_inexact(value)]
    return exact_values, [np.sum(value) for value in row.values() if _is_inexact(value)]
