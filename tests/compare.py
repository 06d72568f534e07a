"""Helpers for comparing results, ignoring row order and floating-point noise."""

import math

import duckdb

from tripcast.schemas import TABLES


def run_sql(query, data_dir):
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float):
        # Offset short decimals from rounding boundaries, where noise could change the sort order.
        return (1, round(value + math.pi * 1e-7, 6))
    return (0, 0) if value is None else (1, value)


def _strict_equals(left, right):
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_strict_equals, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected):
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _strict_equals(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"


def assert_matches_sql(result_df, query, data_dir):
    columns, rows = run_sql(query, data_dir)
    assert (
        result_df.columns == columns
    ), f"columns {result_df.columns} instead of {columns}"
    assert_same_rows(result_df.collect(), rows)
