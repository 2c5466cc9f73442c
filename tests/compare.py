"""Compare results as multisets of rows, with a tolerance for floating-point error due to summation order."""

import math
import os

import duckdb

from groundtime.schemas import SCHEMAS


def connect(data_dir):
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = f"{data_dir}/{name}.parquet"
        if os.path.exists(path):
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def collect_sorted_rows(df, *columns):
    """Collect a small DataFrame as tuples in a deterministic order."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def _values_equal(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_same_rows(actual, expected):
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, want in zip(actual, expected):
        assert len(got) == len(want) and all(
            map(_values_equal, got, want)
        ), f"\n got {got}\n not {want}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, query, data_dir):
    """Assert that a DataFrame matches a DuckDB query over the same tables, and return the row count."""
    with connect(data_dir) as connection:
        cursor = connection.execute(query)
        assert df.columns == [column[0] for column in cursor.description]
        expected = cursor.fetchall()
    assert_same_rows(df.collect(), expected)
    return len(expected)
