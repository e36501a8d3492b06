"""Helpers for comparing results as multisets of rows, with a floating-point tolerance."""

import datetime
import math
from pathlib import Path

import duckdb
import pyarrow as pa


def run_sql(sql, data_dir):
    """Run a query in DuckDB with each table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def collect_rows(table):
    """Collect a DataFrame or Arrow table as tuples, preserving timestamp time zones."""
    if not isinstance(table, pa.Table):
        table = table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _sort_key(row):
    """Build a sort key with non-float values first, so rounding errors do not reorder rows."""
    exact_values = [
        repr(value.timestamp() if isinstance(value, datetime.datetime) else value)
        for value in row
        if not isinstance(value, float)
    ]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_equal(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float | int):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(
            a, b, rel_tol=tolerance
        )
    return a == b


def assert_rows_equal(actual, expected, tolerance=1e-9):
    """Assert that both inputs have the same rows, including duplicates, in any order."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else collect_rows(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        is_equal = all(
            _values_equal(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert is_equal, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result, sql, data_dir):
    """Assert that `result` has the same column names, types and rows as a DuckDB query."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = run_sql(sql, data_dir)

    def get_schema(table):
        return [(f.name, str(f.type).split("[")[0]) for f in table.schema]

    assert get_schema(actual) == get_schema(
        expected
    ), f"{get_schema(actual)} differs from {get_schema(expected)}"
    assert_rows_equal(actual, expected)
