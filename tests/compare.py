"""Test helpers for comparing Spark results with DuckDB query results and with each other."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, folder: str | Path) -> pa.Table:
    """Run a DuckDB query with each Parquet table in the folder registered as a view of the same name."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(query).to_arrow_table()


def _sort_key(value: object) -> str:
    if isinstance(value, float):
        return f"{value + 0.0:.6e}"
    if isinstance(value, dict):
        return _sort_key(
            sorted(value.values(), key=lambda item: isinstance(item, (float, list)))
        )
    if isinstance(value, list):
        return "|".join(map(_sort_key, value))
    return repr(value) if isinstance(value, str) else str(value)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-15, abs_tol=1e-7) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            _values_match(left[key], right[key]) for key in left
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    actual_rows, expected_rows = (
        sorted(table.to_pylist(), key=_sort_key) for table in (actual, expected)
    )
    first_mismatch = next(
        (pair for pair in zip(actual_rows, expected_rows) if not _values_match(*pair)),
        None,
    )
    assert (
        first_mismatch is None
    ), f"got {first_mismatch[0]}, expected {first_mismatch[1]}"
    assert len(actual_rows) == len(expected_rows)
