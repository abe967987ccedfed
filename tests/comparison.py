"""Helpers for comparing results as multisets of rows, with a floating-point tolerance."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with every Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    expected = run_sql(query, data_dir)
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert result.schema.simpleString() == expected_schema.simpleString()
    actual = result.toArrow()
    assert_same_rows(_except_all(actual, expected), _except_all(expected, actual))


def assert_same_rows(actual: list, expected: list, tolerance: float = 1e-9) -> None:
    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert left == right or _is_close(
            left, right, tolerance
        ), f"{str(left)[:600]} != {str(right)[:600]}"


def _except_all(left: pa.Table, right: pa.Table) -> list[dict]:
    with duckdb.connect() as connection:
        connection.register("one", left)
        connection.register("other", right)
        return (
            connection.sql("FROM one EXCEPT ALL FROM other")
            .to_arrow_table()
            .to_pylist()
        )


def _row_sort_key(row) -> tuple:
    """Sort by non-float columns first, so that rounding error cannot reorder rows that have a key."""
    values = list(row.values()) if isinstance(row, dict) else list(row)
    return repr([value for value in values if not _is_float_valued(value)]), repr(
        values
    )


def _is_float_valued(value) -> bool:
    return isinstance(value[0] if isinstance(value, list) and value else value, float)


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            _is_close(left[key], right[key], tolerance) for key in left
        )
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right
