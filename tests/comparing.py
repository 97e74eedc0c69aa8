"""Assertions that compare a DataFrame with expected rows or a DuckDB query result."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from invoicemill.sources.datasets import TABLE_SCHEMAS, table_path


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, with timestamps in UTC."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def _sort_key(row: tuple) -> tuple:
    """Sort on non-float values first, so floating-point error in a sum cannot change the order."""
    exact = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return exact, [
        f"{value + 0.0:.7e}" if isinstance(value, float) else "" for value in row
    ]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows_equal(actual: DataFrame, expected: DataFrame | Iterable[tuple]) -> None:
    """Assert that the rows match in any order, counting duplicates and allowing float tolerance."""
    expected = (
        collect_rows(expected)
        if isinstance(expected, DataFrame)
        else map(tuple, expected)
    )
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"


def run_sql(statement: str, dataset: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in a dataset directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            path = Path(table_path(dataset, table))
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE TABLE {table} AS FROM read_parquet(?)", [str(files)]
            )
        return connection.sql(statement).to_arrow_table()


def _type_name(dtype: pa.DataType) -> str:
    if pa.types.is_list(dtype):
        return f"list of {_type_name(dtype.value_type)}"
    return "timestamp" if pa.types.is_timestamp(dtype) and dtype.tz else str(dtype)


def assert_matches_sql(actual: DataFrame, statement: str, dataset: str) -> None:
    """Assert that column names, column types and rows match the SQL statement's result."""
    expected = run_sql(statement, dataset)
    schema = actual.limit(0).toArrow().schema
    actual_fields, expected_fields = (
        [(f.name, _type_name(f.type)) for f in s] for s in (schema, expected.schema)
    )
    assert actual_fields == expected_fields, f"{actual_fields} != {expected_fields}"
    assert_rows_equal(actual, collect_rows(expected))
