"""Compare a DataFrame with the result of a DuckDB query."""

from __future__ import annotations

import math
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def _cast_matching_columns(
    table: pa.Table, predicate: Callable[[pa.DataType], bool], new_type: pa.DataType
) -> pa.Table:
    fields = (
        (field.name, new_type if predicate(field.type) else field.type)
        for field in table.schema
    )
    return table.cast(pa.schema(fields))


def _normalize_timestamps(table: pa.Table) -> pa.Table:
    return _cast_matching_columns(table, pa.types.is_timestamp, pa.timestamp("us"))


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows in a deterministic order, with naive UTC timestamps regardless of the system time zone."""
    return _sorted_rows(_normalize_timestamps(df.toArrow()))


def collect_dicts(df: DataFrame) -> list[dict]:
    return [dict(zip(df.columns, row)) for row in collect_rows(df)]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        non_floats = [value for value in row if not isinstance(value, float)]
        rounded = [f"{value + 0.0:.6g}" for value in row if isinstance(value, float)]
        comparable = (
            repr(value) if isinstance(value, (dict, list)) else value
            for value in non_floats + rounded
        )
        return [(type(value).__name__, value) for value in comparable]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_matches_sql(df: DataFrame, query: str, data_dir: str | Path) -> None:
    """Assert that `df` has the same schema and rows as the DuckDB query result, ignoring row order."""
    with connect_duckdb(data_dir) as connection:
        expected = _normalize_timestamps(connection.sql(query).to_arrow_table())
    actual = _normalize_timestamps(df.toArrow())
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    # Compare dates as epoch days, since Python cannot represent dates after the year 9999.
    tables = (
        _cast_matching_columns(table, pa.types.is_date32, pa.int32())
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(*map(_sorted_rows, tables)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows != {expected.num_rows}"
