"""Helpers to compare Spark and DuckDB results, ignoring row order and with a floating-point tolerance."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB database with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    with connect(data_dir) as connection:
        expected = pa.table(connection.sql(sql))
    actual = actual_df.toArrow()
    assert actual.column_names == expected.column_names
    assert [_type_category(t) for t in actual.schema.types] == [
        _type_category(t) for t in expected.schema.types
    ]
    assert_same_rows(_rows(actual), _rows(expected))


def assert_same_rows(actual, expected) -> None:
    actual, expected = (
        sorted(map(tuple, rows), key=_order) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def _type_category(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {data_type.value_type}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _rows(table: pa.Table) -> list[tuple]:
    columns = (
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def _order(row: tuple) -> tuple:
    """Return a sort key with non-float columns first, so that rounding errors cannot reorder rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_match(found, wanted) -> bool:
    if isinstance(wanted, (list, tuple)):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        # Distances between nearly equal unit vectors are only accurate in absolute terms.
        abs_tol = 1e-14 if abs(wanted) >= 1e-9 else 0.0
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=abs_tol)
    return found == wanted
