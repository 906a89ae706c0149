"""Helpers for comparing results regardless of row order, with a tolerance for floating-point sums."""

import math
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.tables import SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


def _strip_timezones(table: pa.Table) -> pa.Table:
    fields = [
        (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    return table.cast(pa.schema(fields))


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, with timestamps as naive UTC datetimes."""
    return _to_tuples(_strip_timezones(df.toArrow()))


def _sort_key(row: Sequence) -> tuple:
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return exact_values, [
        f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same schema and rows as a DuckDB query over ``data_dir``."""
    actual = _strip_timezones(df.toArrow())
    expected = _strip_timezones(connect_duckdb(data_dir).sql(sql).to_arrow_table())
    assert (
        actual.schema == expected.schema
    ), f"found {actual.schema}, expected {expected.schema}"
    assert_rows_equal(_to_tuples(actual), _to_tuples(expected))
