"""Helpers for comparing job output with expected results from DuckDB or plain Python."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime

import duckdb
from pyspark.sql import DataFrame

from tillroll.definitions import build_definition_sql
from tillroll.schemas import TABLE_SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for table in TABLE_SCHEMAS:
        connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


def query_definition(data_dir: str, name: str, query: str = "FROM {}") -> list[tuple]:
    """Run ``query`` in DuckDB with ``{}`` replaced by the SQL definition ``name`` and return its rows."""
    with connect(data_dir) as connection:
        return connection.sql(
            query.format(f"({build_definition_sql(name)})")
        ).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, converting timestamps to naive UTC datetimes."""

    def normalise_timestamp(value):
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime)
            else value
        )

    return [tuple(map(normalise_timestamp, row)) for row in df.collect()]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, with a tolerance only for floating-point values."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert left == right or (
            len(left) == len(right) and all(map(_is_close, left, right))
        ), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_definition(actual: DataFrame, data_dir: str, name: str) -> None:
    with connect(data_dir) as connection:
        expected = connection.sql(build_definition_sql(name))
        assert actual.columns == expected.columns
        assert_same_rows(actual, expected.fetchall())


def _is_close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-7)
    return one == other


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [round(value, 5) for value in row if isinstance(value, float)]
