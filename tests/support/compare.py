"""Helpers for comparing results with expected rows or a DuckDB reference query."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import duckdb
from pyspark.sql import DataFrame, SparkSession

from portledger.sources.tables import TABLE_COLUMNS

_DUCKDB_TYPES = {"int": "INTEGER", "string": "VARCHAR", "array<string>": "VARCHAR[]"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLE_COLUMNS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def assert_rows(
    result: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match, ignoring order and allowing for floating-point rounding."""
    actual = result.collect() if isinstance(result, DataFrame) else result
    actual, expected = (
        sorted(map(tuple, rows), key=_order) for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same columns, types and rows as the DuckDB query result."""
    expected = connect(data_dir).sql(sql)
    actual_types = {
        name: _DUCKDB_TYPES.get(dtype, dtype.upper()) for name, dtype in df.dtypes
    }
    expected_types = dict(zip(expected.columns, map(str, expected.types)))
    assert actual_types == expected_types, f"{actual_types} != {expected_types}"
    assert_rows(df.select(*expected.columns), expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config value, restoring it on exit."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and other is not None:
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def _order(row: tuple) -> list:
    return [(v is None, round(v, 6) if isinstance(v, float) else v) for v in row]
