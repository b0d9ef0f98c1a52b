"""Helpers for comparing results."""

import io
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, redirect_stdout

import duckdb
import pytest
from pyspark.sql import DataFrame, Row, SparkSession

from salesnest.sources.schemas import SCHEMAS

# Simulate large tables by disabling automatic broadcast joins and AQE partition coalescing.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with the tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def frozen(value):
    """Recursively convert lists, dicts and Rows to tuples for hashing and comparison."""
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(frozen, value)) if isinstance(value, list | tuple) else value


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return [frozen(row) for row in (df.select(*columns) if columns else df).collect()]


def assert_rows_equal(df: DataFrame, expected: list | DataFrame) -> None:
    """Assert that the rows match, including duplicate counts and ignoring order."""
    expected_rows = expected.collect() if isinstance(expected, DataFrame) else expected
    assert Counter(collect_rows(df)) == Counter(map(frozen, expected_rows))


class Result:
    """An eager snapshot of a DataFrame's columns, physical plan and rows for later assertions."""

    def __init__(self, df: DataFrame):
        self.columns = df.columns
        self.plan = df._jdf.queryExecution().executedPlan().toString()
        self._rows = df.collect()

    def collect(self) -> list[Row]:
        return self._rows


def assert_matches_sql(df: DataFrame | Result, data_dir: str, sql: str) -> None:
    """Assert that columns and rows match DuckDB's, ignoring row order and float rounding error."""
    expected = connect_duckdb(data_dir).sql(sql)
    assert df.columns == expected.columns
    actual_rows = sorted(map(frozen, df.collect()), key=_sort_key)
    expected_rows = sorted(map(frozen, expected.fetchall()), key=_sort_key)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            assert actual_row == tuple(map(_approx_if_float, expected_row))


def get_executed_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _sort_key(row: tuple) -> tuple:
    floats = [value for value in row if isinstance(value, float)]
    return repr([float if isinstance(value, float) else value for value in row]), floats


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-12, abs=1e-9) if isinstance(value, float) else value
    )
