"""Helpers for order-insensitive row comparison with a floating-point tolerance."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from wardcast.sources.tables import TABLE_SCHEMAS

_SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def get_file_mtimes(directory: Path) -> dict[str, int]:
    """Return the modification time of each Parquet file under a directory, keyed by relative path."""
    return {
        str(path.relative_to(directory)): path.stat().st_mtime_ns
        for path in directory.rglob("*.parquet")
    }


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""

    def count_shuffle_records(node) -> int:
        node_type = node.getClass().getSimpleName()
        children = node.children()
        if node_type == "AdaptiveSparkPlanExec":
            return count_shuffle_records(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return count_shuffle_records(node.plan())
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return node_records + sum(
            count_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return count_shuffle_records(df._jdf.queryExecution().executedPlan())


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence], tolerance=1e-9
) -> None:
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_row_sort_key) for side in (rows, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_dtypes = [
            (name, _to_spark_type(str(dtype).lower()))
            for name, dtype in zip(expected.columns, expected.types)
        ]
        assert (
            actual_df.dtypes == expected_dtypes
        ), f"{actual_df.dtypes} is not {expected_dtypes}"
        assert_same_rows(actual_df, expected.fetchall())


def _to_spark_type(dtype: str) -> str:
    return (
        f"array<{_to_spark_type(dtype[:-2])}>"
        if dtype.endswith("[]")
        else _SPARK_TYPES.get(dtype, dtype)
    )


def _row_sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that rounding errors cannot change the order."""
    flattened = [
        item
        for value in row
        for item in (value if isinstance(value, list) else [value])
    ]
    exact_key = ["" if isinstance(value, float) else repr(value) for value in flattened]
    return exact_key, [value for value in flattened if isinstance(value, float)]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, (tuple, list)) and isinstance(expected, (tuple, list)):
        return len(actual) == len(expected) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
