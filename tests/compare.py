"""Helpers for comparing Spark results with DuckDB reference queries."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "trips",
    "trip_texts",
    "landing_files",
    "landing_lines",
    "load_requests",
    "documents",
)


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES:
            if (path := Path(data_dir, f"{table}.parquet")).exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(query))


def collect_rows(table: pa.Table | DataFrame) -> list[tuple]:
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )


def assert_matches_sql(result_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the DataFrame and the DuckDB query have the same column names, types and rows, ignoring row order."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, query)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def assert_same_rows(
    actual: Iterable[Sequence] | DataFrame, expected: Iterable[Sequence] | DataFrame
) -> None:
    """Assert that the rows are equal as multisets, allowing for floating-point error due to summation order."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def _sort_key(row: Sequence) -> tuple:
    non_float_key = ["" if isinstance(value, float) else repr(value) for value in row]
    return non_float_key, [
        f"{value + 0.0:.9e}" for value in row if isinstance(value, float)
    ]
