"""Helpers for comparing Spark and DuckDB results as multisets of typed rows."""

import hashlib
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "job_dump",
    "job_delta",
    "csv_lines",
    "job_archive",
    "label_map",
    "text_vectors",
)


def run_sql(statement: str, data_dir: str | Path, **extra_tables: pa.Table) -> pa.Table:
    with duckdb.connect(config={"memory_limit": "8GB"}) as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Doubles are compared with a tolerance, because floating-point sums depend on summation order.
    """
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert _columns(actual) == _columns(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of plain tuples, nulls first."""
    rows = (tuple(row) for row in (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_rows(df, column)]


def _columns(table: pa.Table) -> list[tuple]:
    dtypes = (
        [dtype.value_type] if pa.types.is_list(dtype) else dtype
        for dtype in table.schema.types
    )
    return list(zip(table.column_names, dtypes))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    float_mask = [pa.types.is_floating(field.type) for field in table.schema]

    def get_sort_key(row: tuple) -> tuple:
        exact_key = repr(
            [value for value, is_double in zip(row, float_mask) if not is_double]
        )
        doubles = [value for value, is_double in zip(row, float_mask) if is_double]
        return exact_key, [
            (0, value) if isinstance(value, float) else (1, str(value))
            for value in doubles
        ]

    return sorted(zip(*map(_to_comparable_values, table.columns)), key=get_sort_key)


def _to_comparable_values(column: pa.ChunkedArray) -> list:
    if pa.types.is_list(column.type):
        return [
            (
                hashlib.sha1(vector.values.to_numpy()).hexdigest()
                if vector.is_valid
                else None
            )
            for vector in column
        ]
    return ["NaN" if value != value else value for value in column.to_pylist()]


def _is_close(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return ours == theirs
