"""Helpers for comparing Spark results with DuckDB or other Spark results, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from epitide.sources.schemas import SOURCES


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with each source in ``data_dir`` registered as a view of the same name."""
    with duckdb.connect() as connection:
        for name in SOURCES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(file_pattern)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples, sorted by non-float columns, then float columns, nulls last."""
    table = _as_arrow(table)
    rows = zip(*(column.to_pylist() for column in table.columns))
    float_mask = [pa.types.is_floating(column.type) for column in table.columns]

    def row_sort_key(row: tuple) -> tuple:
        exact_keys = [
            _sort_key(value) for value, is_float in zip(row, float_mask) if not is_float
        ]
        return exact_keys, [
            _sort_key(value) for value, is_float in zip(row, float_mask) if is_float
        ]

    return sorted(rows, key=row_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual = _as_arrow(actual)
    expected = _as_arrow(expected)
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    assert_same_rows(actual, run_sql(data_dir, sql))


def _as_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"list<{data_type.value_type}>"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sort_key(value: object) -> tuple:
    if isinstance(value, float):
        return False, float(f"{value:.8g}")
    return value is None, repr(value) if isinstance(value, list | dict) else value


def _close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
