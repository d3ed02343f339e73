"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tests.samples import TABLE_SCHEMAS


def run_sql(text: str, data_dir: str, **overrides: pa.Table) -> pa.Table:
    """Run a DuckDB query on the input tables in ``data_dir``, with optional table overrides."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS | overrides:
            path = Path(data_dir, f"{name}.parquet")
            if name in overrides:
                connection.register(name, overrides[name])
            elif path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(text).to_arrow_table()


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows sorted in an order that is robust to small floating-point differences."""
    table = result.toArrow() if isinstance(result, DataFrame) else result

    def sort_key(row: tuple) -> tuple:
        exact = [value for value in row if type(value) is not float]
        exact = [
            value.timestamp() if isinstance(value, datetime) else value
            for value in exact
        ]
        return (
            repr(exact),
            [value is None for value in row],
            [v for v in row if type(v) is float],
        )

    return sorted(
        zip(*[column.to_pylist() for column in table.columns], strict=True),
        key=sort_key,
    )


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, column order and rows (including duplicates) match."""
    assert actual.schema.names == expected.schema.names
    actual_rows = sorted_rows(actual)
    expected_rows = sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(v, rel=1e-9, abs=1e-9) if type(v) is float else v
                for v in expected_row
            ]
            assert list(actual_row) == approx_row, f"{actual_row} != {expected_row}"
