"""Order-independent DataFrame comparisons, with a tolerance for floating-point sums."""

import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(tables_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB with each Parquet table in ``tables_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(tables_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql))


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples of plain Python values."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def assert_rows_equal(
    actual: DataFrame, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that ``actual`` contains exactly the expected rows, in any order."""
    actual_rows = sorted(collect_rows(actual), key=_row_sort_key)
    expected_rows = sorted(expected, key=_row_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows):
        rows_match = all(
            _values_match(a, b, tolerance)
            for a, b in zip(row, expected_row, strict=True)
        )
        assert rows_match, f"found {row}, expected {expected_row}"


def assert_matches_sql(actual: DataFrame, tables_dir: str, sql: str) -> None:
    """Assert that ``actual`` has the same columns, types and rows as the result of ``sql``."""
    expected = run_sql(tables_dir, sql)
    assert _schema_signature(actual.limit(0).toArrow().schema) == _schema_signature(
        expected.schema
    )
    assert_rows_equal(actual, collect_rows(expected))


def _schema_signature(schema: pa.Schema) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).split("<")[0].split("[")[0]) for field in schema
    ]


def _row_sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point error does not reorder rows."""
    exact_values = [
        repr(value.timestamp() if isinstance(value, datetime) else value)
        for value in row
        if not isinstance(value, float)
    ]
    return exact_values, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
