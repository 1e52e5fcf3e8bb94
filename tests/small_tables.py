"""Helpers for running predefined queries on small, hand-written input tables."""

from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from firmpanel.schemas import GRANT, LOADED_FIRM_MONTH, LONG, STRING, build_schema
from tests.builders import STATEMENT_SCHEMA, statement

_SCHEMAS = {
    "firm_months": LOADED_FIRM_MONTH,
    "annual_statements": STATEMENT_SCHEMA,
    "support_grants": GRANT,
    "industry_codes": build_schema(code=STRING, parent_code=STRING),
    "legacy_months": build_schema(
        **dict.fromkeys(["inn", "inclusion_date", "headcount"], STRING),
        **dict.fromkeys(
            ["year", "month", "category", "sign_new", "sign_social", "license"], LONG
        ),
    ),
}


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write each named table to Parquet, filling columns missing from a row with null."""
    for name, rows in tables.items():
        table = pa.Table.from_pylist(list(rows), to_arrow_schema(_SCHEMAS[name]))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def make_cohort_statement(
    inn: str | None, year: int, lines: dict[int, float | None], **overrides: object
) -> dict:
    """Build a cohort statement row with the given line items."""
    line_columns = {f"line_{code}": value for code, value in lines.items()}
    return statement(inn, year, **line_columns, **overrides)
