"""Synthetic tables covering the edge cases that the schemas allow.

Values are sampled from short lists, so ties, duplicates and nulls are common. One skewed firm has
a third of the rows, whole months and years are missing, and the industry hierarchy is deeply nested.
"""

import random
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from firmpanel.schemas import (
    ACCOUNT_LINES,
    GRANT,
    LOADED_FIRM_MONTH,
    STRING,
    build_schema,
)
from tests.builders import STATEMENT_SCHEMA, make_grant, month, statement, utc_datetime

_SKEWED_INN = "0000000000"
_INNS = [f"{i:010d}" for i in range(1, 90)] + ["0123456789", "0123456789 ", "12", "я"]
_INDUSTRY_CODES = [f"{i // 3:02d}.{i % 3}" for i in range(40)]
_HEADCOUNTS = [None, 0.0, 1.0, 2.5, 7.0, 7.0, -3.0] * 9 + [float("nan"), float("inf")]
_PERIODS = [
    (year, month_number)
    for year in (1999, *range(2019, 2025), 2025, 2026)
    for month_number in (1, 2, 3, 6, 7, 11, 12)
    if (year, month_number) != (2022, 1)
]


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    annual_rows = _generate_statements(rng, 1_500)
    constant_rows = [
        statement(f"steady {i}", year, line_1600=1.0, line_1300=1.0)
        for i in range(2)
        for year in range(2019 + i, 2025)
    ]
    register_rows = [month(row["inn"], row["year"], 2) for row in constant_rows]
    hierarchy = zip(
        _INDUSTRY_CODES[:30],
        [None, *_INDUSTRY_CODES[:24], None, *_INDUSTRY_CODES[25:29]],
    )
    tables = {
        "firm_months": (LOADED_FIRM_MONTH, _generate_firm_months(rng) + register_rows),
        "annual_statements": (
            STATEMENT_SCHEMA,
            annual_rows + rng.choices(annual_rows, k=40) + constant_rows,
        ),
        "statement_updates": (STATEMENT_SCHEMA, _generate_statements(rng, 6)),
        "support_grants": (GRANT, _generate_grants(rng)),
        "industry_codes": (
            build_schema(code=STRING, parent_code=STRING),
            [{"code": code, "parent_code": parent} for code, parent in hierarchy],
        ),
    }
    for name, (schema, rows) in tables.items():
        rng.shuffle(rows)
        arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def _sample_skewed_inn(rng: random.Random, inns: list) -> str:
    return _SKEWED_INN if rng.random() < 1 / 3 else rng.choice(inns)


def _generate_firm_months(rng: random.Random) -> list[dict]:
    choice = rng.choice
    rows = [
        month(
            _sample_skewed_inn(rng, _INNS),
            *choice(_PERIODS),
            inclusion_date=choice(
                [None, date(2016, 8, 1), date(2023, 6, 30), date(2023, 7, 1)]
            ),
            region=choice([None, "", "07", "07", "7", "Я"]),
            category=choice(
                [None, "", "1", "1", "2", "3", "03", " 1", "x", "-1", "1234567890"]
            ),
            sign_new=choice([None, "1", "2"]),
            sign_social=choice([None, "1", "2"]),
            headcount=choice(_HEADCOUNTS),
            main_okved=choice([None, "", "4", *_INDUSTRY_CODES]),
            other_okved=choice(
                [None, [], [None], rng.choices([None, "", *_INDUSTRY_CODES], k=2)]
            ),
            license=choice([None, "1", "2", "2", "1 "]),
            source_tag=choice(["data-1", "data-2", "Data-2", "007", "_late"]),
            loaded_at=utc_datetime(choice([2024, 2025, 2026]), 1, 1),
        )
        for _ in range(3_000)
    ]
    return rows + rng.choices(rows, k=200)


def _generate_statements(rng: random.Random, n_rows: int) -> list[dict]:
    choice = rng.choice
    amounts = [None, None, 0.0, -0.0, 1.0, 2.0, 5.0, -4.0, 0.5, 1000.0]
    return [
        statement(
            _sample_skewed_inn(rng, [None, "", *_INNS]),
            choice(range(2017, 2026)),
            region=choice([None, "07", "08"]),
            okved_section=choice([None, "G", "G", "G", "g"]),
            okved=choice([None, "4", "47.1", "47.2"]),
            age=choice([None, -2, 0, 7]),
            outlier=choice([None, 0, 0, 1, 2]),
            filed=choice([None, 0, 1, 1]),
            eligible=choice([None, 0, *[1] * 20]),
            financial=choice([None, 1, *[0] * 20]),
            exemption_criteria=choice([None, "None", "none ", *["none"] * 30]),
            **{line: choice(amounts) for line in ACCOUNT_LINES if line != "line_1600"},
            line_1600=choice([None, 0.0, -1.0, 1e3, 1e5, *map(float, range(1, 21))]),
        )
        for _ in range(n_rows)
    ]


def _generate_grants(rng: random.Random) -> list[dict]:
    choice = rng.choice
    rows = [
        make_grant(
            grant_id,
            _sample_skewed_inn(rng, [None, "stranger", *_INNS[::2]]),
            choice(
                [
                    None,
                    *(
                        date(choice(range(2018, 2027)), choice([1, 4, 12]), 28)
                        for _ in range(9)
                    ),
                ]
            ),
            support_form=choice([None, "", "loan", " Loan ", "loan\t", "ЗАЁМ"]),
            amount=choice(
                [
                    None,
                    Decimal("0.10"),
                    Decimal("-5.00"),
                    Decimal("9999999999999999.99"),
                ]
            ),
        )
        for grant_id in range(120)
    ]
    return rows + rng.choices(rows, k=30)
