"""Builders for small test inputs. All firms, figures and corrupt files are synthetic."""

import io
import zipfile
from collections.abc import Iterable
from datetime import date, datetime, timezone
from pathlib import Path
from xml.sax.saxutils import quoteattr

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from firmpanel.schemas import (
    ACCOUNT_LINES,
    DATE,
    DOUBLE,
    GRANT,
    INT,
    LOADED_FIRM_MONTH,
    STRING,
    build_schema,
)
from firmpanel.sources.tables import create_local_df

STATEMENT_SCHEMA = build_schema(
    year=INT,
    inn=STRING,
    region=STRING,
    creation_date=DATE,
    dissolution_date=DATE,
    age=INT,
    **dict.fromkeys(["okved_section", "okved", "okopf", "okfc", "oktmo"], STRING),
    **dict.fromkeys(
        ["filed", "imputed", "simplified", "articulated", "totals_adjustment"], INT
    ),
    outlier=INT,
    **dict.fromkeys([*ACCOUNT_LINES, "line_2410"], DOUBLE),
    eligible=INT,
    financial=INT,
    exemption_criteria=STRING,
)


def utc_datetime(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def table(spark: SparkSession, schema: StructType, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from dictionaries, filling missing columns with null."""
    return create_local_df(
        spark, [tuple(map(row.get, schema.names)) for row in rows], schema
    )


def month(inn: str, year: int, month_number: int, **overrides: object) -> dict:
    defaults = {"source_tag": "data-1", "loaded_at": utc_datetime(2024, 1, 1)}
    return {"inn": inn, "year": year, "month": month_number, **defaults, **overrides}


def register(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, LOADED_FIRM_MONTH, rows)


def statement(inn: str | None, year: int, **overrides: object) -> dict:
    defaults = {"eligible": 1, "financial": 0, "exemption_criteria": "none", "filed": 1}
    return {"inn": inn, "year": year, **defaults, **overrides}


def statements(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, STATEMENT_SCHEMA, rows)


def make_grant(
    grant_id: int, inn: str | None, decided_on: date | None, **overrides: object
) -> dict:
    defaults = {"recorded_at": utc_datetime(2024, 1, 1)}
    return {
        "grant_id": grant_id,
        "inn": inn,
        "decided_on": decided_on,
        **defaults,
        **overrides,
    }


def grants(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, GRANT, rows)


def record(
    inn: str | None = "0000000001",
    status: str | None = "10.01.2024",
    *,
    kind: str | None = "1",
    included: str | None = "01.08.2016",
    headcount: str | None = "7",
    children: str = "",
) -> str:
    """Build one XML record. None omits the attribute or, for ``inn``, the organisation element."""
    attributes = {
        "ВидСубМСП": kind,
        "ДатаСост": status,
        "ДатаВклМСП": included,
        "КатСубМСП": "1",
        "ПризНовМСП": "2",
        "СведСоцПред": "2",
        "ССЧР": headcount,
    }
    xml_attributes = [
        f"{name}={quoteattr(value)}"
        for name, value in attributes.items()
        if value is not None
    ]
    organisation = "" if inn is None else f"<ОргВклМСП ИННЮЛ={quoteattr(inn)}/>"
    return f"<Документ {' '.join(xml_attributes)}>{organisation}{children}</Документ>"


def make_xml_document(*records: str, encoding: str = "UTF-8") -> bytes:
    text = (
        f'<?xml version="1.0" encoding="{encoding}"?>\n<Файл>{"".join(records)}</Файл>'
    )
    return text.encode(encoding)


def archive(
    *members: tuple[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as zip_file:
        for name, content in members:
            zip_file.writestr(name, content)
    return buffer.getvalue()


def snapshot(*records: str) -> bytes:
    """Build a ZIP archive containing a single valid XML file."""
    return archive(("records.xml", make_xml_document(*records)))


def write_files(folder: Path, files: dict[str, bytes]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def get_parquet_mtimes(folder: str | Path) -> dict[str, int]:
    """Return the modification time of each Parquet file under ``folder``, to detect rewrites."""
    paths = Path(folder).rglob("*.parquet")
    return {str(path.relative_to(folder)): path.stat().st_mtime_ns for path in paths}
