"""Slow, in-memory Python reference parser for register files, used to verify the Spark jobs."""

import io
import zipfile
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import date, datetime
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pyarrow.parquet as pq

from firmpanel.sources import documents


def _try_convert(convert: Callable, text: str | None) -> object:
    try:
        return convert(text)
    except (TypeError, ValueError):
        return None


def plain_date(text: str | None) -> date | None:
    return _try_convert(lambda value: datetime.strptime(value, "%d.%m.%Y").date(), text)


def reference_parse_number(text: str | None) -> float | None:
    return _try_convert(float, text)


@dataclass
class Record:
    kind: str | None
    status_raw: str | None
    inclusion_raw: str | None
    category: str | None
    sign_new: str | None
    sign_social: str | None
    headcount_raw: str | None
    org_inns: list[str | None]
    license_numbers: list[str | None]

    @property
    def outcome(self) -> str:
        raw_dates = filter(None, [self.status_raw, self.inclusion_raw])
        outcome_conditions = {
            "not_legal_entity": self.kind != "1",
            "no_status_date": not self.status_raw,
            "no_inn": not any(self.org_inns[:1]),
            "bad_date": not all(map(plain_date, raw_dates)),
            "kept": True,
        }
        return next(name for name, applies in outcome_conditions.items() if applies)

    @property
    def typed(self) -> tuple:
        status_date = plain_date(self.status_raw)
        return (
            next(iter(self.org_inns), None),
            status_date and status_date.year,
            status_date and status_date.month,
            plain_date(self.inclusion_raw),
            self.category,
            self.sign_new,
            self.sign_social,
            reference_parse_number(self.headcount_raw),
            "1" if set(self.license_numbers) - {None} else "2",
        )


def parse_records(content: bytes) -> list[Record] | None:
    """Parse the records of an XML document, or return None if it is malformed."""

    def get_attribute(element: minidom.Element, name: str) -> str | None:
        return dict(element.attributes.items()).get(name)

    def get_child_attributes(
        element: minidom.Element, tag: str, name: str
    ) -> list[str | None]:
        return [
            get_attribute(child, name)
            for child in element.childNodes
            if child.nodeName == tag
        ]

    try:
        root = minidom.parseString(content).documentElement
    except ExpatError:
        return None
    return [
        Record(
            *(
                get_attribute(element, name)
                for name in documents.RECORD_ATTRIBUTES.values()
            ),
            get_child_attributes(
                element, documents.ORGANISATION_TAG, documents.INN_ATTRIBUTE
            ),
            get_child_attributes(
                element, documents.LICENSE_TAG, documents.LICENSE_ATTRIBUTE
            ),
        )
        for element in root.getElementsByTagName(documents.RECORD_TAG)
    ]


def get_failure_reason(content: bytes) -> str | None:
    records = parse_records(content)
    if records is None:
        return "not_xml"
    return (
        "bad_date" if any(record.outcome == "bad_date" for record in records) else None
    )


def parse_firm_months(content: bytes) -> list[tuple]:
    if get_failure_reason(content):
        return []
    return [
        record.typed for record in parse_records(content) if record.outcome == "kept"
    ]


def xml_files(tables_dir: str) -> list[tuple[str, bytes]]:
    rows = pq.read_table(f"{tables_dir}/registry_xml.parquet").to_pylist()
    return [(row["file_name"], row["content"]) for row in rows]


def iter_archive_members(
    tables_dir: str, folder: str = ""
) -> Iterator[tuple[str, int, str, bytes]]:
    """Yield (archive, position, name, bytes) per member of each ``*.zip`` directly in a folder."""
    for row in pq.read_table(f"{tables_dir}/registry_archives.parquet").to_pylist():
        parent, _, archive_name = row["archive"].rpartition("/")
        if parent == folder and archive_name.endswith(".zip"):
            zip_file = zipfile.ZipFile(io.BytesIO(row["content"]))
            for position, entry in enumerate(zip_file.infolist()):
                yield archive_name, position, entry.filename, zip_file.read(entry)
