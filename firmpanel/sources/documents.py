"""Parse register XML into raw records.

Spark's XML reader returns partial results for a truncated file, whereas a register document must
be ingested all-or-nothing. Documents are therefore tokenized in Python tasks, which only extract
attribute text; filtering and type casting are in :mod:`firmpanel.operators.records`.
"""

import codecs
import re
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, islice
from typing import BinaryIO
from xml.etree.ElementTree import ParseError, XMLParser

from pyspark.sql import DataFrame

from firmpanel.schemas import INT, STRING, STRING_ARRAY, build_schema
from firmpanel.sources.files import (
    FileRow,
    decode_files,
    estimate_decode_tasks,
    open_file,
)

# The register's XML names: the record element, its attributes keyed by output column, and the two
# child elements with the attribute that is read from each.
RECORD_TAG = "Документ"
RECORD_ATTRIBUTES = {
    "kind": "ВидСубМСП",
    "status_raw": "ДатаСост",
    "inclusion_raw": "ДатаВклМСП",
    "category": "КатСубМСП",
    "sign_new": "ПризНовМСП",
    "sign_social": "СведСоцПред",
    "headcount_raw": "ССЧР",
}
ORGANISATION_TAG = "ОргВклМСП"
INN_ATTRIBUTE = "ИННЮЛ"
LICENSE_TAG = "СвЛиценз"
LICENSE_ATTRIBUTE = "НомЛиценз"

RAW_RECORD = build_schema(
    record_index=INT,
    **dict.fromkeys(RECORD_ATTRIBUTES, STRING),
    org_inns=STRING_ARRAY,
    license_numbers=STRING_ARRAY,
)

# A document decodes to either its raw records or a single row with only ``error`` set.
DECODED = build_schema(RAW_RECORD, error=STRING)

# Exceptions raised for XML syntax errors and for unknown or unsupported encodings.
XML_ERRORS = (ParseError, LookupError, ValueError)

# Encoding detection: leading bytes for UTF-32, the XML declaration for ASCII-compatible encodings.
_UTF32_SIGNATURES = {
    codecs.BOM_UTF32_LE: "utf-32",
    codecs.BOM_UTF32_BE: "utf-32",
    "<".encode("utf-32-le"): "utf-32-le",
    "<".encode("utf-32-be"): "utf-32-be",
}
_XML_ENCODING_PATTERN = re.compile(
    rb"""<\?xml\s[^>]*?encoding\s*=\s*["']([A-Za-z][\w.-]*)"""
)

_CHUNK_BYTES = 1 << 16
_MAX_BUFFERED_RECORDS = 50_000


class _RecordCollector:
    """Parser target that collects raw records without building an element tree."""

    def __init__(self) -> None:
        self._records: list[tuple] = []
        self._released = 0
        self._open: list[tuple | None] = []

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        record = None
        if self._open:
            parent = self._open[-1]
            if tag == RECORD_TAG:
                index = self._released + len(self._records)
                record = (
                    index,
                    *map(attributes.get, RECORD_ATTRIBUTES.values()),
                    [],
                    [],
                )
                self._records.append(record)
            elif parent and tag == ORGANISATION_TAG:
                parent[-2].append(attributes.get(INN_ATTRIBUTE))
            elif parent and tag == LICENSE_TAG:
                parent[-1].append(attributes.get(LICENSE_ATTRIBUTE))
        self._open.append(record)

    def end(self, tag: str) -> None:
        self._open.pop()

    def release(self) -> list[tuple]:
        """Remove and return the buffered records that precede the first unclosed record."""
        first_unclosed = next(filter(None, self._open), None)
        count = (
            first_unclosed[0] - self._released if first_unclosed else len(self._records)
        )
        completed, self._records = self._records[:count], self._records[count:]
        self._released += count
        return completed


def _read_chunks(stream: BinaryIO) -> Iterator[bytes | str]:
    """Read a document in chunks. The parser handles UTF-8 and UTF-16; others are decoded here."""
    head = stream.read(_CHUNK_BYTES)
    rest = iter(partial(stream.read, _CHUNK_BYTES), b"")
    head_without_bom = head.removeprefix(codecs.BOM_UTF8)
    declaration = _XML_ENCODING_PATTERN.match(head_without_bom)
    encoding = (
        declaration[1].decode()
        if declaration
        else _UTF32_SIGNATURES.get(head[:4], "utf-8")
    )
    if encoding.lower() == "utf-8":
        return chain([head], rest)
    # Validate the codec name: this raises if it is unknown or not a text encoding.
    "".encode(encoding)
    return codecs.iterdecode(chain([head_without_bom], rest), encoding)


def _stream_records(open_document: Callable[[], BinaryIO]) -> Iterator[tuple]:
    collector = _RecordCollector()
    parser = XMLParser(target=collector)
    with open_document() as stream:
        for chunk in _read_chunks(stream):
            parser.feed(chunk)
            yield from collector.release()
    parser.close()
    yield from collector.release()


def _check_well_formed(open_document: Callable[[], BinaryIO]) -> None:
    parser = XMLParser(target=object())
    with open_document() as stream:
        for chunk in _read_chunks(stream):
            parser.feed(chunk)
    parser.close()


def document_records(open_document: Callable[[], BinaryIO]) -> Iterator[tuple]:
    """Yield the raw records of a document. If it is malformed, raise before yielding any.

    To bound memory use, a document too large to buffer is validated in a separate pass.
    """
    records = _stream_records(open_document)
    buffered = list(islice(records, _MAX_BUFFERED_RECORDS))
    if len(buffered) == _MAX_BUFFERED_RECORDS:
        _check_well_formed(open_document)
    yield from buffered
    yield from records


def build_failure_row(error: Exception) -> tuple:
    """Build the :data:`DECODED` error row for an unreadable document."""
    return (*[None] * len(RAW_RECORD), f"{type(error).__name__}: {error}")


def _decode_file(file: FileRow) -> Iterator[tuple]:
    name = file["name"]
    try:
        for record in document_records(partial(open_file, file)):
            yield (name, *record, None)
    except XML_ERRORS as error:
        yield (name, *build_failure_row(error))


def decode_xml_files(files: DataFrame) -> DataFrame:
    """Decode every file in a file table into :data:`DECODED` rows prefixed with ``file_name``."""
    n_tasks = estimate_decode_tasks(files)
    if files.rdd.getNumPartitions() < n_tasks:
        files = files.repartition(n_tasks)
    return decode_files(
        files, _decode_file, build_schema(build_schema(file_name=STRING), DECODED)
    )
