"""Tests for parsing XML into raw records and firm-month rows. Malformed inputs are synthetic."""

import io
from dataclasses import astuple
from datetime import date
from xml.etree.ElementTree import ParseError

import pytest

from firmpanel.functions import queries as field_queries
from firmpanel.operators import queries as operator_queries
from firmpanel.operators.records import extract_raw_records
from firmpanel.plans.ingest import read_xml_folder
from firmpanel.sources.documents import decode_xml_files, document_records
from firmpanel.sources.files import list_folder
from firmpanel.sources.queries import scan_xml_records
from tests import plain_reading
from tests.builders import make_xml_document, write_files, record
from tests.comparing import assert_rows_equal, collect_rows, run_sql


def read(spark, tmp_path, files):
    """Write ``files`` to a folder, ingest it, and return the firm-month rows and error log."""
    df = read_xml_folder(
        spark, write_files(tmp_path / "xml", files), str(tmp_path / "errors")
    )
    return df, spark.read.parquet(str(tmp_path / "errors"))


def test_parses_record_into_typed_columns(spark, tmp_path):
    df, _ = read(
        spark, tmp_path, {"a.xml": make_xml_document(record("0012", "1.2.2024"))}
    )
    assert_rows_equal(
        df, [("a.xml", "0012", 2024, 2, date(2016, 8, 1), "1", "2", "2", 7.0, "2")]
    )


def test_filters_invalid_records_without_failing_document(spark, tmp_path):
    content = make_xml_document(
        *(record(kind=kind) for kind in ("2", " 1 ", "", None)),
        *(record(status=status) for status in ("", None)),
        *(record(inn) for inn in ("", None)),
        record(None, children='<ОргВклМСП/><ОргВклМСП ИННЮЛ="second"/>'),
        record(None, children='<Прежнее><ОргВклМСП ИННЮЛ="wrapped"/></Прежнее>'),
        record(kind="2", status="31.02.2024"),
        record("first", children='<ОргВклМСП ИННЮЛ="second"/>'),
    )
    df, errors_df = read(spark, tmp_path, {"a.xml": content})
    assert_rows_equal(df.select("inn"), [("first",)])
    assert errors_df.isEmpty()


def test_parses_optional_fields_and_license_flag(spark, tmp_path):
    content = make_xml_document(
        record("blank", included="", headcount="1,5", children="<СвЛиценз/>"),
        record(
            "absent", included=None, headcount=None, children='<СвЛиценз НомЛиценз=""/>'
        ),
        record(
            "second", included=None, children='<СвЛиценз/><СвЛиценз НомЛиценз="1"/>'
        ),
        record(
            "wrapped", included=None, children='<Иное><СвЛиценз НомЛиценз="1"/></Иное>'
        ),
    )
    df, _ = read(spark, tmp_path, {"a.xml": content})
    assert_rows_equal(
        df.select("inn", "inclusion_date", "headcount", "license"),
        [
            ("blank", None, None, "2"),
            ("absent", None, None, "1"),
            ("second", None, 7.0, "1"),
            ("wrapped", None, 7.0, "2"),
        ],
    )


def test_failed_documents_are_dropped_entirely_and_logged(spark, tmp_path):
    valid_xml = make_xml_document(record())
    malformed_files = {
        "unclosed.xml": valid_xml.removesuffix("</Файл>".encode()),
        "empty.xml": b"",
        "ampersand.xml": make_xml_document(record(), "a & b"),
        "misdeclared.xml": valid_xml.decode().encode("cp1251"),
        "no-text-encoding.xml": valid_xml.replace(b"UTF-8", b"zlib"),
        "unknown-encoding.xml": valid_xml.replace(b"UTF-8", b"no-such-code"),
    }
    bad_date_files = {
        "status.xml": make_xml_document(record(), record(status="31.02.2024")),
        "entry.xml": make_xml_document(record(), record(included="2016-08-01")),
    }
    valid_files = {
        "_underscore.xml": valid_xml,
        ".dot: [и] пробел%20.xml": valid_xml,
        "windows.xml": make_xml_document(record(), encoding="windows-1251"),
        "marked.xml": b"\xef\xbb\xbf" + valid_xml,
        **{
            f"{encoding}.xml": make_xml_document(
                record(), "<!--", "ж" * 50_000, "-->", encoding=encoding
            )
            for encoding in (
                "utf8",
                "UTF-16",
                "UTF-32",
                "UTF-32BE",
                "GB18030",
                "Shift_JIS",
            )
        },
    }
    df, errors_df = read(
        spark, tmp_path, malformed_files | bad_date_files | valid_files
    )
    assert_rows_equal(
        df.select("file_name"), [(file_name,) for file_name in valid_files]
    )
    expected_reasons = dict.fromkeys(malformed_files, "not_xml") | dict.fromkeys(
        bad_date_files, "bad_date"
    )
    assert_rows_equal(errors_df.select("file_name", "reason"), expected_reasons.items())
    assert (
        "31.02.2024"
        in dict(errors_df.select("file_name", "error").collect())["status.xml"]
    )


def test_extracts_nested_records_and_ignores_root_comments_and_cdata(spark, tmp_path):
    nested_xml = make_xml_document(
        f"<Раздел>{record('outer', children=record('inner'))}</Раздел>",
        f"<!-- {record('comment')} --><![CDATA[{record('text')}]]>",
        "<Документ><ОргВклМСП ИННЮЛ='&#48;7'/></Документ>",
    )
    folder = write_files(
        tmp_path, {"nested.xml": nested_xml, "root.xml": record("root").encode()}
    )
    records_df = extract_raw_records(decode_xml_files(list_folder(spark, folder)))
    expected = [(0, ["outer"]), (1, ["inner"]), (2, ["07"])]
    assert_rows_equal(records_df.select("record_index", "org_inns"), expected)


def test_large_document_is_parsed_atomically():
    content = make_xml_document(*(record(str(i)) for i in range(60_000)))
    actual = [
        (raw_record[0], raw_record[-2])
        for raw_record in document_records(lambda: io.BytesIO(content))
    ]
    assert actual == [(i, [str(i)]) for i in range(60_000)]
    with pytest.raises(ParseError):
        next(document_records(lambda: io.BytesIO(content[:-1])))


@pytest.fixture(scope="module")
def sample_records(sample_tables):
    return [
        (file_name, record_index, raw_record)
        for file_name, content in plain_reading.xml_files(sample_tables)
        for record_index, raw_record in enumerate(
            plain_reading.parse_records(content) or []
        )
    ]


@pytest.mark.parametrize(
    ("query", "columns_of"),
    [
        (scan_xml_records, astuple),
        (
            operator_queries.filter_legal_entities,
            lambda raw: raw.kind == "1" and astuple(raw),
        ),
        (
            operator_queries.filter_status_date_present,
            lambda raw: raw.status_raw and astuple(raw),
        ),
        (
            operator_queries.filter_firm_id_present,
            lambda raw: raw.typed[0] and (*astuple(raw), raw.typed[0]),
        ),
        (field_queries.record_months, lambda raw: (raw.status_raw, *raw.typed[1:3])),
        (
            field_queries.record_inclusion_dates,
            lambda raw: (raw.inclusion_raw, raw.typed[3]),
        ),
        (
            field_queries.record_headcounts,
            lambda raw: (raw.headcount_raw, raw.typed[7]),
        ),
        (
            field_queries.record_license_flags,
            lambda raw: (raw.license_numbers, raw.typed[8]),
        ),
    ],
)
def test_queries_match_reference_parser(
    spark, sample_tables, sample_records, query, columns_of
):
    expected = [
        (file_name, record_index, *values)
        for file_name, record_index, raw_record in sample_records
        if (values := columns_of(raw_record))
    ]
    assert_rows_equal(query(spark, sample_tables), expected)


def test_projection_matches_reference_parser(spark, sample_tables, sample_records):
    projected_df = operator_queries.project_firm_month(spark, sample_tables)
    assert_rows_equal(
        projected_df, [raw_record.typed for _, _, raw_record in sample_records]
    )


def test_union_of_parsed_and_stored_rows(spark, sample_tables):
    parsed_rows = [
        ("parsed", *row[:4], None, *row[4:8], None, None, row[8])
        for _, content in plain_reading.xml_files(sample_tables)
        for row in plain_reading.parse_firm_months(content)
    ]
    stored_rows_sql = (
        "SELECT 'stored', * EXCLUDE (source_tag, loaded_at) FROM firm_months"
    )
    expected = parsed_rows + collect_rows(run_sql(sample_tables, stored_rows_sql))
    assert_rows_equal(operator_queries.union_batches(spark, sample_tables), expected)
