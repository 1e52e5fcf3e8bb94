"""Tests that the string parsers accept valid input and return null for malformed input."""

import math
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from firmpanel.functions import parsing
from firmpanel.functions.names import is_snapshot_archive, source_tag
from firmpanel.schemas import STRING, build_schema
from firmpanel.sources.tables import create_local_df
from tests.comparing import assert_rows_equal
from tests.plain_reading import plain_date, reference_parse_number
from tests.settings import sql_settings


def assert_parses(spark, parser, valid: dict, invalid=()):
    expected = {**valid, **dict.fromkeys(invalid), None: None}
    input_df = create_local_df(
        spark, [(text,) for text in expected], build_schema(text=STRING)
    )
    assert_rows_equal(
        input_df.withColumn("value", parser(F.col("text"))), expected.items()
    )


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(spark, request):
    with sql_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_parse_dotted_date(spark, either_ansi_mode):
    valid = {
        "10.08.2016": date(2016, 8, 10),
        "1.2.2024": date(2024, 2, 1),
        " 1.02.2024": date(2024, 2, 1),
        "29.02.2024": date(2024, 2, 29),
        "10.10.1582": date(1582, 10, 10),
        "01.01.0001": date(1, 1, 1),
    }
    invalid = ["", "31.02.2024", "29.02.1500", "10.01.24", "2016-08-01", "10.01.2024 "]
    invalid += [
        "10.01.2024\n",
        " 10.01.2024",
        "1. 2.2024",
        "0.1.2024",
        "1.1.0000",
        "١.1.2024",
    ]
    assert_parses(spark, parsing.parse_dotted_date, valid, invalid)


def test_parse_iso_date(spark, either_ansi_mode):
    valid = {"2016-08-01": date(2016, 8, 1), "0001-01-01": date(1, 1, 1)}
    invalid = [
        "",
        "2021-02-30",
        "2016-08",
        "2016-8-1",
        "0000-01-01",
        "2016-08-01T",
        " 2016-08-01",
    ]
    assert_parses(spark, parsing.parse_iso_date, valid, invalid)


def test_parse_decimal(spark, either_ansi_mode):
    valid = {"007": 7.0, "-7.5": -7.5, "+2.5E1": 25.0, "1e-2": 0.01}
    assert_parses(
        spark, parsing.parse_decimal, valid, ["", "1,5", "5d", " 5", ".5", "5.", "NaN"]
    )


def test_parse_code(spark, either_ansi_mode):
    assert_parses(
        spark, parsing.parse_code, {"1": 1, "03": 3}, ["", " 1", "-1", "1234567890"]
    )


def test_parse_headcount(spark, either_ansi_mode):
    valid = {
        " 5 ": 5.0,
        "1E2": 100.0,
        "1_000": 1000.0,
        "-3": -3.0,
        ".5": 0.5,
        "5.": 5.0,
    }
    valid |= {
        "nAn": math.nan,
        "-nan": math.nan,
        "+INF": math.inf,
        "-Infinity": -math.inf,
    }
    invalid = [
        "",
        "1,5",
        "5d",
        "5f",
        "0x10",
        "1__0",
        "_1",
        "1_",
        "1_.0",
        "1 0",
        "٥",
        "infinit",
    ]
    assert_parses(spark, parsing.parse_headcount, valid, invalid)


@settings(max_examples=8, deadline=None, derandomize=True)
@given(st.lists(st.text("0129._eE+- ", max_size=6), min_size=150, max_size=150))
def test_parse_headcount_matches_python_float(spark, texts):
    assert_parses(
        spark,
        parsing.parse_headcount,
        {text: reference_parse_number(text) for text in texts},
    )


def test_parse_dotted_date_matches_python_reference(spark):
    parts = [
        "",
        "0",
        "00",
        "1",
        "01",
        " 1",
        " 0",
        "1 ",
        "2",
        "12",
        "13",
        "29",
        "30",
        "31",
        "001",
    ]
    years = ["1900", "2000", "2023", "2024", "24", "02024"]
    texts = [
        f"{day}.{month}.{year}" for day in parts for month in parts for year in years
    ]
    assert_parses(
        spark, parsing.parse_dotted_date, {text: plain_date(text) for text in texts}
    )


def test_extracts_source_tag_from_archive_path(spark):
    expected_tags = {
        "data-10012024-structure-v1.zip": "data-10012024",
        "reissued/_Data-1.zip": "_Data-1",
        "snapshot 1.xml.zip": "snapshot 1.xml",
        "a.zip.zip": "a.zip",
        "--x.zip": "-",
        ".zip": "",
    }
    assert_parses(spark, source_tag, expected_tags)


def test_is_snapshot_archive_requires_top_level_path_and_lowercase_zip_extension(spark):
    expected = {
        "a.zip": True,
        "_a.zip": True,
        "a.ZIP": False,
        "a.zip.tmp": False,
        "b/a.zip": False,
    }
    assert_parses(spark, is_snapshot_archive, expected)
