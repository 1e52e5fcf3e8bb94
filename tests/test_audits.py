"""Tests for audits that cannot be expressed as SQL on the tables. Invalid dates are synthetic."""

import math

from firmpanel.quality.funnels import record_funnel
from firmpanel.quality.register import reconcile_register, count_by_source
from firmpanel.sources.archives import decode_archives
from firmpanel.sources.files import list_folder
from tests.builders import (
    archive,
    make_xml_document,
    month,
    write_files,
    record,
    register,
)
from tests.comparing import assert_rows_equal


def test_each_record_gets_first_matching_outcome(spark, tmp_path):
    rejected_records = [
        record(None, None, kind=None),
        record(None, ""),
        record("", "31.02.2024"),
    ]
    content = archive(
        ("good.xml", make_xml_document(record(), record(), *rejected_records)),
        (
            "failed.xml",
            make_xml_document(record(), record(included="10.01.24"), record(kind="2")),
        ),
        ("cut.xml", make_xml_document(record())[:-3]),
    )
    decoded_df = decode_archives(
        list_folder(spark, write_files(tmp_path, {"a.zip": content}))
    )
    expected = {"kept": 2, "not_legal_entity": 2, "no_status_date": 1, "no_inn": 1}
    expected |= {"bad_date": 1, "lost_with_member": 1}
    assert_rows_equal(record_funnel(decoded_df).drop("archive"), expected.items())


def test_firm_reconciles_if_any_row_pair_matches(spark):
    def make_january_rows(*rows):
        return [month(inn, 2024, 1, headcount=headcount) for inn, headcount in rows]

    common_rows = make_january_rows(
        ("null", None), ("nan", math.nan), ("one of two", 1.0)
    )
    parsed_rows = make_january_rows(
        ("new", 1.0), ("new", 1.0), ("one of two", 2.0), ("differs", None)
    )
    stored_rows = make_january_rows(("old", 1.0), ("new ", 1.0), ("differs", 0.0)) + [
        month("old", 2024, 2)
    ]
    register_dfs = [
        register(spark, *common_rows, *rows) for rows in (parsed_rows, stored_rows)
    ]
    assert_rows_equal(reconcile_register(*register_dfs), [(2024, 1, 1, 2, 3, 1)])


def test_source_counts_treat_nan_headcount_as_non_null(spark):
    rows = [month("A", 2024, 1, headcount=math.nan, license="1"), month("A", 2024, 1)]
    assert_rows_equal(
        count_by_source(register(spark, *rows)), [("data-1", 2024, 1, 2, 1, 1, 1)]
    )
