"""Tests for detecting and removing duplicate firm-month records."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmpanel.operators.duplicates import (
    deduplicate,
    find_duplicate_rows,
    summarize_duplicates,
)
from firmpanel.plans.duplicates import audit_duplicates, deduplicate_year
from firmpanel.sources.sinks import MONTH_PARTITION_COLS, replace_partitions
from tests.builders import get_parquet_mtimes, month, register
from tests.comparing import assert_rows_equal, collect_rows

SELECTED_COLUMNS = ("inn", "year", "month", "headcount")
CODES = st.sampled_from([None, "1", "2"])
DUPLICATE_ROWS = [
    ("A", 2024, 1, 5.0),
    ("A", 2024, 1, 5.0),
    ("A", 2024, 1, 7.0),
    ("B", 2024, 1, None),
    ("B", 2024, 1, 3.0),
]
UNIQUE_ROWS = [("A", 2025, 1, 5.0), ("A", 2024, 2, 5.0), ("A ", 2024, 2, 5.0)]


def make_firm_months_df(spark, rows):
    return register(
        spark, *(month(*key, headcount=headcount) for *key, headcount in rows)
    )


@pytest.fixture
def firm_months(spark):
    return make_firm_months_df(spark, DUPLICATE_ROWS + UNIQUE_ROWS).select(
        *SELECTED_COLUMNS
    )


@pytest.fixture
def stored(firm_months, tmp_path) -> str:
    replace_partitions(firm_months, tmp_path / "register", MONTH_PARTITION_COLS)
    return str(tmp_path / "register")


def test_finds_all_rows_with_duplicate_keys(firm_months):
    assert_rows_equal(find_duplicate_rows(firm_months), DUPLICATE_ROWS)
    assert_rows_equal(
        find_duplicate_rows(firm_months, ["month", "inn"]),
        DUPLICATE_ROWS + UNIQUE_ROWS[:1],
    )
    assert_rows_equal(summarize_duplicates(firm_months), [(2024, 5, 2), (2025, 0, 0)])


def test_finds_duplicates_with_null_keys(spark):
    rows = [(None, 2024, 1, 1.0), (None, 2024, 1, 2.0)]
    firm_months = make_firm_months_df(spark, rows).select(*SELECTED_COLUMNS)
    assert_rows_equal(find_duplicate_rows(firm_months), rows)
    assert_rows_equal(summarize_duplicates(firm_months), [(2024, 2, 1)])


def test_deduplicate_keeps_lowest_row_unless_ordering_is_given(firm_months):
    assert_rows_equal(
        deduplicate(firm_months), [DUPLICATE_ROWS[0], DUPLICATE_ROWS[4], *UNIQUE_ROWS]
    )
    max_headcount_df = deduplicate(firm_months, prefer=[F.desc("headcount")])
    assert_rows_equal(
        max_headcount_df, [DUPLICATE_ROWS[2], DUPLICATE_ROWS[4], *UNIQUE_ROWS]
    )


@settings(max_examples=5, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.sampled_from("AB"), st.integers(1, 2), CODES, CODES), min_size=6
    )
)
def test_deduplicate_keeps_one_input_row_per_key_regardless_of_order(spark, rows):
    def count_deduplicated_rows(rows):
        firm_months = register(
            spark,
            *(
                month(inn, 2024, month_num, region=a, license=b)
                for inn, month_num, a, b in rows
            ),
        )
        deduplicated_df = deduplicate(firm_months).select(
            "inn", "month", "region", "license"
        )
        return Counter(collect_rows(deduplicated_df))

    row_counts = count_deduplicated_rows(rows)
    assert set(row_counts) <= set(rows)
    assert sorted(row[:2] for row in row_counts.elements()) == sorted(
        {row[:2] for row in rows}
    )
    assert count_deduplicated_rows(rows[::-1]) == row_counts


def test_audit_reports_every_requested_year(spark, stored):
    audit = audit_duplicates(spark, stored, [2025, 2024, 2024])
    assert_rows_equal(audit.rows.select(*SELECTED_COLUMNS), DUPLICATE_ROWS)
    assert_rows_equal(audit.summary, [(2024, 5, 2), (2025, 0, 0)])


def test_audit_summary_reads_only_key_columns(spark, stored):
    incompatible_schema = StructType.fromDDL(
        "inn string, year int, month int, headcount date"
    )
    audit = audit_duplicates(spark, stored, [2024, 2025], schema=incompatible_schema)
    assert_rows_equal(audit.summary, [(2024, 5, 2), (2025, 0, 0)])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        audit.rows.collect()


def test_audit_handles_duplicate_keys_exceeding_broadcast_limit(
    spark, tmp_path, tight_broadcasts
):
    counts_by_inn = {"hot": 60, "single": 1} | {f"firm{i}": 2 for i in range(30)}
    rows = [month(inn, 2024, 1) for inn in Counter(counts_by_inn).elements()]
    replace_partitions(register(spark, *rows), tmp_path, MONTH_PARTITION_COLS)
    audit = audit_duplicates(spark, tmp_path, [2024])
    assert_rows_equal(audit.summary, [(2024, 120, 31)])
    assert_rows_equal(
        audit.rows.groupBy("inn").count(),
        [item for item in counts_by_inn.items() if item[1] > 1],
    )


def test_audit_raises_on_missing_year(spark, stored):
    with pytest.raises(FileNotFoundError, match="year=2023"):
        audit_duplicates(spark, stored, [2023, 2024])


def test_deduplicate_year_writes_each_year_to_sibling_directory(spark, stored):
    mtimes_before = get_parquet_mtimes(stored)
    for year in (2025, 2024, 2024):
        deduplicate_year(spark, f"{stored}/", year)
    deduplicated_df = spark.read.parquet(f"{stored}_cleaned").select(*SELECTED_COLUMNS)
    assert_rows_equal(
        deduplicated_df, [DUPLICATE_ROWS[0], DUPLICATE_ROWS[4], *UNIQUE_ROWS]
    )
    assert get_parquet_mtimes(stored) == mtimes_before


def test_deduplicate_year_keeps_one_row_for_null_month(spark, tmp_path):
    rows = [("A", 2024, None, 1.0), ("A", 2024, None, 2.0), ("A", 2024, 1, 3.0)]
    firm_months = spark.createDataFrame(
        rows, "inn string, year int, month int, headcount double"
    )
    replace_partitions(firm_months, tmp_path / "register", MONTH_PARTITION_COLS)
    assert_rows_equal(
        deduplicate_year(spark, tmp_path / "register", 2024).select(*SELECTED_COLUMNS),
        rows[::2],
    )


def test_audit_clears_stale_report_after_deduplication(spark, stored, tmp_path):
    report_path = tmp_path / "report"
    audit_duplicates(spark, stored, [2024], report_path)
    assert_rows_equal(
        spark.read.parquet(f"{report_path}/rows").select(*SELECTED_COLUMNS),
        DUPLICATE_ROWS,
    )
    deduplicate_year(spark, stored, 2024)
    audit_duplicates(spark, f"{stored}_cleaned", [2024], report_path)
    assert spark.read.parquet(f"{report_path}/rows").isEmpty()
    assert_rows_equal(spark.read.parquet(f"{report_path}/summary"), [(0, 0, 2024)])


def test_deduplicate_year_merges_schemas_across_files(spark, stored):
    extra_column_df = register(spark, month("C", 2024, 9, region="07")).select(
        *SELECTED_COLUMNS, "region"
    )
    replace_partitions(extra_column_df, stored, MONTH_PARTITION_COLS)
    deduplicated_df = deduplicate_year(spark, stored, 2024)
    assert_rows_equal(deduplicated_df.select("inn", "region").dropna(), [("C", "07")])
