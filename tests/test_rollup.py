"""Tests for the firm-year rollup's aggregation rules and incremental refresh."""

import math
from datetime import date

from firmpanel.operators.rollup import firm_year_rollup
from firmpanel.operators.sampling import rollup_spot_check, sample_firms
from firmpanel.plans.firm_years import (
    build_firm_years,
    read_firm_years,
    refresh_firm_years,
)
from firmpanel.schemas import FIRM_MONTH, FIRM_YEAR
from tests.builders import get_parquet_mtimes, month, register
from tests.comparing import assert_rows_equal, collect_rows


def test_rollup_computes_modes_trends_means_and_license_flag(spark):
    rows = [
        ("A", 1, "1", None, 10.0, "2"),
        ("A", 6, "1", None, 20.0, "1"),
        ("A", 7, "2", "1", 40.0, "2"),
        ("B", 3, "3", "2", None, "2"),
        ("B", 12, "2", "1", 90.0, "2"),
        ("C", 5, "1", "2", 4.0, None),
        ("C", 5, "3", "2", 8.0, None),
        ("D", 2, "1", "2", None, "2"),
        ("D", 9, None, "2", None, "2"),
        ("E", 1, "1", "2", math.nan, "2"),
        ("E", 2, "x", "2", 1.0, "2"),
    ]
    attribute_cols = ("category", "sign_social", "headcount", "license")
    firm_months = register(
        spark,
        *(
            month(inn, 2024, month_num, **dict(zip(attribute_cols, values)))
            for inn, month_num, *values in rows
        ),
    )
    ignored_cols = ("year", "previous_start_date", "region", "sign_new", "main_okved")
    assert_rows_equal(
        firm_year_rollup(firm_months).drop(*ignored_cols),
        [
            ("A", 1, 7, "1", 1, None, 15.0, 40.0, True),
            ("B", 3, 12, "2", -1, "1", None, 90.0, False),
            ("C", 5, 5, "1", 0, "2", 6.0, None, False),
            ("D", 2, 9, None, None, "2", None, None, False),
            ("E", 1, 2, "1", None, "2", math.nan, None, False),
        ],
    )


def test_mode_is_computed_independently_per_column(spark):
    pairs = [("01", "10"), ("01", "10"), ("02", "20"), ("02", "30"), ("02", "40")]
    firm_months = register(
        spark,
        *(
            month("A", 2024, 1, region=region, main_okved=okved)
            for region, okved in pairs
        ),
    )
    mixed_case_df = firm_months.withColumnRenamed("main_okved", "main_OKVED")
    assert_rows_equal(
        firm_year_rollup(mixed_case_df).select("region", "main_okved"), [("02", "10")]
    )


def test_mode_can_ignore_nulls(spark):
    codes = [("A", None), ("A", None), ("A", "2"), ("B", None)]
    rows = [month(inn, 2024, 1, region=code, sign_new=code) for inn, code in codes]
    firm_years = firm_year_rollup(register(spark, *rows), nulls_compete=False)
    expected = [("A", "2", "2"), ("B", None, None)]
    assert_rows_equal(firm_years.select("inn", "region", "sign_new"), expected)


def test_rollup_handles_missing_region_and_industry_columns(spark):
    dates = [date(2020, 1, 1), None, date(2016, 8, 1)]
    firm_months = register(
        spark, *(month("A", 2024, 1, inclusion_date=day) for day in dates)
    )
    firm_years = firm_year_rollup(firm_months.select(*FIRM_MONTH.names))
    assert firm_years.schema.simpleString() == FIRM_YEAR.simpleString()
    actual_df = firm_years.select("previous_start_date", "region", "main_okved")
    assert_rows_equal(actual_df, [(date(2016, 8, 1), None, None)])


def test_refresh_updates_only_affected_firm_years(spark, tmp_path):
    existing_df = register(
        spark,
        month("A", 2023, 1),
        month("A", 2024, 5, category="2"),
        month("B", 2024, 1, category="1"),
    )
    new_df = register(spark, month("A", 2024, 2, category="1"), month("C", 2025, 1))
    build_firm_years(existing_df, tmp_path)
    mtimes_before = get_parquet_mtimes(tmp_path / "year=2023")
    for _ in range(2):
        refresh_firm_years(existing_df.union(new_df), new_df, tmp_path)
    stored_df = read_firm_years(spark, tmp_path)
    assert_rows_equal(
        stored_df.drop("refreshed"),
        collect_rows(firm_year_rollup(existing_df.union(new_df))),
    )
    assert_rows_equal(
        stored_df.filter("refreshed").select("inn", "year"), [("A", 2024), ("C", 2025)]
    )
    assert get_parquet_mtimes(tmp_path / "year=2023") == mtimes_before


def test_sampling_handles_small_and_empty_years(spark):
    firm_months = register(
        spark, month("A", 2024, 1), month("A", 2024, 2), month("B", 2024, 1)
    )
    assert_rows_equal(
        sample_firms(firm_months, 2024, n=5, seed=1), [("A", 2024, 2), ("B", 2024, 2)]
    )
    assert rollup_spot_check(firm_months, 2030, seed=1).isEmpty()
