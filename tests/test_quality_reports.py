"""Tests for the data quality reports against hand-computed results. Invalid values are synthetic."""

from datetime import date
from math import nan

from firmpanel.quality import queries
from tests.builders import month, statement
from tests.comparing import assert_rows_equal
from tests.small_tables import make_cohort_statement


def test_cohort_funnel_counts_rows_after_each_filter(run_on):
    rows = [
        statement(None, 2024),
        statement("B", 2024, eligible=None),
        statement("C", 2024, financial=1),
        statement("D", 2024, exemption_criteria="None"),
        *[statement("", 2024)] * 2,
        statement(None, 2023),
    ]
    assert_rows_equal(
        run_on(queries.cohort_funnel, annual_statements=rows),
        [(2024, 6, 5, 4, 3, 2, 1), (2023, 1, 0, 0, 0, 0, 0)],
    )


def test_cast_failures_are_counted_by_value(run_on):
    values = [
        ("A", "2021-02-30", "1,5"),
        ("A", "2020-02-29", "1,5"),
        ("B", None, "1,5"),
    ]
    values += [("C", "", "-2.5E1"), ("D", "2016-08-01", " 7")]
    rows = [
        dict(inn=inn, year=2023, inclusion_date=day, headcount=n)
        for inn, day, n in values
    ]
    assert_rows_equal(
        run_on(queries.cast_failures, legacy_months=rows),
        [
            (2023, "inclusion_date", "2021-02-30", 1, 1),
            (2023, "inclusion_date", "", 1, 1),
            (2023, "headcount", "1,5", 3, 2),
            (2023, "headcount", " 7", 1, 1),
        ],
    )


def test_duplicate_conflicts_detect_null_and_array_order_differences_but_treat_nans_as_equal(
    run_on,
):
    rows = [
        *(month("same", 2024, 1, headcount=nan, source_tag=tag) for tag in "ab"),
        *[month("other", 2024, 1, region="07", other_okved=["a", "b"])] * 2,
        month("other", 2024, 1, other_okved=["b", "a"]),
        month("other", 2024, 2),
    ]
    assert_rows_equal(
        run_on(queries.duplicate_conflicts, firm_months=rows),
        [
            ("same", 2024, 1, 2, 1, 2, ""),
            ("other", 2024, 1, 3, 2, 1, "region,other_okved"),
        ],
    )


def test_source_overlap_is_relative_to_smaller_source(run_on):
    inns_by_source = {"a": "AABCD", "b": "ABX", "c": "B", "d": "Z"}
    rows = [
        month(inn, 2024, 1, source_tag=tag)
        for tag, inns in inns_by_source.items()
        for inn in inns
    ]
    assert_rows_equal(
        run_on(queries.source_overlap, firm_months=rows),
        [
            ("a", "b", 2, 4, 3, 2 / 3),
            ("a", "c", 1, 4, 1, 1.0),
            ("b", "c", 1, 3, 1, 1.0),
        ],
    )


def test_snapshot_quality_reports_invalid_values_and_missing_months(run_on):
    valid_fields = {"category": "1", "headcount": 0.0, "main_okved": "47"}
    rows = [
        month("0000000001", 2024, 1, inclusion_date=date(2024, 1, 31), **valid_fields),
        month("0000000000", 2024, 1, inclusion_date=date(2024, 2, 1), **valid_fields),
        *[month("0000000001 ", 2024, 1, category="4", headcount=nan, main_okved="48")]
        * 2,
        month("0000000001", 2024, 3),
    ]
    assert_rows_equal(
        run_on(
            queries.snapshot_quality, firm_months=rows, industry_codes=[{"code": "47"}]
        ),
        [
            (2024, 1, 4, 3, 3, 2, 2, 2, 1, False),
            (2024, 2, 0, 0, 0, 0, 0, 0, 0, True),
            (2024, 3, 1, 1, 0, 1, 1, 1, 0, False),
        ],
    )


def test_identity_checks_flag_differences_of_at_least_one_and_ignore_expense_sign(
    run_on,
):
    rows = [
        make_cohort_statement(
            "A", 2024, {1600: 10, 1100: 4, 1200: 5.5, 2100: 3, 2110: 8, 2120: -5}
        ),
        make_cohort_statement(
            "B", 2024, {1600: 10, 1100: 9, 1700: 10, 1300: 10, 2110: 8}
        ),
    ]
    assert_rows_equal(
        run_on(queries.statement_identity_checks, annual_statements=rows),
        [
            (2024, "assets", 2, 1, 1.0),
            (2024, "funds", 1, 0, 0.0),
            (2024, "balance", 2, 1, 10.0),
            (2024, "current_assets", 1, 1, 5.5),
            (2024, "short_debt", 0, 0, None),
            (2024, "gross_profit", 1, 0, 0.0),
            (2024, "sales_profit", 0, 0, None),
        ],
    )


def test_line_profile_computes_exact_medians_and_includes_all_null_lines(run_on):
    pairs = [(-4, 1), (0, 2), (3, 9), (9, None), (None, None)]
    rows = [
        make_cohort_statement("A", 2024, {1300: equity, 1600: assets})
        for equity, assets in pairs
    ]
    profile_df = run_on(queries.statement_line_profile, annual_statements=rows)
    assert profile_df.count() == 43
    assert_rows_equal(
        profile_df.filter(
            profile_df.line_name.isin("line_1100", "line_1300", "line_1600")
        ),
        [
            (2024, "line_1100", 5, 0, 0, 0, None, None, None, None),
            (2024, "line_1300", 1, 1, 1, 2, -4.0, 9.0, 2.0, 1.5),
            (2024, "line_1600", 2, 0, 0, 3, 1.0, 9.0, 4.0, 2.0),
        ],
    )


def test_coverage_counts_firms_with_eligible_ineligible_and_missing_statements(run_on):
    month_rows = [month(inn, 2024, 1) for inn in "AABCD"]
    statement_rows = [statement(inn, 2024) for inn in ("A", "X", None)] + [
        statement("A", 2023)
    ]
    statement_rows += [statement(inn, 2024, eligible=0) for inn in "ABY"]
    assert_rows_equal(
        run_on(
            queries.statement_coverage,
            firm_months=month_rows,
            annual_statements=statement_rows,
        ),
        [(2024, 4, 1, 1, 2, 1, 0.25), (2023, 0, 0, 0, 0, 1, None)],
    )
