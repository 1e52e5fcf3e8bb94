"""Tests for financial ratios, growth, panels and raking weights, using hand-computed expected values."""

from itertools import product

from firmpanel.finance import queries, raking
from firmpanel.study import StudyTables
from tests.builders import month, statement
from tests.comparing import assert_rows_equal, collect_rows
from tests.small_tables import make_cohort_statement


def test_financial_ratios_and_stability_type_boundaries(run_on):
    line_items = {
        1600: 100,
        1100: 20,
        1200: 80,
        1300: 30,
        1400: 20,
        1500: 50,
        1510: 5,
        2400: -4,
    }
    line_items |= {2200: 6, 2330: -3}
    inventories = {"absolute": 10, "normal": 30, "unstable": 35, "crisis": 36}
    rows = [
        make_cohort_statement(kind, 2024, line_items | {1210: amount})
        for kind, amount in inventories.items()
    ]
    rows += [make_cohort_statement("bare", 2024, {1600: 1})] * 2 + [
        make_cohort_statement("no assets", 2024, {1600: 0})
    ]
    assert_rows_equal(
        run_on(queries.financial_ratios, annual_statements=rows),
        [(kind, 2024, 0.3, 0.7, 1.6, 0.125, -0.04, 2.0, kind) for kind in inventories]
        + [("bare", 2024, 0.0, 0.0, None, None, 0.0, None, "absolute")] * 2,
    )


def test_winsorizing_interpolates_percentiles_and_ranks_ties_equally(run_on):
    equities = [("A", 0), ("B", 2), ("C", 2), ("D", 10), ("twice", 99), ("twice", 99)]
    rows = [
        make_cohort_statement(inn, 2024, {1600: 10, 1300: equity}, okved_section="G")
        for inn, equity in equities
    ]
    rows.append(make_cohort_statement("alone", 2024, {1600: 10, 1300: -50}))
    assert_rows_equal(
        run_on(queries.winsorized_ratios, annual_statements=rows),
        [
            ("A", 2024, "G", 0.0, 0.006, 0.0),
            ("B", 2024, "G", 0.2, 0.2, 0.25),
            ("C", 2024, "G", 0.2, 0.2, 0.25),
            ("D", 2024, "G", 1.0, 0.976, 0.75),
            ("alone", 2024, None, -5.0, -5.0, 0.0),
        ],
    )


def test_growth_and_loss_streaks_reset_after_year_with_duplicate_statements(run_on):
    financials = [
        (2019, 100, 0, 0, -1),
        (2020, 150, 10, -1, -1),
        *[(2021, 1, 1, 1, -1)] * 2,
        (2022, 80, 20, -1, -1),
        (2023, None, 15, -1, 0),
    ]
    rows = [
        make_cohort_statement("A", year, dict(zip((2110, 1600, 1300, 2400), values)))
        for year, *values in financials
    ]
    assert_rows_equal(
        run_on(queries.statement_growth, annual_statements=rows),
        [
            ("A", 2019, None, None, 1, False),
            ("A", 2020, 0.5, None, 2, True),
            ("A", 2022, None, None, 1, False),
            ("A", 2023, None, -0.25, 0, False),
        ],
    )


def test_balanced_panel_excludes_firms_with_any_invalid_year(run_on):
    keys = list(product(("A", "unlisted", "twice", "unfiled"), range(2018, 2025)))
    month_rows = [
        month(*key, n) for key in keys for n in (1, 1, 7) if key != ("unlisted", 2020)
    ]
    statement_rows = [
        make_cohort_statement(*key, {1600: 9}, filed=int(key != ("unfiled", 2024)))
        for key in keys
    ]
    statement_rows.append(make_cohort_statement("twice", 2019, {1600: 9}))
    assert_rows_equal(
        run_on(
            queries.balanced_panel,
            firm_months=month_rows,
            annual_statements=statement_rows,
        ),
        [("A", year, 2, 9.0, None, None, None) for year in range(2019, 2025)],
    )


def test_firm_years_join_only_to_unique_cohort_statements(run_on):
    month_rows = [month(inn, 2024, 1) for inn in ("A", "twice", "bank", "empty")]
    statement_rows = [
        make_cohort_statement(inn, 2024, {1600: 8, 1300: 2})
        for inn in ("A", "twice", "twice", "unlisted")
    ]
    statement_rows += [
        make_cohort_statement("bank", 2024, {1600: 8}, financial=1),
        make_cohort_statement("empty", 2024, {1600: 0}),
    ]
    linked_df = run_on(
        queries.linked_firm_years,
        firm_months=month_rows,
        annual_statements=statement_rows,
    )
    assert_rows_equal(
        linked_df.select("inn", "has_statement", "assets", "equity_ratio"),
        [
            ("A", True, 8.0, 0.25),
            ("empty", True, 0.0, None),
            ("twice", False, None, None),
            ("bank", False, None, None),
        ],
    )


def test_raking_matches_both_margins_and_skips_those_without_filers(run_on):
    # Each cell is (year, region, section, n_filers, n_rows). In 2024 the region totals are 4 and 8
    # and the section totals 3 and 9, so each cell's only filer has weight region * section / 12.
    cells = [(2024, "07", "A", 1, 2), (2024, "07", "B", 1, 2), (2024, None, "A", 1, 1)]
    cells += [(2024, None, "B", 1, 7), (2023, "07", "A", 2, 3), (2023, "08", "A", 0, 2)]
    rows = [
        statement(
            "A", year, region=region, okved_section=section, filed=int(n < n_filers)
        )
        for year, region, section, n_filers, n_rows in cells
        for n in range(n_rows)
    ]
    assert_rows_equal(
        run_on(queries.filer_raking_weights, annual_statements=rows),
        [
            (2024, "07", "A", 1, 1.0),
            (2024, "07", "B", 1, 3.0),
            (2024, None, "A", 1, 2.0),
            (2024, None, "B", 1, 6.0),
            (2023, "07", "A", 2, 2.5),
        ],
    )


def test_raking_weights_are_unchanged_when_year_exceeds_task_cell_limit(
    spark, awkward_tables, monkeypatch
):
    cohort_df = StudyTables(spark, awkward_tables).cohort
    expected = collect_rows(raking.filer_raking_weights(cohort_df, sweeps=2))
    monkeypatch.setattr(raking, "_CELLS_PER_TASK", 2)
    assert_rows_equal(raking.filer_raking_weights(cohort_df, sweeps=2), expected)
