"""Tests for firm entry, exit and change over time, using hand-computed expected values."""

from datetime import date
from math import inf, nan

from firmpanel.dynamics import queries
from tests.builders import month
from tests.comparing import assert_rows_equal

# February has no records, which leaves a gap for firm A. Firm B exits after December.
PRESENCE_ROWS = [
    *(
        month("A", *period)
        for period in [(2023, 11), (2023, 12), (2023, 12), (2024, 1), (2024, 3)]
    ),
    month("B", 2023, 12),
    month("C", 2024, 3),
]


def make_january_rows(**categories_by_inn):
    """Build January rows from each firm's yearly categories, starting in 2022; "-" skips a year."""
    return [
        month(inn, year, 1, category=category)
        for inn, categories in categories_by_inn.items()
        for year, category in enumerate(categories, 2022)
        if category != "-"
    ]


def test_spells_span_year_boundaries_and_split_at_gaps(run_on):
    assert_rows_equal(
        run_on(queries.registry_spells, firm_months=PRESENCE_ROWS),
        [
            ("A", 1, date(2023, 11, 1), date(2024, 1, 1), 3, None, False),
            ("A", 2, date(2024, 3, 1), date(2024, 3, 1), 1, 1, True),
            ("B", 1, date(2023, 12, 1), date(2023, 12, 1), 1, None, False),
            ("C", 1, date(2024, 3, 1), date(2024, 3, 1), 1, None, True),
        ],
    )


def test_monthly_entry_exit_includes_empty_months(run_on):
    assert_rows_equal(
        run_on(queries.monthly_entry_exit, firm_months=PRESENCE_ROWS),
        [
            (2023, 12, 2, 1, 0, 0),
            (2024, 1, 1, 0, 0, 1),
            (2024, 2, 0, 0, 0, 1),
            (2024, 3, 2, 1, 1, 0),
        ],
    )


def test_survival_ignores_gaps_and_counts_censored_firms_as_at_risk(run_on):
    months_by_inn = {"old": (1, 6), "A": (2, 2), "B": (2, 4), "C": (4, 6), "D": (2, 5)}
    rows = [
        month(inn, 2024, month_num)
        for inn, months in months_by_inn.items()
        for month_num in months
    ]
    assert_rows_equal(
        run_on(queries.entry_cohort_survival, firm_months=rows),
        [(2024, 1, 4, 1, 0, 0.75), (2024, 3, 3, 1, 1, 0.5), (2024, 4, 1, 1, 0, 0.0)],
    )


def test_attribute_history_closes_interval_on_change_null_or_gap(run_on):
    regions = [
        (1, "07"),
        (2, "08"),
        (2, "07"),
        (2, None),
        (3, None),
        (4, None),
        (6, None),
    ]
    rows = [month("A", 2024, month_num, region=region) for month_num, region in regions]
    assert_rows_equal(
        run_on(queries.firm_attribute_history, firm_months=rows),
        [
            ("A", date(2024, 1, 1), date(2024, 3, 1), "07", None, None),
            ("A", date(2024, 3, 1), date(2024, 5, 1), None, None, None),
            ("A", date(2024, 6, 1), None, None, None, None),
        ],
    )


def test_fill_month_gaps_forward_fills_only_valid_headcounts(run_on):
    headcounts = [
        (2023, 11, nan),
        (2023, 12, 2.0),
        (2023, 12, 4.0),
        (2023, 12, inf),
        (2024, 2, -1.0),
    ]
    rows = [
        month("A", year, month_num, headcount=count)
        for year, month_num, count in headcounts
    ]
    assert_rows_equal(
        run_on(queries.fill_month_gaps, firm_months=rows),
        [
            ("A", 2023, 11, True, None, None),
            ("A", 2023, 12, True, 4.0, 0),
            ("A", 2024, 1, False, 4.0, 1),
            ("A", 2024, 2, True, 4.0, 2),
        ],
    )


def test_transitions_require_both_january_snapshots_and_use_min_category(run_on):
    rows = make_january_rows(A="12-3", B="11", C="1-", D="-9") + [
        month("B", 2023, 1, category="3")
    ]
    assert_rows_equal(
        run_on(queries.category_transitions, firm_months=rows),
        [
            (2023, "1", "1", 1, 1 / 3),
            (2023, "1", "2", 1, 1 / 3),
            (2023, "1", "out", 1, 1 / 3),
            (2023, "out", "unknown", 1, 1.0),
        ],
    )


def test_employment_flows_use_latest_region_and_skip_unknown_headcounts(run_on):
    headcounts = [
        *[
            ("grew", 2023, "08", 2.0),
            ("grew", 2024, "07", 5.0),
            ("grew", 2024, "09", 1.0),
        ],
        *[("shrank", 2023, "07", 9.0), ("shrank", 2024, "07", 8.0)],
        *[("unknown", 2023, "07", nan), ("unknown", 2024, "07", 50.0)],
        *[("new", 2024, "07", 4.0), ("gone", 2023, None, 6.0)],
    ]
    rows = [
        month(inn, year, 1, region=region, headcount=n)
        for inn, year, region, n in headcounts
    ]
    assert_rows_equal(
        run_on(queries.employment_flows, firm_months=rows),
        [(2024, "07", 4, 4.0, 0.0, 3.0, 1.0), (2024, None, 1, 0.0, 6.0, 0.0, 0.0)],
    )


def test_projection_applies_transitions_and_entries_each_year(run_on):
    # Half of the micro firms stay micro, a quarter grow and a quarter exit. One medium firm enters.
    rows = make_january_rows(A="11", B="11", C="12", D="1-", E="-3")
    expected = [
        (horizon, state, n_firms)
        for horizon in range(11)
        for state, n_firms in zip(
            ("1", "2", "3", "unknown"),
            (2 * 0.5**horizon, 2 - 0.5**horizon, 1.0 + horizon, 0.0),
        )
    ]
    assert_rows_equal(run_on(queries.category_projection, firm_months=rows), expected)
