"""Tests for treatment variables, matching, the event study and sampling, using hand-computed cases."""

from datetime import date
from decimal import Decimal
from hashlib import md5

from firmpanel.plans.queries import stratified_firm_sample
from firmpanel.support import queries
from tests.builders import make_grant, month
from tests.comparing import assert_rows_equal
from tests.small_tables import make_cohort_statement


def make_2021_grants(*inns):
    return [
        make_grant(grant_id, inn, date(2021, 6, 1)) for grant_id, inn in enumerate(inns)
    ]


def test_duplicate_grants_count_once_and_amounts_accumulate(run_on):
    grant_rows = [
        *[
            make_grant(
                1, "A", date(2020, 1, 1), amount=Decimal("10.10"), support_form=" Loan "
            )
        ]
        * 2,
        make_grant(
            2, "A", date(2020, 12, 31), amount=Decimal("-0.20"), support_form="advice"
        ),
        make_grant(3, "A", date(2023, 5, 5)),
        make_grant(4, "A", None, amount=Decimal(99)),
        make_grant(5, None, date(2020, 1, 1)),
    ]
    assert_rows_equal(
        run_on(queries.support_by_firm_year, support_grants=grant_rows),
        [
            ("A", 2020, 2, Decimal("9.90"), ["advice", "loan"], 2020, Decimal("9.90")),
            ("A", 2023, 1, Decimal("0.00"), [], 2020, Decimal("9.90")),
        ],
    )


def test_asof_status_ignores_future_months(run_on):
    month_categories = [(3, "2"), (3, "1"), (3, None), (9, "3")]
    register_rows = [
        month("A", 2022, month_num, category=category)
        for month_num, category in month_categories
    ]
    grant_dates = [date(2022, 2, 28), date(2022, 3, 1), date(2022, 8, 31), None]
    grant_rows = [
        make_grant(grant_id, "A", day) for grant_id, day in enumerate(grant_dates)
    ] * 2
    assert_rows_equal(
        run_on(
            queries.support_status_asof,
            support_grants=grant_rows,
            firm_months=register_rows,
        ),
        [
            (0, "A", grant_dates[0], "unlisted", None, None),
            (1, "A", grant_dates[1], "listed", date(2022, 3, 1), "1"),
            (2, "A", grant_dates[2], "lapsed", date(2022, 3, 1), "1"),
            (3, "A", None, "unknown", None, None),
        ],
    )


def test_control_weights_sum_to_treated_count_per_stratum(run_on):
    firms = [("T", 1000, 0), ("a", 9999, 5), ("b", 1000, 5)]
    firms += [("small", 999, 5), ("insolvent", 1000, -1), ("U", 10_000, 5)]
    statement_rows = [
        make_cohort_statement(inn, year, {1600: assets, 1300: equity})
        for inn, assets, equity in firms
        for year in (2020, 2021)
    ]
    grant_rows = make_2021_grants("T", "U")
    assert_rows_equal(
        run_on(
            queries.support_strata_weights,
            annual_statements=statement_rows,
            support_grants=grant_rows,
        ),
        [
            ("T", 2020, None, 1, True, True, 1.0),
            ("a", 2020, None, 1, True, False, 0.5),
            ("b", 2020, None, 1, True, False, 0.5),
        ],
    )


def test_nearest_control_breaks_ties_by_inn_on_either_side(run_on):
    firms = [("T1", "G", 15), ("T2", "G", 30), ("T3", "G", 1000), ("T4", None, 10)]
    firms += [("c", "G", 10), ("b", "G", 20), ("d", "G", 20), ("e", "G", 40)]
    firms += [("a", "H", 15), ("n", None, 10)]
    statement_rows = [
        make_cohort_statement(inn, 2020, {1600: assets, 1300: 6}, okved_section=section)
        for inn, section, assets in firms
    ]
    grant_rows = make_2021_grants("T1", "T2", "T3", "T4", "no statement")
    assert_rows_equal(
        run_on(
            queries.support_nearest_control,
            annual_statements=statement_rows,
            support_grants=grant_rows,
        ),
        [
            ("T1", 2021, 0.4, "b", 5.0, 0.3),
            ("T2", 2021, 0.2, "b", 10.0, 0.3),
            ("T3", 2021, 0.006, "e", 960.0, 0.15),
            ("T4", 2021, 0.6, None, None, None),
        ],
    )


def test_event_study_compares_changes_since_the_year_before_support(run_on):
    equity_by_inn = {
        "T": (10, 20, 70),
        "U": (None, 40, 50),
        "a": (30, 30, 10),
        "b": (0, 10, 20),
    }
    equity_by_inn["no base year"] = (90, None, 90)
    statement_rows = [
        make_cohort_statement(inn, year, {1600: 100, 1300: amount})
        for inn, amounts in equity_by_inn.items()
        for year, amount in enumerate(amounts, 2019)
    ]
    grant_rows = make_2021_grants("T", "U") + [make_grant(9, "T", date(2022, 1, 1))]
    # From 2020 to 2021, equity ratios change by 0.5 and 0.1 (treated) and by -0.2 and 0.1 (controls).
    assert_rows_equal(
        run_on(
            queries.support_event_study,
            annual_statements=statement_rows,
            support_grants=grant_rows,
        ),
        [(2021, 2019, -2, 1, 2, -0.05, None), (2021, 2021, 0, 2, 2, 0.35, 0.25)],
    )


def test_stratified_sample_takes_ten_percent_per_latest_region_rounded_up(run_on):
    inns = [f"{i:010d}" for i in range(11)]
    register_rows = [
        month(inn, 2024, n, region=f"0{9 - n}") for inn in inns for n in (1, 2, 2)
    ]
    register_rows += [month("moved", 2023, 12, region="07"), month("moved", 2024, 1)]
    sampled_inns = sorted(inns, key=lambda inn: md5(f"42|{inn}".encode()).digest())[:2]
    assert_rows_equal(
        run_on(stratified_firm_sample, firm_months=register_rows),
        [
            *((inn, "07", 11, 5.5, 3) for inn in sampled_inns),
            ("moved", None, 1, 1.0, 2),
        ],
    )
