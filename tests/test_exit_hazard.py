"""Tests for the exit hazard model against a brute-force partial likelihood over all firm-months."""

import math
import random
from collections import defaultdict
from datetime import date
from typing import NamedTuple

import numpy as np
import pytest

from firmpanel.support.exit_hazard import TERMS
from firmpanel.support.queries import support_exit_hazard
from tests.builders import make_grant, month
from tests.small_tables import make_cohort_statement

# Latest period in the register. Periods are months since January 2020.
LAST_PERIOD = 47
TRUE_COEFFICIENTS = np.array([-1, 0, -0.5])


class Firm(NamedTuple):
    section: str | None
    filed_for: int
    assets: float
    equity: float
    first: int
    last: int
    granted: int | None

    def terms(self, period):
        is_supported = self.granted is not None and period > self.granted
        equity_ratio = np.clip(self.equity / self.assets, -1, 1)
        return np.array([is_supported, math.log(self.assets), equity_ratio])


def simulate_firms(n_firms):
    """Generate firms whose exit hazard decreases with support and equity and is independent of size."""
    rng = random.Random(0)
    for _ in range(n_firms):
        assets, first_period = 10.0 ** rng.randint(1, 5), rng.randint(0, 20)
        attributes = (
            rng.choice([None, "G"]),
            rng.randint(2018, 2021),
            assets,
            rng.gauss() * assets,
        )
        firm = Firm(
            *attributes,
            first_period,
            LAST_PERIOD,
            rng.choice([None, rng.randint(-5, 50)])
        )
        hazards = {
            t: 0.03 * math.exp(firm.terms(t) @ TRUE_COEFFICIENTS)
            for t in range(first_period, LAST_PERIOD)
        }
        yield firm._replace(
            last=next((t for t in hazards if rng.random() < hazards[t]), LAST_PERIOD)
        )


@pytest.fixture
def estimate(run_on):
    def to_year_month(period):
        return 2020 + period // 12, period % 12 + 1

    def fit_model(firms):
        month_rows = [month("no statement", *to_year_month(LAST_PERIOD))]
        statement_rows = []
        grant_rows = []
        for firm_id, firm in enumerate(firms):
            inn, line_items = str(firm_id), {1600: firm.assets, 1300: firm.equity}
            month_rows += [
                month(inn, *to_year_month(period))
                for period in (firm.first, firm.last, firm.last)
            ]
            statement_rows.append(
                make_cohort_statement(
                    inn, firm.filed_for, line_items, okved_section=firm.section
                )
            )
            statement_rows.append(
                make_cohort_statement(
                    inn, 2022, {1600: 1, 1300: 1}, okved_section="later"
                )
            )
            grant_periods = (
                []
                if firm.granted is None
                else [firm.granted, firm.granted, firm.granted + 3]
            )
            grant_rows += [
                make_grant(firm_id, inn, date(*to_year_month(period), 28))
                for period in grant_periods
            ]
        tables = {
            "firm_months": month_rows,
            "annual_statements": statement_rows,
            "support_grants": grant_rows,
        }
        estimates_by_term = {
            row.term: row for row in run_on(support_exit_hazard, **tables).collect()
        }
        return [estimates_by_term[term] for term in TERMS]

    return fit_model


def test_estimate_maximizes_partial_likelihood(estimate):
    firms = list(simulate_firms(900))
    risk_sets = defaultdict(list)
    for firm_id, firm in enumerate(firms):
        for period in range(
            max(firm.first, (firm.filed_for - 2019) * 12),
            min(firm.last + 1, LAST_PERIOD),
        ):
            risk_sets[firm.section, period].append(firm_id)
    estimates = estimate(firms)
    coefficients = np.array([row.coefficient for row in estimates])

    gradient = np.zeros(3)
    information = np.zeros((3, 3))
    n_exits = 0
    for (_, period), firm_ids in risk_sets.items():
        covariates = np.array([firms[firm_id].terms(period) for firm_id in firm_ids])
        exit_mask = np.array([firms[firm_id].last == period for firm_id in firm_ids])
        weights = (
            np.exp(covariates @ coefficients) / np.exp(covariates @ coefficients).sum()
        )
        centered = covariates - weights @ covariates
        gradient += centered[exit_mask].sum(axis=0)
        information += exit_mask.sum() * (centered.T * weights) @ centered
        n_exits += exit_mask.sum()
    assert gradient == pytest.approx(0, abs=1e-8)
    std_errors = np.sqrt(np.linalg.inv(information).diagonal())
    assert [row.std_error for row in estimates] == pytest.approx(std_errors, rel=1e-7)
    assert (np.abs(coefficients - TRUE_COEFFICIENTS) < 3 * std_errors).all()
    n_firms = len(set().union(*risk_sets.values()))
    assert n_firms < 900 and {(row.n_firms, row.n_exits) for row in estimates} == {
        (n_firms, n_exits)
    }


@pytest.mark.parametrize(
    "altered",
    [
        lambda firm: firm._replace(last=LAST_PERIOD),
        lambda firm: firm._replace(granted=None),
        lambda firm: firm._replace(assets=10.0 if firm.section else 1000.0),
        lambda firm: firm if firm.granted is None else firm._replace(last=LAST_PERIOD),
    ],
    ids=[
        "no exits",
        "no support",
        "size follows the section",
        "no supported firm leaves",
    ],
)
def test_estimates_are_null_without_unique_finite_maximum(estimate, altered):
    estimates = estimate(map(altered, simulate_firms(80)))
    assert all(
        row.n_firms > 0 and row.coefficient is row.std_error is None
        for row in estimates
    )


def test_estimates_are_null_without_firms(estimate):
    assert [tuple(row) for row in estimate([])] == [
        (term, 0, 0, None, None) for term in TERMS
    ]
