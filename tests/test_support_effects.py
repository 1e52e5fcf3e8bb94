"""Tests for the effect estimators against dense least squares and simulated data with known effects."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from firmpanel.operators.statements import build_study_panel
from firmpanel.study import StudyTables
from firmpanel.support import bootstrap, queries
from firmpanel.support.bootstrap import effect_bootstrap, resampled_effects
from firmpanel.support.firm_effects import effects_by_firm
from firmpanel.support.fixed_effects import fixed_effects_estimate
from firmpanel.support.sql import PANEL_WITH_SUPPORT, SUPPORT_EVENT_STUDY
from firmpanel.support.synthetic_control import synthetic_controls
from tests.builders import make_grant, grants, month, register, statement, statements
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_rows, run_sql
from tests.settings import sql_settings
from tests.small_tables import make_cohort_statement

SUPPORT_YEAR = 2021


@pytest.fixture(params=["sample_tables", "awkward_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def simulate_study_tables(spark, effect_fn, n_firms=1_500):
    """Simulate a panel, grants and a register.

    Firms with a higher equity ratio level or trend are more likely to be treated.
    """
    rng = np.random.default_rng(7)
    statement_rows = []
    grant_rows = []
    register_rows = []
    for firm_id in range(n_firms):
        inn, size = f"{firm_id:010d}", rng.uniform(-1, 1)
        level = rng.normal(0.2, 0.1)
        slope = rng.normal(0, 0.01)
        is_treated = rng.random() < 1 / (1 + np.exp(2.5 - 8 * level - 50 * slope))
        if is_treated:
            grant_rows.append(make_grant(firm_id, inn, date(SUPPORT_YEAR, 6, 1)))
        register_rows.append(month(inn, SUPPORT_YEAR - 1, 12, headcount=5.0))
        for year in range(SUPPORT_YEAR - 3, SUPPORT_YEAR + 2):
            ratio = (
                level + slope * (year - 2018) + 0.02 * (year % 2) + rng.normal(0, 0.003)
            )
            ratio += effect_fn(size) * (is_treated and year >= SUPPORT_YEAR)
            assets = float(np.exp(8 + size))
            line_items = {"line_1600": assets, "line_1300": ratio * assets}
            statement_rows.append(
                statement(inn, year, okved_section="AB"[firm_id % 2], **line_items)
            )
    panel_df = build_study_panel(statements(spark, *statement_rows))
    return panel_df, grants(spark, *grant_rows), register(spark, *register_rows)


def test_fixed_effects_match_dummy_variable_least_squares(spark, tables):
    panel_pdf = run_sql(tables, PANEL_WITH_SUPPORT).to_pandas()
    year_section = panel_pdf.year.astype(str) + panel_pdf.okved_section.fillna("?")
    dummies = np.hstack(
        [pd.get_dummies(panel_pdf.inn), pd.get_dummies(year_section)]
    ).astype(float)
    values = np.column_stack(
        [panel_pdf.year >= panel_pdf.support_year, panel_pdf.equity_ratio]
    )
    treatment, outcome = (
        values - dummies @ np.linalg.lstsq(dummies, values, rcond=None)[0]
    ).T
    effect = treatment @ outcome / (treatment @ treatment)
    scores = (
        pd.Series(treatment * (outcome - effect * treatment))
        .groupby(panel_pdf.inn)
        .sum()
    )
    std_error = np.sqrt((scores**2).sum()) / (treatment @ treatment)
    expected = [(len(panel_pdf), panel_pdf.inn.nunique(), effect, std_error)]
    assert_rows_equal(queries.support_fixed_effects(spark, tables), expected)


def test_fixed_effects_estimate_is_null_when_whole_section_is_treated_in_same_year(
    spark,
):
    statement_rows = [
        statement(
            inn,
            year,
            okved_section=inn[0],
            line_1600=10.0,
            line_1300=float(year % len(inn)),
        )
        for inn in ("A1", "A22", "B1", "B333")
        for year in (2019, 2020, 2021)
    ]
    grants_df = grants(
        spark,
        make_grant(1, "A1", date(2020, 1, 1)),
        make_grant(2, "A22", date(2020, 5, 1)),
    )
    estimate_df = fixed_effects_estimate(
        build_study_panel(statements(spark, *statement_rows)), grants_df
    )
    assert_rows_equal(estimate_df, [(12, 4, None, None)])


def test_estimators_scale_to_thousands_of_sections(spark):
    # In each section, the treated firm's equity ratio starts between its two controls, then rises by an extra 0.1.
    firms = [
        (f"{section}-{n}", section, n) for section in range(4_100) for n in (0, 1, 3)
    ]
    statement_rows = [
        make_cohort_statement(
            inn,
            year,
            {
                1600: 100,
                1300: 10 * n + section * year % 17 + 10 * (n == 1 and year == 2021),
            },
            okved_section=str(section),
        )
        for inn, section, n in firms
        for year in (2020, 2021)
    ]
    panel_df = build_study_panel(statements(spark, *statement_rows))
    grants_df = grants(
        spark, *(make_grant(0, inn, date(2021, 1, 1)) for inn, _, n in firms if n == 1)
    )
    assert_rows_equal(
        fixed_effects_estimate(panel_df, grants_df), [(24_600, 12_300, 0.1, 0.0)]
    )

    register_df = register(spark, *(month(inn, 2020, 1) for inn, _, _ in firms))
    synth_pdf = synthetic_controls(
        panel_df, grants_df, register_df, past_years=1
    ).toPandas()
    assert len(synth_pdf) == 8_200 and synth_pdf.converged.all()
    assert synth_pdf.gap[synth_pdf.event_time == 0].to_numpy() == pytest.approx(
        0.1, abs=0.001
    )


@pytest.mark.parametrize("firms_per_shard", [1_000, 2])
def test_resamples_of_small_cohort_preserve_sample_size(
    spark, monkeypatch, firms_per_shard
):
    monkeypatch.setattr(bootstrap, "_FIRMS_PER_SHARD", firms_per_shard)
    statement_rows = [
        make_cohort_statement(
            inn, year, {1600: 1, 1300: int((inn, year) == ("A", 2022))}
        )
        for inn in "ABCDEvwxyz"
        for year in (2020, 2022)
    ]
    panel_df = build_study_panel(statements(spark, *statement_rows))
    grants_df = grants(
        spark, *(make_grant(0, inn, date(2021, 1, 1)) for inn in "ABCDE")
    )
    effects = resampled_effects(panel_df, grants_df).toPandas().resampled
    assert len(effects) == 500
    assert set(effects) <= {0.0, 0.2, 0.4, 0.6, 0.8, 1.0}
    assert effects.std() == pytest.approx((0.2 * 0.8 / 5) ** 0.5, rel=0.1)
    assert_rows_equal(
        effect_bootstrap(panel_df, grants_df),
        [(2021, 5, 5, 0.2, effects.std(), 0.0, 0.6)],
    )


def test_bootstrap_matches_analytic_standard_error(spark, tables):
    result_df = queries.support_effect_bootstrap(spark, tables)
    cohorts_sql = f"""
    SELECT support_year, n_treated, n_control, effect FROM ({SUPPORT_EVENT_STUDY})
    WHERE event_time = 1 AND least(n_treated, n_control) >= 5
    """
    assert_matches_sql(
        result_df.drop("std_error", "ci_low", "ci_high"), tables, cohorts_sql
    )
    std_errors_sql = f"""
    WITH panel AS ({PANEL_WITH_SUPPORT})
    SELECT cohort, sqrt(sum(variance))
    FROM (SELECT a.year + 1 AS cohort,
                 var_pop(b.equity_ratio - a.equity_ratio) / count(*) AS variance
          FROM panel a JOIN panel b ON a.inn = b.inn AND b.year = a.year + 2
          WHERE coalesce(a.support_year = a.year + 1, true) GROUP BY a.year, a.support_year)
    GROUP BY cohort
    """
    analytic_std_errors = dict(collect_rows(run_sql(tables, std_errors_sql)))
    for row in result_df.collect():
        assert row.std_error == pytest.approx(
            analytic_std_errors[row.support_year], rel=0.15
        )
        assert row.ci_low < row.effect < row.ci_high


def test_bootstrap_does_not_depend_on_partitioning(spark):
    panel_df, grants_df, _ = simulate_study_tables(spark, lambda size: 0.1, n_firms=100)
    expected = collect_rows(effect_bootstrap(panel_df, grants_df))
    with sql_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_rows_equal(effect_bootstrap(panel_df, grants_df), expected)


def test_firm_effects_recover_effect_that_decreases_with_size(spark):
    def compute_true_effect(size):
        return 0.1 - 0.1 * size

    effects_pdf = effects_by_firm(
        *simulate_study_tables(spark, compute_true_effect)
    ).toPandas()
    true_effects = compute_true_effect(np.log(effects_pdf.assets) - 8)
    assert effects_pdf.inn.is_unique
    assert effects_pdf.effect.mean() == pytest.approx(true_effects.mean(), abs=0.015)
    assert (effects_pdf.effect - true_effects).std() < 0.35 * true_effects.std()
    assert (effects_pdf.calibration > 10 * effects_pdf.calibration_error).all()


def test_firm_effects_show_no_spurious_heterogeneity(spark):
    effects_pdf = effects_by_firm(
        *simulate_study_tables(spark, lambda size: 0.1)
    ).toPandas()
    raw_effects = effects_pdf.observed_change - effects_pdf.expected_change
    assert effects_pdf.effect.std() < 0.15 * raw_effects.std()
    assert (effects_pdf.calibration < 3 * effects_pdf.calibration_error).all()
    assert effects_pdf.mean_effect_error.to_numpy() == pytest.approx(raw_effects.sem())


def test_synthetic_controls_fit_pre_treatment_period_and_recover_effect(spark):
    synth_pdf = synthetic_controls(
        *simulate_study_tables(spark, lambda size: 0.1)
    ).toPandas()
    assert sorted(synth_pdf.event_time) == sorted([-3, -2, -1, 0, 1] * 2)
    assert synth_pdf.gap[synth_pdf.event_time < 0].abs().max() < 0.005
    assert synth_pdf.gap[synth_pdf.event_time >= 0].to_numpy() == pytest.approx(
        0.1, abs=0.015
    )
    assert synth_pdf.effective_donors.between(50, synth_pdf.n_donors).all()
    assert set(synth_pdf.status) == {"reliable"}


def test_every_treated_group_is_reported_for_all_its_years(spark):
    # Section -> (treated firm's first year, treated firm's equity, equity of each control).
    sections = {
        None: (2015, 20, [10, 20, 30]),
        "alone": (2018, 20, []),
        "young": (2022, 20, [10, 30]),
        "far": (2018, 90, [10, 20]),
        "narrow": (2018, 20, [20]),
    }
    firms = [
        (f"{section}{n}", section, first_year if n == 0 else 2015, equity)
        for section, (first_year, treated_equity, control_equities) in sections.items()
        for n, equity in enumerate([treated_equity, *control_equities])
    ]
    statement_rows = [
        make_cohort_statement(
            inn, year, {1600: 100, 1300: equity}, okved_section=section
        )
        for inn, section, first_year, equity in firms
        for year in range(first_year, 2023)
    ]
    synth_df = synthetic_controls(
        build_study_panel(statements(spark, *statement_rows)),
        grants(
            spark,
            *(make_grant(0, f"{section}0", date(2021, 1, 1)) for section in sections),
        ),
        register(spark, *(month(firm[0], 2020, 1) for firm in firms)),
    )
    group_cols = [
        "okved_section",
        "status",
        "converged",
        F.round("past_gap", 2),
        "treated_ratio",
    ]
    assert_rows_equal(
        synth_df.groupBy(*group_cols).count(),
        [
            (None, "reliable", True, 0.0, 0.2, 8),
            ("alone", "no_donors", None, None, 0.2, 5),
            ("young", "no_past", None, None, 0.2, 1),
            ("far", "poor_fit", True, 0.7, 0.9, 5),
            ("narrow", "few_donors", True, 0.0, 0.2, 5),
        ],
    )


def test_edge_case_rows_produce_finite_effects(spark, awkward_tables):
    effects_pdf = queries.support_effect_by_firm(spark, awkward_tables).toPandas()
    assert len(effects_pdf) > 0
    assert np.isfinite(effects_pdf[["expected_change", "effect"]]).all(axis=None)

    tables = StudyTables(spark, awkward_tables)
    synth_pdf = synthetic_controls(
        tables.panel, tables.grants, tables.firm_months, 1
    ).toPandas()
    assert (synth_pdf.synthetic_ratio.isna() == (synth_pdf.n_donors == 0)).all()
    synth_pdf = synth_pdf[synth_pdf.n_donors > 0]
    assert len(synth_pdf) > 0
    assert synth_pdf.synthetic_ratio.abs().max() <= 1 + 1e-9
    assert synth_pdf.effective_donors.between(1 - 1e-9, synth_pdf.n_donors + 1e-9).all()
