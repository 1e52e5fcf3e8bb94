"""Tests for the matched study, covariate balance and reach, using Python references and hand-computed cases."""

import math
import random
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from itertools import product
from statistics import fmean, pvariance

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmpanel.operators.distributions import gini_coefficients, ks_distance
from firmpanel.plans.support_study import run_support_study
from firmpanel.schemas import DOUBLE, INT, STRING, build_schema
from firmpanel.sources.tables import create_local_df
from firmpanel.study import StudyTables
from firmpanel.support import queries
from firmpanel.support.matched_effects import MATCHING_COLUMNS, matched_effects
from firmpanel.support.matching import build_matching_cases
from tests.builders import get_parquet_mtimes, make_grant, month, table
from tests.comparing import assert_rows_equal
from tests.small_tables import make_cohort_statement, write_tables

LINKED_SCHEMA = build_schema(
    inn=STRING,
    year=INT,
    support_year=INT,
    **dict.fromkeys(MATCHING_COLUMNS, STRING),
    equity_ratio=DOUBLE,
    debt_ratio=DOUBLE,
)


def reference_matched_effects(rows, measure):
    rows = [row for row in rows if None not in (row["equity_ratio"], row[measure])]
    strata = defaultdict(lambda: ([], []))
    for base, other in product(rows, rows):
        is_base = base["support_year"] in (None, base["year"] + 1)
        if is_base and base["inn"] == other["inn"] and base is not other:
            key = (
                other["year"] - base["year"] - 1,
                base["year"],
                *map(base.get, MATCHING_COLUMNS),
            )
            change = other[measure] - base[measure]
            strata[key][base["support_year"] is None].append((base["inn"], change))
    strata = {key: groups for key, groups in strata.items() if all(groups)}
    for event_time in {key[0] for key in strata}:
        effects, control_residuals, n_control = [], Counter(), 0
        for treated, controls in (
            groups for key, groups in strata.items() if key[0] == event_time
        ):
            control_mean, n_control = fmean(
                change for _, change in controls
            ), n_control + len(controls)
            effects += [change - control_mean for _, change in treated]
            for inn, change in controls:
                control_residuals[inn] += (
                    (change - control_mean) * len(treated) / len(controls)
                )
        std_error = math.hypot(
            *(effect - fmean(effects) for effect in effects),
            *control_residuals.values(),
        ) / len(effects)
        yield measure, event_time, len(effects), n_control, fmean(effects), (
            std_error if len(effects) > 1 else None
        )


def reference_ks_statistic(sample_a, sample_b):
    def weighted_ecdf(sample, threshold):
        return sum(w for x, w in sample if x <= threshold) / sum(w for _, w in sample)

    return max(
        abs(weighted_ecdf(sample_a, x) - weighted_ecdf(sample_b, x))
        for x in {x for x, _ in sample_a + sample_b}
    )


def test_effects_match_python_reference_with_null_strata_and_ties(
    spark, tight_broadcasts
):
    choice, rows = random.Random(3).choice, []
    for firm_id in range(70):
        support_year = choice([None, None, None, 2017, 2019, 2020, 2021, 2022, 2030])
        for year in range(2016, 2023):
            stratum = choice([None, "G"]), choice([None, "1"]), "normal"
            ratios = choice([None, 0.5, 0.5, -1.0, firm_id / 70]), choice(
                [None, None, 2.0, year % 3 / 1]
            )
            rows.append(
                dict(
                    zip(
                        LINKED_SCHEMA.names,
                        (str(firm_id), year, support_year, *stratum, *ratios),
                    )
                )
            )
    measures = LINKED_SCHEMA.names[-2:]
    expected = [
        row for measure in measures for row in reference_matched_effects(rows, measure)
    ]
    assert len(expected) > 15
    assert_rows_equal(
        matched_effects(table(spark, LINKED_SCHEMA, rows), measures), expected
    )


@pytest.fixture
def study(spark, tmp_path):
    def run(**tables):
        write_tables(tmp_path, **tables)
        input_paths = (tmp_path / f"{name}.parquet" for name in tables)
        return run_support_study(spark, *input_paths, tmp_path / "study")

    return run


def test_study_with_one_matched_firm_writes_tables_and_reports_unmatched_firms(
    study, tmp_path
):
    equity_by_inn = {"matched": (50, 80), "alone": (50, 99), "late": (None, 9)}
    equity_by_inn |= {"steady control": (50, 50), "rising control": (40, 60)}
    statement_rows = [
        make_cohort_statement(
            inn, year, {1600: 100, 1300: amount}, okved_section={"alone": "F"}.get(inn)
        )
        for inn, amounts in equity_by_inn.items()
        for year, amount in zip((2020, 2021), amounts)
        if amount
    ]
    recipients = enumerate(["matched", "matched", "alone", "late", "unlisted"])
    tables = {
        "firm_months": [
            month(inn, year, 1) for inn in equity_by_inn for year in (2020, 2021)
        ],
        "annual_statements": statement_rows,
        "support_grants": [
            make_grant(grant_id, inn, date(2021, 6, 1)) for grant_id, inn in recipients
        ],
    }
    result = study(**tables)
    effect_df = result.effects.filter("measure = 'equity_ratio'")
    assert_rows_equal(effect_df, [("equity_ratio", 0, 1, 2, 0.3 - 0.1, None)])
    assert_rows_equal(result.matching, [(2021, 4, 2, 1, 1)])
    assert_rows_equal(
        result.firm_years.groupBy("support_year").count(), [(2021, 6), (None, 4)]
    )
    assert {
        path.split("/")[0] for path in get_parquet_mtimes(tmp_path / "study")
    } == set(result._fields)
    with pytest.raises(ValueError, match="is not empty"):
        study(**tables)


def test_study_handles_empty_tables(study):
    result = study(firm_months=[], annual_statements=[], support_grants=[])
    assert [df.count() for df in result] == [0, 0, 0]


def test_covariate_balance_matches_python_reference_for_all_designs(
    spark, awkward_tables
):
    tables = StudyTables(spark, awkward_tables)
    rows = build_matching_cases(tables.panel, tables.grants).collect()
    cases = {(row.inn, row.year): row for row in rows}
    strata = queries.support_strata_weights(spark, awkward_tables).collect()
    pairs = queries.support_nearest_control(spark, awkward_tables).dropna().collect()
    paired_keys = [
        (inn, row.support_year - 1)
        for row in pairs
        for inn in (row.inn, row.control_inn)
    ]
    weights_by_design = {
        "unmatched": dict.fromkeys(cases, 1),
        "strata": {(row.inn, row.year): row.weight for row in strata},
        "nearest": Counter(paired_keys),
    }
    source_columns = {
        "log_assets": "line_1600",
        "revenue": "line_2110",
        "net_profit": "line_2400",
    }

    def iter_weighted_values(design, covariate, treated):
        transform = math.log if covariate == "log_assets" else float
        for key, weight in weights_by_design[design].items():
            value = cases[key][source_columns.get(covariate, covariate)]
            if cases[key].treated == treated and value is not None:
                yield transform(value), weight

    expected = []
    for design, covariate in product(
        weights_by_design, [*source_columns, "equity_ratio", "age"]
    ):
        samples = [
            list(iter_weighted_values(design, covariate, treated))
            for treated in (True, False)
        ]
        means = [fmean(*zip(*sample)) for sample in samples]
        unmatched = (
            [x for x, _ in iter_weighted_values("unmatched", covariate, treated)]
            for treated in (True, False)
        )
        standardized_diff = (means[0] - means[1]) / math.sqrt(
            fmean(map(pvariance, unmatched))
        )
        ks_statistic = reference_ks_statistic(*samples)
        expected.append(
            (
                design,
                covariate,
                *map(len, samples),
                *means,
                standardized_diff,
                ks_statistic,
            )
        )
    assert_rows_equal(
        queries.support_covariate_balance(spark, awkward_tables), expected
    )


def test_balance_handles_constant_and_treated_only_covariates(run_on):
    statement_rows = [
        make_cohort_statement(
            "T", 2020, {1600: 10, 1300: 1, 2110: 5}, okved_section="F", age=3
        )
    ]
    statement_rows += [
        make_cohort_statement(f"C{age}", 2020, {1600: 10, 1300: 3}, age=age)
        for age in (1, 3, 5)
    ]
    grant_rows = [make_grant(1, "T", date(2021, 1, 1))]
    assert_rows_equal(
        run_on(
            queries.support_covariate_balance,
            annual_statements=statement_rows,
            support_grants=grant_rows,
        ),
        [
            ("unmatched", "log_assets", 1, 3, math.log(10), math.log(10), None, 0.0),
            ("unmatched", "equity_ratio", 1, 3, 0.1, 0.3, None, 1.0),
            ("unmatched", "age", 1, 3, 3.0, 3.0, 0.0, 1 / 3),
        ],
    )


def test_ks_distance_and_gini_with_a_dominant_value(spark):
    choice = random.Random(0).choice
    rows = [
        (
            choice(["a", "a", None]),
            choice([0.0, -0.0, n % 200 / 7]),
            n % 3 == 0,
            1 + n % 4,
        )
        for n in range(900)
    ]
    schema = StructType.fromDDL("kind string, x double, first boolean, weight int")
    input_df = create_local_df(
        spark, [*rows, ("a", None, True, 9), ("lone", 0.0, True, 1)], schema
    )
    expected_ks, expected_gini = [], [("lone", None)]
    for kind in ("a", None):
        samples = [
            [(x, w) for k, x, is_first, w in rows if (k, is_first) == (kind, n)]
            for n in (1, 0)
        ]
        pooled = samples[0] + samples[1]
        abs_diff_sum = sum(
            abs(x - y) * v * w for (x, v), (y, w) in product(pooled, pooled)
        )
        expected_ks.append((kind, reference_ks_statistic(*samples)))
        total_weight = sum(w for _, w in pooled)
        weighted_sum = sum(x * w for x, w in pooled)
        expected_gini.append((kind, abs_diff_sum / (2 * total_weight * weighted_sum)))
    x, weight = F.col("x"), F.col("weight")
    assert_rows_equal(
        ks_distance(input_df, ["kind"], x, F.col("first"), weight), expected_ks
    )
    assert_rows_equal(gini_coefficients(input_df, ["kind"], x, weight), expected_gini)


def test_reach_counts_repayments_and_recipients_outside_the_register(run_on):
    firms = {
        "A": ("07", "47.1"),
        "B": ("07", "4"),
        "C": (None, "47"),
        "D": (None, None),
    }
    register_rows = [
        month(inn, 2024, 1, region=codes[0], main_okved=codes[1])
        for inn, codes in firms.items()
    ]
    payments = [
        ("A", 2024, 90),
        ("A", 2023, 1),
        ("B", 2024, -10),
        ("unlisted", 2024, 120),
    ]
    grant_rows = [
        make_grant(n, p[0], date(p[1], 1, 1), amount=Decimal(p[2]))
        for n, p in enumerate(payments)
    ]
    assert_rows_equal(
        run_on(
            queries.support_reach,
            firm_months=register_rows,
            support_grants=grant_rows * 2,
        ).drop("year"),
        [
            ("all", None, 4, 2, 1, Decimal(80), 0.4, 0.75),
            ("category", None, 4, 2, 1, Decimal(80), 0.4, 0.75),
            ("region", "07", 2, 2, 1, Decimal(80), 0.4, 0.5),
            ("region", None, 2, 0, 0, Decimal(0), 0.0, None),
            ("industry", "47", 2, 1, 0, Decimal(90), 0.45, 0.5),
            ("industry", "4", 1, 1, 1, Decimal(-10), -0.05, None),
            ("industry", None, 1, 0, 0, Decimal(0), 0.0, None),
        ],
    )
