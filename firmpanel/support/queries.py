"""Predefined queries on state support and its effects."""

from pyspark.sql import DataFrame, SparkSession

from firmpanel.operators.rollup import firm_year_rollup
from firmpanel.study import StudyTables
from firmpanel.support import differences, matching, reach, treatment
from firmpanel.support.bootstrap import effect_bootstrap
from firmpanel.support.comparability import covariate_balance
from firmpanel.support.exit_hazard import exit_hazard
from firmpanel.support.firm_effects import effects_by_firm
from firmpanel.support.fixed_effects import fixed_effects_estimate
from firmpanel.support.synthetic_control import synthetic_controls


def support_by_firm_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate the support received by each firm in each year."""
    return treatment.support_by_firm_year(StudyTables(spark, tables_dir).grants)


def support_status_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each grant recipient's register status and category as of the decision date."""
    tables = StudyTables(spark, tables_dir)
    return treatment.support_status_asof(tables.grants, tables.firm_months)


def support_strata_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match treated firms to weighted controls using coarsened exact matching."""
    tables = StudyTables(spark, tables_dir)
    return matching.strata_weights(tables.panel, tables.grants)


def support_nearest_control(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match each treated firm to the nearest control by assets within its industry."""
    tables = StudyTables(spark, tables_dir)
    return matching.nearest_controls(tables.panel, tables.grants)


def support_event_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the effect of support on the equity ratio by cohort and year."""
    tables = StudyTables(spark, tables_dir)
    return differences.event_study(tables.panel, tables.grants)


def support_effect_bootstrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each cohort's effect with a confidence interval from 500 firm-level resamples."""
    tables = StudyTables(spark, tables_dir)
    return effect_bootstrap(tables.panel, tables.grants)


def support_fixed_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the panel-wide effect of support with firm and industry-year fixed effects."""
    tables = StudyTables(spark, tables_dir)
    return fixed_effects_estimate(tables.panel, tables.grants)


def support_effect_by_firm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the effect of support for each treated firm from its pre-treatment features."""
    tables = StudyTables(spark, tables_dir)
    return effects_by_firm(tables.panel, tables.grants, tables.firm_months)


def support_synthetic_control(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each treated industry and cohort with its synthetic control."""
    tables = StudyTables(spark, tables_dir)
    return synthetic_controls(tables.panel, tables.grants, tables.firm_months)


def support_covariate_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report pre-treatment covariate balance, unmatched and under each matching design."""
    tables = StudyTables(spark, tables_dir)
    return covariate_balance(tables.panel, tables.grants)


def support_exit_hazard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate how support, size and equity affect the monthly hazard of a final register exit."""
    tables = StudyTables(spark, tables_dir)
    return exit_hazard(tables.firm_months, tables.panel, tables.grants)


def support_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize recipient counts, support amounts and inequality by region, size and industry."""
    tables = StudyTables(spark, tables_dir)
    return reach.support_reach(firm_year_rollup(tables.firm_months), tables.grants)
