"""Predefined financial queries on the statement cohort."""

from pyspark.sql import DataFrame, SparkSession

from firmpanel.finance import panels, raking, ratios
from firmpanel.operators.rollup import firm_year_rollup
from firmpanel.study import StudyTables

BALANCED_YEARS = range(2019, 2025)


def financial_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute stability measures for every cohort statement with positive assets."""
    return ratios.financial_ratios(StudyTables(spark, tables_dir).cohort)


def winsorized_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winsorize equity ratios at their industry's 1st and 99th percentiles and add peer ranks."""
    return ratios.winsorized_ratios(StudyTables(spark, tables_dir).panel)


def statement_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each firm's year-over-year growth, loss streaks and loss of equity."""
    return ratios.statement_growth(StudyTables(spark, tables_dir).cohort)


def balanced_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the firms that were registered and filed a statement every year from 2019 to 2024."""
    tables = StudyTables(spark, tables_dir)
    return panels.balanced_panel(tables.firm_months, tables.cohort, BALANCED_YEARS)


def linked_firm_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join the register's firm-years to their statement metrics and ratios."""
    tables = StudyTables(spark, tables_dir)
    return panels.linked_firm_years(firm_year_rollup(tables.firm_months), tables.cohort)


def filer_raking_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute raking weights that make filers represent the cohort by region and industry."""
    return raking.filer_raking_weights(StudyTables(spark, tables_dir).cohort)
