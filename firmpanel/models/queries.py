"""Predefined queries that fit a model on the study tables and return its scores."""

from pyspark.sql import DataFrame, SparkSession

from firmpanel.models import exit_risk, headcount, outliers, propensity, segments
from firmpanel.study import StudyTables

PROPENSITY_YEARS = range(2018, 2025)

# Models scored out of time are trained on the years before these.
SCORED_YEARS = (2023, 2024)


def support_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each not-yet-treated firm's probability of first receiving support next year."""
    tables = StudyTables(spark, tables_dir)
    return propensity.support_propensity(tables.panel, tables.grants, PROPENSITY_YEARS)


def exit_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the one-year exit risk of firms in the register at the end of 2023 or 2024."""
    tables = StudyTables(spark, tables_dir)
    return exit_risk.predict_exit_risk(tables.panel, tables.firm_months, SCORED_YEARS)


def impute_headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return headcounts predicted from statements alongside those reported in the register."""
    tables = StudyTables(spark, tables_dir)
    return headcount.impute_headcount(tables.panel, tables.firm_months)


def firm_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster firm-years into five segments by balance sheet structure and profitability."""
    return segments.firm_segments(StudyTables(spark, tables_dir).panel)


def statement_outlier_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the probability that each statement from 2023 on is flagged as an outlier."""
    return outliers.score_outliers(
        StudyTables(spark, tables_dir).panel, SCORED_YEARS[0]
    )
