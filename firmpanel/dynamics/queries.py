"""Predefined queries on firm dynamics in the register."""

from pyspark.sql import DataFrame, SparkSession

from firmpanel.dynamics import presence, series, transitions
from firmpanel.sources.scratch import new_scratch_path
from firmpanel.sources.sinks import write_new_table
from firmpanel.study import StudyTables


def registry_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each firm's continuous spells in the register."""
    return presence.registry_spells(StudyTables(spark, tables_dir).firm_months)


def monthly_entry_exit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count firm entries, re-entries and exits per month."""
    return presence.monthly_entry_exit(StudyTables(spark, tables_dir).firm_months)


def entry_cohort_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate firm survival in the register by entry year."""
    return presence.entry_cohort_survival(StudyTables(spark, tables_dir).firm_months)


def firm_attribute_history(
    spark: SparkSession, tables_dir: str, history_dir: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history of each firm's region, category and industry."""
    history = series.attribute_history(StudyTables(spark, tables_dir).firm_months)
    return write_new_table(history, history_dir or new_scratch_path(spark, "history"))


def fill_month_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each firm's gap-filled monthly series with headcount forward-filled."""
    return series.fill_month_gaps(StudyTables(spark, tables_dir).firm_months)


def category_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count yearly transitions between size categories, including entries and exits."""
    return transitions.category_transitions(StudyTables(spark, tables_dir).firm_months)


def employment_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute job creation and destruction by year and region."""
    return transitions.employment_flows(StudyTables(spark, tables_dir).firm_months)


def category_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project the number of micro, small and medium firms ten years ahead."""
    return transitions.category_projection(StudyTables(spark, tables_dir).firm_months)
