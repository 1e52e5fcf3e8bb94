"""Predefined queries that run a job on the study tables and return its stored output.

Each query writes to a new subdirectory of the shared scratch directory.
"""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmpanel.operators.periods import filter_years
from firmpanel.plans import (
    extracts,
    firm_years,
    maintenance,
    repair,
    statements,
    support_study,
)
from firmpanel.sources.scratch import new_scratch_path
from firmpanel.sources.sinks import overwrite_year_partition
from firmpanel.sources.tables import read_year_partitions
from firmpanel.study import AUDIT_YEAR, SEED, STATEMENT_YEARS, StudyTables


def _loaded_before(year: int) -> Column:
    return F.col("loaded_at") < datetime(year, 1, 1, tzinfo=timezone.utc)


def _load_releases(tables: StudyTables, *releases: str) -> DataFrame:
    cohort_dir = new_scratch_path(tables.spark, "cohort")
    for release in releases:
        cohort_df = statements.prepare_statements(
            tables.spark, tables.path(release), cohort_dir, STATEMENT_YEARS
        )
    return cohort_df


def prepare_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the statements job twice on the same input and return the stored cohort."""
    return _load_releases(
        StudyTables(spark, tables_dir), "annual_statements", "annual_statements"
    )


def replace_year_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the statement cohort after a later release overwrites the years it contains."""
    return _load_releases(
        StudyTables(spark, tables_dir), "annual_statements", "statement_updates"
    )


def write_month_partitions(
    spark: SparkSession, tables_dir: str, year: int = AUDIT_YEAR
) -> DataFrame:
    """Write one year of the register partitioned by month and read it back."""
    firm_months_df = StudyTables(spark, tables_dir).firm_months
    output_dir = new_scratch_path(spark, "register")
    overwrite_year_partition(
        filter_years(firm_months_df, [year]), output_dir, year, ["month"]
    )
    return read_year_partitions(spark, output_dir, [year], firm_months_df.schema)


def upsert_firm_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the batches loaded before, during and after 2025 and return the current register."""
    firm_months_df = StudyTables(spark, tables_dir).firm_months
    current_dir = new_scratch_path(spark, "current")
    before_2025 = _loaded_before(2025)
    before_2026 = _loaded_before(2026)
    for batch_filter in (before_2025, ~before_2025 & before_2026, ~before_2026):
        maintenance.upsert_firm_months(firm_months_df.filter(batch_filter), current_dir)
    return maintenance.read_current_firm_months(spark, current_dir)


def refresh_firm_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the firm-year table from rows loaded before 2026, then refresh it with later rows."""
    firm_months_df = StudyTables(spark, tables_dir).firm_months
    output_dir = new_scratch_path(spark, "firm-years")
    before_2026 = _loaded_before(2026)
    firm_years.build_firm_years(firm_months_df.filter(before_2026), output_dir)
    firm_years.refresh_firm_years(
        firm_months_df, firm_months_df.filter(~before_2026), output_dir
    )
    return firm_years.read_firm_years(spark, output_dir)


def stratified_firm_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample 10% of the firms in each region and write them with their monthly histories."""
    firm_months_df = StudyTables(spark, tables_dir).firm_months
    return extracts.write_firm_sample(
        firm_months_df, new_scratch_path(spark, "sample"), 10, SEED
    )


def repair_firm_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the repaired register and return the malformed taxpayer IDs with their matched firms."""
    input_dirs = map(
        StudyTables(spark, tables_dir).path, ["firm_months", "annual_statements"]
    )
    return repair.repair_register(
        spark, *input_dirs, new_scratch_path(spark, "repair")
    ).irregular_ids


def run_support_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the matched effects of support on six stability ratios, by year relative to support."""
    table_names = ["firm_months", "annual_statements", "support_grants"]
    input_dirs = map(StudyTables(spark, tables_dir).path, table_names)
    return support_study.run_support_study(
        spark, *input_dirs, new_scratch_path(spark, "study")
    ).effects
