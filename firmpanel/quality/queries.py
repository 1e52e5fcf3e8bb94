"""Predefined data quality queries on the study tables."""

from pyspark.sql import DataFrame, SparkSession

from firmpanel.operators.records import parse_documents
from firmpanel.quality import funnels, register, statements
from firmpanel.sources.archives import decode_archives
from firmpanel.study import StudyTables


def record_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the records in each archive by parsing outcome."""
    return funnels.record_funnel(
        decode_archives(StudyTables(spark, tables_dir).archives)
    )


def cohort_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the statements that pass each cohort filter, per year."""
    return funnels.cohort_funnel(StudyTables(spark, tables_dir).statements)


def cast_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the values in the legacy export that cannot be cast to the target schema."""
    return funnels.find_cast_failures(
        StudyTables(spark, tables_dir).read("legacy_months")
    )


def duplicate_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find duplicate firm-months and the columns on which their rows conflict."""
    return register.find_duplicate_conflicts(StudyTables(spark, tables_dir).firm_months)


def source_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the pairs of sources that contain the same firm-months."""
    return register.source_overlap(StudyTables(spark, tables_dir).firm_months)


def snapshot_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report invalid values and suspicious drops in firm count for each monthly snapshot."""
    tables = StudyTables(spark, tables_dir)
    return register.snapshot_quality(tables.firm_months, tables.read("industry_codes"))


def reconcile_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the archives and reconcile them with the stored register by month."""
    tables = StudyTables(spark, tables_dir)
    parse_result = parse_documents(decode_archives(tables.archives))
    return register.reconcile_register(parse_result.firm_months, tables.firm_months)


def statement_identity_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the accounting identities in the cohort's balance sheets and income statements."""
    return statements.check_accounting_identities(StudyTables(spark, tables_dir).cohort)


def statement_line_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute summary statistics for each of the cohort's account lines per year."""
    return statements.profile_account_lines(StudyTables(spark, tables_dir).cohort)


def statement_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the register firms that have a usable statement in each year."""
    tables = StudyTables(spark, tables_dir)
    return statements.statement_coverage(tables.firm_months, tables.statements)
