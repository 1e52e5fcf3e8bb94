"""Predefined queries for the data preparation steps, from single filters to the firm-year rollup."""

from pyspark.sql import DataFrame, SparkSession

from firmpanel.operators import (
    conform,
    duplicates,
    periods,
    records,
    rollup,
    sampling,
    statements,
)
from firmpanel.schemas import WIDE_FIRM_MONTH
from firmpanel.sources.documents import decode_xml_files
from firmpanel.sources.queries import scan_xml_records
from firmpanel.sources.tables import read_table
from firmpanel.study import COHORT_YEAR, EXPORT_YEAR, INSPECTION_YEAR, SEED, StudyTables


def _read_wide_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(
        spark, StudyTables(spark, tables_dir).path("firm_months"), WIDE_FIRM_MONTH
    )


def filter_legal_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the raw records of legal entities."""
    return records.filter_legal_entities(scan_xml_records(spark, tables_dir))


def filter_status_date_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the raw records that have a status date."""
    return records.filter_status_date_present(scan_xml_records(spark, tables_dir))


def filter_firm_id_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the raw records that have a taxpayer number, adding it as ``inn``."""
    return records.filter_firm_id_present(scan_xml_records(spark, tables_dir))


def project_firm_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert every raw record to a typed firm-month row, without filtering."""
    return records.project_firm_month(scan_xml_records(spark, tables_dir))


def select_core_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Select the eight core columns of the legacy export, keeping their source types."""
    return conform.select_core_columns(
        StudyTables(spark, tables_dir).read("legacy_months")
    )


def cast_to_schema(
    spark: SparkSession, tables_dir: str, year: int = EXPORT_YEAR
) -> DataFrame:
    """Return one year of the legacy export with its core columns cast to their declared types."""
    legacy_df = StudyTables(spark, tables_dir).read("legacy_months")
    return conform.cast_to_schema(periods.filter_years(legacy_df, [year]))


def union_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Union newly parsed rows with the stored wide register by column name."""
    parsed = records.parse_documents(
        decode_xml_files(StudyTables(spark, tables_dir).xml_files)
    )
    batches = {
        "parsed": parsed.firm_months,
        "stored": _read_wide_register(spark, tables_dir),
    }
    return conform.union_batches(batches).select("batch", *WIDE_FIRM_MONTH.names)


def filter_year(
    spark: SparkSession, tables_dir: str, year: int = COHORT_YEAR
) -> DataFrame:
    """Return the statements for one year."""
    return periods.filter_years(StudyTables(spark, tables_dir).statements, [year])


def filter_inn_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the statements that have a taxpayer number."""
    return statements.filter_inn_not_null(StudyTables(spark, tables_dir).statements)


def filter_required_filers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the statements of firms that are required to file."""
    return statements.filter_required_filers(StudyTables(spark, tables_dir).statements)


def filter_non_financial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the statements of non-financial firms."""
    return statements.filter_non_financial(StudyTables(spark, tables_dir).statements)


def filter_not_exempt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the statements of firms that are not exempt from filing."""
    return statements.filter_not_exempt(StudyTables(spark, tables_dir).statements)


def select_statement_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Select the 60 study columns from all statements."""
    return statements.select_statement_columns(
        StudyTables(spark, tables_dir).statements
    )


def firm_year_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate the register to one row per firm and year."""
    return rollup.firm_year_rollup(StudyTables(spark, tables_dir).firm_months)


def presence_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the first and last month of each firm-year."""
    return rollup.presence_span(StudyTables(spark, tables_dir).firm_months)


def earliest_inclusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the earliest inclusion date for each firm-year."""
    return rollup.earliest_inclusion(StudyTables(spark, tables_dir).firm_months)


def modal_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the most frequent category, region, flags and industry for each firm-year."""
    return rollup.modal_attributes(StudyTables(spark, tables_dir).firm_months)


def category_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the change in size category within each firm-year."""
    return rollup.category_trend(StudyTables(spark, tables_dir).firm_months)


def half_year_headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the mean headcount for each half of each firm-year."""
    return rollup.half_year_headcount(StudyTables(spark, tables_dir).firm_months)


def any_license(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return whether the firm held a licence at any time in each firm-year."""
    return rollup.any_license(StudyTables(spark, tables_dir).firm_months)


def duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all register rows with a duplicate firm, year and month key."""
    return duplicates.find_duplicate_rows(StudyTables(spark, tables_dir).firm_months)


def duplicate_rows_any_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all register rows with a duplicate firm and month number, ignoring the year."""
    keys = ["month", "inn"]
    # Duplicates are common: any firm in the register for over a year repeats its month numbers.
    return duplicates.find_duplicate_rows(
        _read_wide_register(spark, tables_dir), keys, common=True
    )


def duplicate_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count duplicate rows and affected firms for each year of the register."""
    return duplicates.summarize_duplicates(StudyTables(spark, tables_dir).firm_months)


def dedupe_firm_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate the full register to one row per firm and month."""
    return duplicates.deduplicate(
        StudyTables(spark, tables_dir).firm_months, large=True
    )


def lookup_firm_year(
    spark: SparkSession,
    tables_dir: str,
    inn: str = "0123456789",
    year: int = INSPECTION_YEAR,
) -> DataFrame:
    """Return one firm's monthly rows for one year; both predicates are pushed down to the scan."""
    return sampling.lookup_firm_year(_read_wide_register(spark, tables_dir), inn, year)


def sample_firm(
    spark: SparkSession,
    tables_dir: str,
    year: int = INSPECTION_YEAR,
    n: int = 1,
    seed: int = SEED,
) -> DataFrame:
    """Return a reproducible sample of firms from one year."""
    return sampling.sample_firms(_read_wide_register(spark, tables_dir), year, n, seed)


def rollup_spot_check(
    spark: SparkSession, tables_dir: str, year: int = INSPECTION_YEAR, seed: int = SEED
) -> DataFrame:
    """Return one sampled firm's monthly rows alongside its rollup values."""
    return sampling.rollup_spot_check(
        _read_wide_register(spark, tables_dir), year, seed
    )
