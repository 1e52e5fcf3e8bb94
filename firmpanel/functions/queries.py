"""Predefined queries that return each raw field alongside its parsed value."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmpanel.functions.names import source_tag
from firmpanel.functions.parsing import parse_dotted_date, parse_headcount
from firmpanel.operators.records import license_flag, status_year_month
from firmpanel.sources.queries import scan_xml_records
from firmpanel.study import StudyTables


def _select_raw_and_parsed(
    spark: SparkSession, tables_dir: str, raw_col: str, *parsed_cols: Column
) -> DataFrame:
    return scan_xml_records(spark, tables_dir).select(
        "file_name", "record_index", raw_col, *parsed_cols
    )


def record_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the year and month of each record's status date."""
    return _select_raw_and_parsed(
        spark, tables_dir, "status_raw", *status_year_month(F.col("status_raw"))
    )


def record_inclusion_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each record's date of inclusion in the register."""
    inclusion_date = parse_dotted_date(F.col("inclusion_raw"))
    return _select_raw_and_parsed(
        spark, tables_dir, "inclusion_raw", inclusion_date.alias("inclusion_date")
    )


def record_headcounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each record's headcount as a number."""
    headcount = parse_headcount(F.col("headcount_raw"))
    return _select_raw_and_parsed(
        spark, tables_dir, "headcount_raw", headcount.alias("headcount")
    )


def record_license_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag whether each record lists a license."""
    flag = license_flag(F.col("license_numbers"))
    return _select_raw_and_parsed(
        spark, tables_dir, "license_numbers", flag.alias("license")
    )


def archive_source_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the source tag that identifies each snapshot archive's delivery."""
    name = F.col("name")
    archives_df = StudyTables(spark, tables_dir).archives
    return archives_df.select(
        name.alias("archive"), source_tag(name).alias("source_tag")
    )
