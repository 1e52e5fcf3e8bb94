"""Predefined queries over the raw downloads."""

from pyspark.sql import DataFrame, SparkSession

from firmpanel.operators.records import get_failed_documents, extract_raw_records
from firmpanel.sources.archives import decode_archives, list_members
from firmpanel.sources.documents import decode_xml_files
from firmpanel.sources.scratch import new_scratch_path
from firmpanel.sources.sinks import write_new_table
from firmpanel.study import StudyTables


def explode_archive_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the members of all snapshot archives with their uncompressed size and checksum."""
    return list_members(StudyTables(spark, tables_dir).archives)


def scan_xml_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all records of the well-formed XML files as raw text, before filtering and casting."""
    return extract_raw_records(
        decode_xml_files(StudyTables(spark, tables_dir).xml_files)
    )


def quarantine_bad_members(
    spark: SparkSession, tables_dir: str, errors_dir: str | None = None
) -> DataFrame:
    """Write and return the archive members that ingestion rejects entirely, with the reason."""
    failures = get_failed_documents(
        decode_archives(StudyTables(spark, tables_dir).archives)
    )
    return write_new_table(
        failures, errors_dir or new_scratch_path(spark, "failed-members")
    )
