"""Validate raw XML records, convert them to typed firm-month rows and report failed documents."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmpanel.functions.parsing import parse_dotted_date, parse_headcount
from firmpanel.operators.joins import broadcast_if_small
from firmpanel.schemas import FIRM_MONTH, NO, YES
from firmpanel.sources.documents import DECODED
from firmpanel.sources.scratch import materialize, new_scratch_path
from firmpanel.sources.sinks import write_new_table

# The register's code for a legal entity, as opposed to a sole trader or the head of a farm.
LEGAL_ENTITY = "1"

KEPT = "kept"
BAD_DATE = "bad_date"
NOT_XML = "not_xml"


class ParseResult(NamedTuple):
    """Firm-month rows from valid documents, and one row per failed document."""

    firm_months: DataFrame
    failures: DataFrame


def extract_raw_records(decoded_df: DataFrame) -> DataFrame:
    """Return the records of well-formed documents, with their fields still as strings."""
    return decoded_df.filter(F.col("error").isNull()).drop("error")


def _is_legal_entity() -> Column:
    return F.col("kind").eqNullSafe(LEGAL_ENTITY)


def _is_non_empty(text: Column) -> Column:
    return text.isNotNull() & (text != "")


def _firm_id() -> Column:
    """Return the INN of the record's first organisation, with no fallback if it is missing."""
    return F.get("org_inns", 0)


def filter_legal_entities(records: DataFrame) -> DataFrame:
    """Drop sole traders, farm heads and records with no entity type."""
    return records.filter(_is_legal_entity())


def filter_status_date_present(records: DataFrame) -> DataFrame:
    """Drop records with a null or empty status date, which cannot be assigned to a month."""
    return records.filter(_is_non_empty(F.col("status_raw")))


def filter_firm_id_present(records: DataFrame) -> DataFrame:
    """Add ``inn`` and drop records where it is null or empty."""
    return records.withColumn("inn", _firm_id()).filter(_is_non_empty(F.col("inn")))


def license_flag(license_numbers: Column) -> Column:
    """Return ``YES`` if any licence element has a number attribute, even an empty one, else ``NO``."""
    return F.when(F.array_max(license_numbers).isNotNull(), YES).otherwise(NO)


def status_year_month(status_raw: Column) -> list[Column]:
    """Extract ``year`` and ``month`` from the status date; both are null if the date is invalid."""
    status_date = parse_dotted_date(status_raw)
    return [F.year(status_date).alias("year"), F.month(status_date).alias("month")]


def project_firm_month(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns and the nine typed firm-month columns. Codes are not validated."""
    return records.select(
        *keep,
        _firm_id().alias("inn"),
        *status_year_month(F.col("status_raw")),
        parse_dotted_date(F.col("inclusion_raw")).alias("inclusion_date"),
        "category",
        "sign_new",
        "sign_social",
        parse_headcount(F.col("headcount_raw")).alias("headcount"),
        license_flag(F.col("license_numbers")).alias("license"),
    )


def classify_records(decoded_df: DataFrame) -> DataFrame:
    """Convert each decoded row to typed columns and label it with the first matching ``outcome``.

    Rejection rules run before date validation, so an invalid date on a rejected record is ignored.
    ``error`` holds the message for the two outcomes that fail a document, ``not_xml`` and
    ``bad_date``.
    """
    document_cols = _document_columns(decoded_df)
    validation_cols = ["record_index", "error", "kind", "status_raw", "inclusion_raw"]
    status_raw = F.col("status_raw")
    inclusion_raw = F.col("inclusion_raw")
    invalid_date = F.when(F.col("year").isNull(), status_raw).when(
        _is_non_empty(inclusion_raw) & F.col("inclusion_date").isNull(), inclusion_raw
    )
    outcome = (
        F.when(F.col("error").isNotNull(), NOT_XML)
        .when(~_is_legal_entity(), "not_legal_entity")
        .when(~_is_non_empty(status_raw), "no_status_date")
        .when(~_is_non_empty(F.col("inn")), "no_inn")
        .when(invalid_date.isNotNull(), BAD_DATE)
        .otherwise(KEPT)
    )
    date_error = F.format_string(
        "record %d has the invalid date '%s'", "record_index", invalid_date
    )
    error = F.when(F.col("outcome") == BAD_DATE, date_error).otherwise(F.col("error"))
    return (
        project_firm_month(decoded_df, keep=document_cols + validation_cols)
        .withColumn("outcome", outcome)
        .select(
            *document_cols,
            "record_index",
            "outcome",
            error.alias("error"),
            *FIRM_MONTH.names,
        )
    )


def get_failed_documents(decoded_df: DataFrame) -> DataFrame:
    """Return one row per failed document, with the ``reason`` and ``error`` of its first failure."""
    return _aggregate_failures(
        classify_records(decoded_df), _document_columns(decoded_df)
    )


def parse_documents(
    decoded_df: DataFrame, staging_dir: str | None = None
) -> ParseResult:
    """Parse documents into firm-month rows and failures in a single pass.

    Each document is accepted or rejected atomically: one invalid date on an otherwise valid record
    drops all of its records. Both outputs keep the columns that identify the source document. They
    read from a new Parquet table staged in ``staging_dir``, by default in the shared scratch
    directory.
    """
    document_cols = _document_columns(decoded_df)
    should_stage = F.col("outcome").isin(KEPT, BAD_DATE, NOT_XML)
    staging_dir = staging_dir or new_scratch_path(decoded_df.sparkSession, "records")
    classified_df = write_new_table(
        classify_records(decoded_df).filter(should_stage), staging_dir
    )
    failures = materialize(_aggregate_failures(classified_df, document_cols))
    firm_months = (
        classified_df.filter(F.col("outcome") == KEPT)
        .join(broadcast_if_small(failures), document_cols, "left_anti")
        .select(*document_cols, *FIRM_MONTH.names)
    )
    return ParseResult(firm_months, failures)


def _document_columns(decoded_df: DataFrame) -> list[str]:
    return [name for name in decoded_df.columns if name not in DECODED.names]


def _aggregate_failures(
    classified_df: DataFrame, document_cols: list[str]
) -> DataFrame:
    failure = F.struct("record_index", F.col("outcome").alias("reason"), "error")
    return (
        classified_df.filter(F.col("error").isNotNull())
        .groupBy(*document_cols)
        .agg(F.min(failure).alias("fault"))
        .select(*document_cols, "fault.reason", "fault.error")
    )
