"""Ingest downloaded register snapshots into a firm-month table.

The table is partitioned by ``year=/month=/source_tag=``. Partitioning by source lets a delivery
overwrite its own rows without affecting other deliveries for the same month. For registers without
a ``source_tag`` partition level, see :mod:`firmpanel.plans.extension`.
"""

import logging
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmpanel.functions.names import source_tag
from firmpanel.operators.records import ParseResult, parse_documents
from firmpanel.plans.ingest_log import log_batch, find_pending_archives
from firmpanel.schemas import INGESTED_FIRM_MONTH
from firmpanel.sources.archives import decode_archives, filter_snapshot_archives
from firmpanel.sources.documents import decode_xml_files
from firmpanel.sources.files import list_folder
from firmpanel.sources.paths import qualify_path
from firmpanel.sources.scratch import temporary_folder
from firmpanel.sources.sinks import (
    SOURCE_PARTITION_COLS,
    append_rows,
    replace_partitions,
    validate_partition_layout,
)
from firmpanel.sources.tables import read_or_empty

logger = logging.getLogger(__name__)

# Archive bytes per batch. Batches are written and logged as a unit, so a failure loses at most one.
DEFAULT_WAVE_BYTES = 64 << 30


def read_xml_folder(spark: SparkSession, input_dir: str, error_log: str) -> DataFrame:
    """Read firm-months from a directory of XML files, appending failures to ``error_log``."""
    decoded_df = decode_xml_files(list_folder(spark, input_dir))
    return _quarantine_failures(parse_documents(decoded_df), error_log)


def read_archive_folder(
    spark: SparkSession, input_dir: str, error_log: str
) -> DataFrame:
    """Read firm-months from ZIP snapshots, appending failed archive members to ``error_log``."""
    decoded_df = decode_archives(
        filter_snapshot_archives(list_folder(spark, input_dir))
    )
    return _quarantine_failures(parse_documents(decoded_df), error_log).drop(
        "member_index"
    )


def ingest_archives(
    spark: SparkSession,
    input_dir: str,
    register_dir: str,
    *,
    resume: bool = False,
    wave_bytes: int = DEFAULT_WAVE_BYTES,
    on_stored: Callable[[list[str]], None] | None = None,
) -> list[str]:
    """Ingest firm-months from every ``*.zip`` in ``input_dir`` and return the ingested source tags.

    Rows are not deduplicated. Failed archive members are logged and skipped; an unreadable archive
    fails the job. Sources are processed in batches of about ``wave_bytes``, and each source is
    recorded in the ingest log only after its rows are written. ``resume`` skips sources whose
    archives are all already logged and unchanged. ``on_stored`` is called with the source tags of
    each completed batch.
    """
    validate_partition_layout(spark, register_dir, SOURCE_PARTITION_COLS)

    def write_batch(batch_df: DataFrame) -> None:
        replace_partitions(batch_df, register_dir, SOURCE_PARTITION_COLS)

    ingested_tags = []
    for source_tags in ingest_in_batches(
        spark, input_dir, register_dir, write_batch, resume, wave_bytes
    ):
        ingested_tags += source_tags
        if on_stored:
            on_stored(source_tags)
    return ingested_tags


def ingest_in_batches(
    spark: SparkSession,
    input_dir: str,
    register_dir: str,
    store: Callable[[DataFrame], None],
    resume: bool,
    wave_bytes: int,
) -> Iterator[list[str]]:
    """Parse, write and log each batch of archives, then yield its source tags.

    ``store`` is called once per batch to write the tagged firm-months.
    """
    archives_df = filter_snapshot_archives(list_folder(spark, input_dir)).withColumns(
        {
            "archive": F.col("name"),
            "source_tag": source_tag(F.col("name")),
            "folder": F.lit(qualify_path(spark, input_dir)),
        }
    )
    pending_df = (
        find_pending_archives(archives_df, register_dir) if resume else archives_df
    )
    for source_tags in _batch_sources(pending_df, wave_bytes):
        batch_archives_df = archives_df.filter(F.col("source_tag").isin(source_tags))
        with temporary_folder(spark, "records") as staging_dir:
            parsed = parse_documents(decode_archives(batch_archives_df), staging_dir)
            store(tag_firm_months(parsed))
        log_batch(batch_archives_df, parsed.failures, register_dir)
        logger.info(
            "stored %d sources, %s to %s",
            len(source_tags),
            source_tags[0],
            source_tags[-1],
        )
        yield source_tags


def tag_firm_months(parsed: ParseResult) -> DataFrame:
    """Return the parsed firm-months with ``source_tag`` replacing the archive and member columns."""
    tagged_df = parsed.firm_months.withColumn(
        "source_tag", source_tag(F.col("archive"))
    )
    return tagged_df.select(*INGESTED_FIRM_MONTH.names)


def read_register(spark: SparkSession, register_dir: str) -> DataFrame:
    """Read the ingested firm-months from the register."""
    # An archive named ".zip" has an empty tag, and empty partition values are read back as null.
    return read_or_empty(spark, register_dir, INGESTED_FIRM_MONTH).fillna(
        {"source_tag": ""}
    )


def _quarantine_failures(parsed: ParseResult, error_log: str) -> DataFrame:
    failures_df = parsed.failures.withColumn("logged_at", F.current_timestamp())
    append_rows(failures_df, error_log, gather=False)
    return parsed.firm_months


def _batch_sources(archives_df: DataFrame, wave_bytes: int) -> Iterator[list[str]]:
    """Group source tags into batches of about ``wave_bytes`` of archive data.

    A source is never split across batches because it is overwritten as a whole.
    """
    batch, batch_bytes = [], 0
    for tag, source_bytes in sorted(
        archives_df.groupBy("source_tag").sum("size_bytes").collect()
    ):
        if batch and batch_bytes + source_bytes > wave_bytes:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(tag)
        batch_bytes += source_bytes
    if batch:
        yield batch
