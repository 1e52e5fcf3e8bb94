"""Streaming ingestion of snapshot archives as they are downloaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from firmpanel.operators.records import parse_documents
from firmpanel.plans.ingest import DEFAULT_WAVE_BYTES, tag_firm_months
from firmpanel.plans.ingest_log import FAILURE
from firmpanel.schemas import INGESTED_FIRM_MONTH
from firmpanel.sources.archives import decode_archives
from firmpanel.sources.paths import join_path
from firmpanel.sources.scratch import materialize, temporary_folder
from firmpanel.sources.sinks import MONTH_PARTITION_COLS
from firmpanel.streaming.batches import BatchPartitionedTable, start
from firmpanel.streaming.downloads import stream_downloads


def start_ingest(
    spark: SparkSession,
    downloads_dir: str,
    output_dir: str,
    every: str | None = None,
    batch_bytes: int = DEFAULT_WAVE_BYTES,
) -> StreamingQuery:
    """Watch ``downloads_dir`` and append each new archive's rows and failures exactly once.

    Unlike the batch ingest, this never overwrites a source, because the volumes of one delivery can
    arrive in different batches. Each batch is limited to roughly ``batch_bytes`` of archives.
    """

    def ingest_batch(archives_df: DataFrame, batch_id: int) -> None:
        with temporary_folder(spark, "records") as staging_dir:
            parsed = parse_documents(
                decode_archives(materialize(archives_df)), staging_dir
            )
            _get_firm_months_table(output_dir).write(tag_firm_months(parsed), batch_id)
            _get_errors_table(output_dir).write(parsed.failures, batch_id)

    downloads_df = stream_downloads(
        spark, downloads_dir, join_path(output_dir, "_arrivals"), batch_bytes
    )
    return start(downloads_df, ingest_batch, output_dir, every)


def read_ingested(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the firm-months written by :func:`start_ingest`."""
    return _get_firm_months_table(output_dir).read(spark).drop("batch")


def read_ingest_errors(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the error records for archive members that :func:`start_ingest` rejected."""
    return _get_errors_table(output_dir).read(spark).drop("batch")


def _get_firm_months_table(output_dir: str) -> BatchPartitionedTable:
    return BatchPartitionedTable(
        join_path(output_dir, "firm_months"), INGESTED_FIRM_MONTH, MONTH_PARTITION_COLS
    )


def _get_errors_table(output_dir: str) -> BatchPartitionedTable:
    return BatchPartitionedTable(join_path(output_dir, "errors"), FAILURE)
