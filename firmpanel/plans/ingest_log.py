"""Track which archives have been ingested into a register and which of their members failed.

The log is stored inside the register directory, hidden from table readers. Each completed batch
adds one numbered ``wave=N`` partition. For each input directory and source, the latest batch takes
precedence.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmpanel.schemas import LONG, STRING, build_schema
from firmpanel.sources.archives import MEMBER
from firmpanel.sources.paths import join_path, exists
from firmpanel.sources.sinks import append_rows, list_partitions
from firmpanel.sources.tables import read_or_empty

FAILURE = build_schema(MEMBER, reason=STRING, error=STRING)

# An archive with no failures is logged as a single row with null member columns.
_LOG_SCHEMA = build_schema(
    FAILURE, size_bytes=LONG, modified_ns=LONG, folder=STRING, source_tag=STRING
)
_ARCHIVE_VERSION_COLUMNS = ["archive", "size_bytes", "modified_ns"]


def log_batch(archives: DataFrame, failures: DataFrame, register_dir: str) -> None:
    """Record ``archives`` as ingested, along with their failed members."""
    _append_log_entries(archives.join(failures, "archive", "left"), register_dir)


def find_pending_archives(archives: DataFrame, register_dir: str) -> DataFrame:
    """Return all archives of every source that has a new or changed archive."""
    log = _read_latest_entries(archives.sparkSession, register_dir)
    new_or_changed = archives.join(log, _ARCHIVE_VERSION_COLUMNS, "left_anti")
    return archives.join(
        new_or_changed.select("source_tag").distinct(), "source_tag", "left_semi"
    )


def read_error_log(spark: SparkSession, register_dir: str) -> DataFrame:
    """Return the members that failed in the latest ingest of each source and input directory."""
    log = _read_latest_entries(spark, register_dir)
    return log.filter(F.col("reason").isNotNull()).select(*FAILURE.names, "folder")


def copy_log(spark: SparkSession, register_dir: str, target_dir: str) -> None:
    """Copy the latest log entries so ingestion can resume in a copy of the register."""
    if exists(spark, _log_dir(register_dir)):
        _append_log_entries(_read_latest_entries(spark, register_dir), target_dir)


def _log_dir(register_dir: str) -> str:
    return join_path(register_dir, "_ingest", "waves")


def _append_log_entries(entries: DataFrame, register_dir: str) -> None:
    existing_partitions = list_partitions(
        entries.sparkSession, _log_dir(register_dir), ["wave"]
    )
    batch_id = 1 + max(
        (int(name.partition("=")[2]) for (name,) in existing_partitions), default=0
    )
    append_rows(
        entries.select(*_LOG_SCHEMA.names),
        join_path(_log_dir(register_dir), f"wave={batch_id}"),
    )


def _read_latest_entries(spark: SparkSession, register_dir: str) -> DataFrame:
    log = read_or_empty(
        spark, _log_dir(register_dir), build_schema(_LOG_SCHEMA, wave=LONG)
    )
    # A correction from another directory must not supersede the original's log entry, or the next
    # resumed run would treat the original as new and overwrite the correction.
    latest_batches = log.groupBy("folder", "source_tag").agg(
        F.max("wave").alias("wave")
    )
    return log.join(latest_batches, latest_batches.columns, "left_semi")
