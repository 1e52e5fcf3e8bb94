"""Spark session setup and helpers for reading parallelism settings."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

_DEFAULT_CONFIG = {
    # On tables as wide as the statements, whole-stage codegen emits one very large method that
    # often runs slowly for a long time. Such stages are faster with per-operator codegen.
    "spark.sql.codegen.maxFields": "50",
    # File creation dominates the cost of small writes, so spread even those across all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    # Tasks that write to only a few partitions use concurrent writers instead of sorting rows.
    "spark.sql.maxConcurrentOutputFileWriters": "12",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session for the CLI. The library itself works with any session."""
    config = {**_DEFAULT_CONFIG, **(overrides or {})}
    return SparkSession.builder.appName("firmpanel").config(map=config).getOrCreate()


def get_core_count(spark: SparkSession) -> int:
    """Return the cluster's default parallelism, used as the number of concurrent tasks."""
    return spark.sparkContext.defaultParallelism


def has_low_parallelism(df: DataFrame) -> bool:
    """Return whether ``df`` has fewer partitions than half the cores, as with one small file."""
    return 2 * df.rdd.getNumPartitions() < get_core_count(df.sparkSession)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
