"""Shared streaming utilities: sources, query lifecycle and idempotent micro-batch writes."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from firmpanel.operators.duplicates import deduplicate
from firmpanel.schemas import LONG, build_schema
from firmpanel.sources.paths import join_path, exists
from firmpanel.sources.sinks import list_partitions, replace_partitions
from firmpanel.sources.tables import create_empty_df, read_or_empty


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` and its subdirectories with an explicit schema."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(input_dir))


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query with trigger interval ``every``, or no delay if unset."""
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", join_path(output_dir, "_checkpoint"))
        .trigger(processingTime=every or "0 seconds")
        .start()
    )


def process_available_and_stop(query: StreamingQuery) -> None:
    """Process all available input, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


@dataclass(frozen=True)
class BatchPartitionedTable:
    """A table partitioned by the ``by`` columns and then by micro-batch ID.

    On restart, Spark replays the uncommitted batch with the same ID. The replay overwrites the
    partitions from the first attempt, so every batch is stored exactly once.
    """

    root: str
    schema: StructType
    by: Sequence[str] = ()

    def write(self, df: DataFrame, batch_id: int, *, gather: bool = True) -> None:
        """Write one batch. Disable ``gather`` if ``df`` is already partitioned by ``by``."""
        batch_df = df.select(*self.schema.names, F.lit(batch_id).alias("batch"))
        gather = gather and bool(self.by)
        replace_partitions(batch_df, self.root, [*self.by, "batch"], gather=gather)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows, including the ``batch`` column."""
        return read_or_empty(spark, self.root, build_schema(self.schema, batch=LONG))

    def read_batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Read the rows of one batch without listing the directories of other batches."""
        partitions = list_partitions(spark, self.root, self.by)
        paths = (
            join_path(self.root, *names, f"batch={batch_id}") for names in partitions
        )
        if not (existing_paths := [path for path in paths if exists(spark, path)]):
            return create_empty_df(spark, self.schema)
        reader = spark.read.schema(self.schema).option("basePath", self.root)
        return reader.parquet(*existing_paths).select(*self.schema.names)

    def partition_path(self) -> Column:
        """The folder of a row's partition below the root, such as ``year=2024/month=1``."""
        return F.concat_ws(
            "/", *(F.concat(F.lit(f"{name}="), name) for name in self.by)
        )

    def in_stored_partition(self, spark: SparkSession) -> Column:
        """Return a predicate for rows whose partition currently exists. Nulls never match."""
        partitions = list_partitions(spark, self.root, self.by)
        return self.partition_path().isin(list(map("/".join, partitions)))


def get_latest_versions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row with the highest batch ID for each key of a :class:`BatchPartitionedTable`."""
    return deduplicate(df, keys, prefer=[F.desc("batch")]).drop("batch")
