"""Register maintenance jobs: upserts, partition layout migration and compaction."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmpanel.operators.duplicates import deduplicate_firm_months
from firmpanel.operators.parts import split_groups
from firmpanel.operators.periods import filter_matching_months
from firmpanel.plans.ingest_log import copy_log
from firmpanel.schemas import CURRENT_FIRM_MONTH, has_column, require_columns
from firmpanel.sources.paths import require_disjoint_paths
from firmpanel.sources.rewrites import (
    recover_pending_rewrites,
    require_no_pending_rewrites,
    rewrite_partitions,
)
from firmpanel.sources.scratch import materialize
from firmpanel.sources.sinks import (
    MONTH_PARTITION_COLS,
    SOURCE_PARTITION_COLS,
    replace_partitions,
)
from firmpanel.sources.tables import read_or_empty, read_table
from firmpanel.sources.tags import resolve_source_tag, with_source_tag_from_filename

DEFAULT_FILE_BYTES = 512 << 20

# Compaction shuffles rows in chunks of this size, so even one huge file is split across tasks.
_RUN_ROWS = 10_000

# Months with up to this many rows share one shuffle, to avoid planning a separate scan for each.
_SMALL_MONTH_ROWS = 100_000


def upsert_firm_months(
    batch_df: DataFrame, current_dir: str, loaded_at: datetime | None = None
) -> None:
    """Upsert a batch into the table that holds the latest row for each firm and month.

    Only the month partitions present in the batch are read and rewritten. The row with the latest
    ``loaded_at`` is kept, so the upsert is idempotent and batches can be applied in any order. If
    the batch lacks that column, as an ingested register does, pass the ``loaded_at`` argument.
    """
    if not has_column(batch_df, "loaded_at"):
        if loaded_at is None:
            raise ValueError(
                "the load has no loaded_at column, so its time must be given"
            )
        batch_df = batch_df.withColumn("loaded_at", F.lit(loaded_at))
    require_columns(batch_df, CURRENT_FIRM_MONTH.names)
    batch_df = batch_df.select(*CURRENT_FIRM_MONTH.names)
    recover_pending_rewrites(batch_df.sparkSession, current_dir, MONTH_PARTITION_COLS)
    existing_df = filter_matching_months(
        read_current_firm_months(batch_df.sparkSession, current_dir), batch_df
    )
    rewrite_partitions(
        deduplicate_firm_months(existing_df.unionByName(batch_df)),
        current_dir,
        MONTH_PARTITION_COLS,
    )


def read_current_firm_months(spark: SparkSession, current_dir: str) -> DataFrame:
    """Read the table maintained by :func:`upsert_firm_months`."""
    return read_or_empty(spark, current_dir, CURRENT_FIRM_MONTH)


def migrate_register(spark: SparkSession, plain_dir: str, register_dir: str) -> None:
    """Copy a plain ``year=/month=`` register into the partition layout for incremental ingestion.

    Existing ``source_tag`` values are preserved. A missing tag is parsed from a file name like
    ``part-0_from_TAG.parquet``, falling back to ``adopted``.
    """
    require_disjoint_paths(spark, plain_dir, register_dir)
    source_df = read_table(spark, plain_dir)
    tagged_df = source_df.withColumn(
        "source_tag", F.coalesce(resolve_source_tag(source_df), F.lit("adopted"))
    )
    replace_partitions(tagged_df, register_dir, SOURCE_PARTITION_COLS, gather=False)


def compact_register(
    spark: SparkSession,
    register_dir: str,
    output_dir: str,
    schema: StructType | None = None,
    file_bytes: int = DEFAULT_FILE_BYTES,
) -> DataFrame:
    """Write and return a compacted copy of a register, with files of about ``file_bytes``.

    The output is partitioned by year and month. Rows from different sources share files, and the
    file count of a month never increases. Source tags and the ingest log are carried over, so
    ingestion can continue into the copy. The job fails if the input and output row counts differ
    for any month. Passing ``schema`` avoids reading the footer of every file.
    """
    require_disjoint_paths(spark, register_dir, output_dir)
    require_no_pending_rewrites(spark, register_dir)
    register_df = with_source_tag_from_filename(read_table(spark, register_dir, schema))
    file_metadata_df = register_df.select(
        "*", "_metadata.file_path", "_metadata.file_size"
    )
    file_plan_df = materialize(_plan_output_files(file_metadata_df, file_bytes))
    replace_partitions(
        _repartition_by_file_plan(register_df, file_plan_df),
        output_dir,
        MONTH_PARTITION_COLS,
        gather=False,
    )
    compacted_df = read_or_empty(spark, output_dir, register_df.schema)
    _require_same_counts(file_plan_df, compacted_df)
    copy_log(spark, register_dir, output_dir)
    return compacted_df


def _plan_output_files(file_metadata_df: DataFrame, file_bytes: int) -> DataFrame:
    """Compute the row count, size in bytes and target file count for each month."""
    file_stats_df = file_metadata_df.groupBy(
        *MONTH_PARTITION_COLS, "file_path", "file_size"
    ).count()
    n_bytes = F.sum("file_size")
    return file_stats_df.groupBy(*MONTH_PARTITION_COLS).agg(
        F.sum("count").alias("n_rows"),
        n_bytes.alias("n_bytes"),
        F.least(F.count("*"), F.ceil(n_bytes / file_bytes)).alias("n_files"),
    )


def _repartition_by_file_plan(
    register_df: DataFrame, file_plan_df: DataFrame
) -> DataFrame:
    """Repartition the register into one task per output file in ``file_plan_df``.

    Rows are several times larger in a shuffle than in Parquet, so a large month with a single
    output file is coalesced instead of shuffled.
    """
    month_label = F.concat_ws("-", *MONTH_PARTITION_COLS)
    # Safe to collect: the plan has one row per calendar month.
    plan_rows = file_plan_df.withColumn("label", month_label).collect()
    coalesce_months = {
        row.label
        for row in plan_rows
        if row.n_files == 1 and row.n_rows > _SMALL_MONTH_ROWS
    }
    shuffle_plan_rows = [row for row in plan_rows if row.label not in coalesce_months]
    shuffle_plan = [(row.year, row.month, row.n_files) for row in shuffle_plan_rows]
    chunk_hash = F.xxhash64(
        "_metadata.file_path", F.floor(F.col("_metadata.row_index") / _RUN_ROWS)
    )
    shuffled_df = split_groups(
        register_df.filter(~month_label.isin(coalesce_months)),
        MONTH_PARTITION_COLS,
        shuffle_plan,
        chunk_hash,
    )
    dfs = [shuffled_df.select(*register_df.columns)]
    if coalesce_months:
        dfs += [
            register_df.filter(month_label == month).coalesce(1)
            for month in sorted(coalesce_months)
        ]
        # Spark runs a union of only single-partition inputs as one task. This empty scan prevents that.
        dfs.append(
            register_df.filter(~month_label.isin([row.label for row in plan_rows]))
        )
    return reduce(DataFrame.union, dfs)


def _require_same_counts(file_plan_df: DataFrame, compacted_df: DataFrame) -> None:
    counts_df = file_plan_df.join(
        compacted_df.groupBy(*MONTH_PARTITION_COLS).count(),
        list(MONTH_PARTITION_COLS),
        "full",
    )
    mismatches = counts_df.filter(~F.col("n_rows").eqNullSafe(F.col("count"))).collect()
    if mismatches:
        mismatched_months = ", ".join(
            sorted(f"{row.year}-{row.month:02d}" for row in mismatches)
        )
        raise RuntimeError(
            f"row counts of the compacted table differ from the input in {mismatched_months}"
        )
