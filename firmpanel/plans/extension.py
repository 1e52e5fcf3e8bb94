"""Incremental loads into a plain ``year=/month=`` register, where sources share data files.

Cleaning, compaction and external tools all produce this layout. A new source only appends files.
When a source is redelivered, the files containing its previous rows are rewritten without those
rows, and all other files are left unchanged.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmpanel.operators.conform import union_by_name
from firmpanel.operators.joins import broadcast_if_small
from firmpanel.operators.periods import filter_matching_months
from firmpanel.plans.ingest import DEFAULT_WAVE_BYTES, ingest_in_batches
from firmpanel.schemas import LOADED_FIRM_MONTH, STRING, build_schema
from firmpanel.sources.paths import join_path, exists, list_visible_names
from firmpanel.sources.rewrites import recover_pending_rewrites, rewrite_files
from firmpanel.sources.scratch import materialize
from firmpanel.sources.sinks import (
    MONTH_PARTITION_COLS,
    SOURCE_PARTITION_COLS,
    list_partitions,
    validate_partition_layout,
)
from firmpanel.sources.tables import create_empty_df, read_table
from firmpanel.sources.tags import file_path, resolve_source_tag


def extend_register(
    spark: SparkSession,
    input_dir: str,
    register_dir: str,
    loaded_at: datetime,
    *,
    resume: bool = False,
    wave_bytes: int = DEFAULT_WAVE_BYTES,
) -> list[str]:
    """Ingest every ``*.zip`` in ``input_dir`` into a plain register and return the ingested tags.

    New rows are stamped with ``loaded_at`` and replace existing rows as described in
    :func:`replace_sources`. See :func:`firmpanel.plans.ingest.ingest_archives` for ``resume``,
    ``wave_bytes`` and the handling of failed archive members. Rerunning the job after an
    interruption at any point produces the same rows as an uninterrupted run.
    """
    recover_pending_rewrites(spark, register_dir, MONTH_PARTITION_COLS)
    validate_partition_layout(spark, register_dir, MONTH_PARTITION_COLS)

    def write_batch(batch_df: DataFrame) -> None:
        replace_sources(
            batch_df.withColumn("loaded_at", F.lit(loaded_at)), register_dir
        )

    batches = ingest_in_batches(
        spark, input_dir, register_dir, write_batch, resume, wave_bytes
    )
    return [tag for source_tags in batches for tag in source_tags]


def replace_sources(incoming_df: DataFrame, register_dir: str) -> None:
    """Overwrite the existing rows for each source and month present in ``incoming_df``.

    All other rows retain every column, including columns outside the declared schema. Columns
    missing from ``incoming_df`` are filled with nulls. Rows are not deduplicated. Source tags must
    match exactly, and untagged rows are never replaced. Only the partitions for the incoming
    months are read.
    """
    recover_pending_rewrites(
        incoming_df.sparkSession, register_dir, MONTH_PARTITION_COLS
    )
    keys_df = broadcast_if_small(incoming_df.select(*SOURCE_PARTITION_COLS).distinct())
    existing_df = _read_matching_months(keys_df, register_dir)
    superseded_df = existing_df.join(keys_df, list(SOURCE_PARTITION_COLS), "left_semi")
    obsolete_files_df = materialize(
        superseded_df.select(*MONTH_PARTITION_COLS, "_file").distinct()
    )
    retained_df = (
        filter_matching_months(existing_df, obsolete_files_df)
        .join(broadcast_if_small(obsolete_files_df), "_file", "left_semi")
        .join(keys_df, list(SOURCE_PARTITION_COLS), "left_anti")
        .drop("_file")
    )
    schema_template_df = create_empty_df(incoming_df.sparkSession, LOADED_FIRM_MONTH)
    merged_df = union_by_name([schema_template_df, retained_df, incoming_df])
    rewrite_files(
        merged_df, obsolete_files_df.select("_file"), register_dir, MONTH_PARTITION_COLS
    )


def read_plain_register(spark: SparkSession, register_dir: str) -> DataFrame:
    """Read the register's fourteen columns, resolving ``source_tag`` from wherever it is stored."""
    if not exists(spark, register_dir):
        return create_empty_df(spark, LOADED_FIRM_MONTH)
    register_df = read_table(spark, register_dir, LOADED_FIRM_MONTH)
    return register_df.withColumn("source_tag", resolve_source_tag(register_df))


def _read_matching_months(keys_df: DataFrame, register_dir: str) -> DataFrame:
    """Read the month partitions in ``keys_df``, adding each row's relative path as ``_file``."""
    spark = keys_df.sparkSession
    months = set(map(tuple, keys_df.select(*MONTH_PARTITION_COLS).distinct().collect()))
    partition_paths = [
        join_path(register_dir, *dir_names)
        for dir_names in list_partitions(spark, register_dir, MONTH_PARTITION_COLS)
        if tuple(map(_parse_partition_value, dir_names)) in months
        and list_visible_names(spark, join_path(register_dir, *dir_names))
    ]
    if not partition_paths:
        return create_empty_df(spark, build_schema(LOADED_FIRM_MONTH, _file=STRING))
    df = spark.read.option("basePath", str(register_dir)).parquet(
        *partition_paths, mergeSchema=True
    )
    _require_declared_types(df, register_dir)
    relative_path = F.substring_index(file_path(), "/", -len(MONTH_PARTITION_COLS) - 1)
    return df.withColumns(
        {"source_tag": resolve_source_tag(df), "_file": relative_path}
    )


def _parse_partition_value(name: str) -> int | None:
    value = name.partition("=")[2]
    return int(value) if value.isdecimal() else None


def _require_declared_types(existing_df: DataFrame, register_dir: str) -> None:
    """Raise ``ValueError`` if an existing column's type differs from the declared schema.

    Spark cannot read new and existing files in one scan if their column types conflict.
    """
    expected_types = {
        field.name: field.dataType.simpleString() for field in LOADED_FIRM_MONTH
    }
    mismatched_cols = [
        name
        for name, dtype in existing_df.dtypes
        if expected_types.get(name.lower(), dtype) != dtype
    ]
    if mismatched_cols:
        raise ValueError(
            f"{register_dir} has other types for {', '.join(mismatched_cols)}; conform it first"
        )
