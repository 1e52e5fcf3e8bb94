"""Parquet table writers.

No writer truncates the table root: an overwrite replaces only the partitions it targets.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmpanel.sources.paths import (
    join_path,
    list_entry_names,
    exists,
    is_file,
    list_visible_names,
    year_partition_path,
)

YEAR_PARTITION_COLS = ("year",)
MONTH_PARTITION_COLS = ("year", "month")
SOURCE_PARTITION_COLS = ("year", "month", "source_tag")


def replace_partitions(
    table: DataFrame, root: str, by: Sequence[str], *, gather: bool = True
) -> None:
    """Overwrite the partitions present in ``table``, leaving all others unchanged.

    ``gather`` rebalances by the partition columns, splitting large partitions, so that each task
    does not write a small file to every directory. Disable it if the input is already
    partitioned by the same columns.
    """
    _write_parquet(
        table, root, by, gather, "overwrite", partitionOverwriteMode="dynamic"
    )


def overwrite_year_partition(
    table: DataFrame,
    root: str,
    year: int,
    by: Sequence[str] = (),
    *,
    gather: bool = True,
) -> None:
    """Overwrite an entire year partition with ``table``, leaving other years unchanged.

    All new rows are staged before any existing directory is modified, so a failed write leaves
    the year intact. Subpartitions that receive no rows are truncated afterwards.
    """
    spark = table.sparkSession
    folder = year_partition_path(root, year)
    df = table.drop("year")
    if any(("=" in name) != bool(by) for name in list_visible_names(spark, folder)):
        raise ValueError(f"{folder} is not stored by {', '.join(['year', *by])}")
    partitions = [
        join_path(folder, *names) for names in list_partitions(spark, folder, by)
    ]
    old_files = {
        partition: list_visible_names(spark, partition) for partition in partitions
    }
    replace_partitions(
        df.withColumn("year", F.lit(year)), root, ["year", *by], gather=gather
    )
    for partition, files in old_files.items():
        # Every write generates new file names, so an unchanged listing means a stale partition.
        if list_visible_names(spark, partition) == files:
            _write_parquet(df.drop(*by).limit(0), partition, (), False, "overwrite")
    if not exists(spark, folder):
        append_rows(df.limit(0), folder, by, gather=False)


def append_rows(
    table: DataFrame, root: str, by: Sequence[str] = (), *, gather: bool = True
) -> None:
    """Append rows to a table. Unlike the other writers, rerunning this creates duplicates."""
    _write_parquet(table, root, by, gather, "append")


def write_new_table(table: DataFrame, folder: str, by: Sequence[str] = ()) -> DataFrame:
    """Write ``table`` to a directory that must not exist yet, and read it back."""
    _write_parquet(table, folder, by, bool(by), "errorifexists")
    stored_df = table.sparkSession.read.schema(table.schema).parquet(str(folder))
    return stored_df.select(*table.columns) if by else stored_df


def list_partitions(
    spark: SparkSession, root: str, by: Sequence[str]
) -> list[tuple[str, ...]]:
    """List a table's existing partitions as tuples of ``key=value`` directory names."""
    partitions: list[tuple[str, ...]] = [()]
    for column in by:
        children = (
            (*path, name)
            for path in partitions
            for name in list_entry_names(spark, join_path(root, *path))
        )
        partitions = [path for path in children if path[-1].startswith(f"{column}=")]
    return partitions


def validate_partition_layout(
    spark: SparkSession, root: str, by: Sequence[str]
) -> None:
    """Raise if the table is partitioned differently, as writing to it would make it unreadable."""
    folder, names, is_valid = root, list_visible_names(spark, root), True
    for column in by:
        is_valid &= all(name.startswith(f"{column}=") for name in names)
        folder = join_path(folder, *names[:1])
        names = list_visible_names(spark, folder)
    if not is_valid or (names and not is_file(spark, join_path(folder, names[0]))):
        raise ValueError(f"{root} is not stored by {', '.join(by)}")


def _write_parquet(
    table: DataFrame,
    path: str,
    by: Sequence[str],
    gather: bool,
    mode: str,
    **options: str,
) -> None:
    if gather:
        table = table.hint("rebalance", *by)
    table.write.mode(mode).options(**options).partitionBy(*by).parquet(str(path))
