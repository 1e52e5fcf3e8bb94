"""Crash-safe replacement of partitions or files with rows derived from the data being replaced.

Spark overwrites a partition by deleting the old directory and then renaming the new one. During a
merge, a crash between those steps would lose rows that no rerun could recover. The merged rows are
therefore written once to a staging directory and then renamed into place; the next run completes
any interrupted commit. Replaced data is kept under ``_replaced`` until you remove it.
"""

import uuid
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from firmpanel.operators.parts import rebalance_with_salt
from firmpanel.schemas import STRING, build_schema
from firmpanel.sources.paths import (
    join_path,
    list_entry_names,
    exists,
    hadoop_path,
    move,
    touch,
    list_visible_names,
)
from firmpanel.sources.sinks import append_rows, list_partitions
from firmpanel.sources.tables import read_table

_PENDING, _REPLACED = "_pending", "_replaced"
_FILES = build_schema(path=STRING)


def recover_pending_rewrites(spark: SparkSession, root: str, by: Sequence[str]) -> None:
    """Commit any rewrites that an earlier run left unfinished. Every writer calls this first."""
    for rewrite in _list_pending_rewrites(spark, root):
        _commit_rewrite(spark, rewrite, root, by)


def require_no_pending_rewrites(spark: SparkSession, root: str) -> None:
    """Raise a ``ValueError`` if the table is mid-commit, since a copy of it could miss rows."""
    if _list_pending_rewrites(spark, root):
        raise ValueError(f"a write to {root} was interrupted; run that job again first")


def rewrite_partitions(merged_df: DataFrame, root: str, by: Sequence[str]) -> None:
    """Overwrite the partitions for which ``merged_df`` has rows."""
    _rewrite(merged_df.hint("rebalance", *by), None, root, by)


def rewrite_files(
    merged_df: DataFrame, obsolete_df: DataFrame, root: str, by: Sequence[str]
) -> None:
    """Replace the files listed in ``obsolete_df`` with the rows of ``merged_df``.

    ``obsolete_df`` has a single column of paths relative to ``root``. All other files are left
    unchanged, including those in the same partitions.
    """
    _rewrite(
        rebalance_with_salt(merged_df, by), obsolete_df.toDF(*_FILES.names), root, by
    )


def _rewrite(
    merged_df: DataFrame, obsolete_df: DataFrame | None, root: str, by: Sequence[str]
) -> None:
    spark = merged_df.sparkSession
    rewrite = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
    staging_dir = join_path(root, _PENDING, rewrite)
    append_rows(merged_df, join_path(staging_dir, "rows"), by, gather=False)
    if obsolete_df is not None:
        append_rows(obsolete_df, join_path(staging_dir, "obsolete"), gather=False)
    touch(spark, join_path(staging_dir, "ready"))
    _commit_rewrite(spark, rewrite, root, by)
    # Safe to delete: this call created the staging directory, and no table rows remain in it.
    filesystem, jvm_path = hadoop_path(spark, staging_dir)
    filesystem.delete(jvm_path, True)


def _list_pending_rewrites(spark: SparkSession, root: str) -> list[str]:
    def has_marker(rewrite: str, marker: str) -> bool:
        return exists(spark, join_path(root, _PENDING, rewrite, marker))

    rewrites = list_entry_names(spark, join_path(root, _PENDING))
    return [
        name
        for name in rewrites
        if has_marker(name, "ready") and not has_marker(name, "done")
    ]


def _commit_rewrite(
    spark: SparkSession, rewrite: str, root: str, by: Sequence[str]
) -> None:
    """Move staged data into place. Each step is one rename, and a retry skips completed steps."""
    rows_dir, obsolete_dir, done_marker = (
        join_path(root, _PENDING, rewrite, x) for x in ("rows", "obsolete", "done")
    )

    def move_to_backup(*path: str) -> None:
        if exists(spark, join_path(root, *path)):
            move(
                spark,
                join_path(root, *path),
                join_path(root, _REPLACED, rewrite, *path),
            )

    staged = list_partitions(spark, rows_dir, by)
    if exists(spark, obsolete_dir):
        for (path,) in read_table(spark, obsolete_dir, _FILES).toLocalIterator():
            move_to_backup(path)
        staged = [
            (*path, name)
            for path in staged
            for name in list_visible_names(spark, join_path(rows_dir, *path))
        ]
    for path in staged:
        move_to_backup(*path)
        move(spark, join_path(rows_dir, *path), join_path(root, *path))
    touch(spark, done_marker)
