"""Shared scratch directory for intermediate results that must survive executor loss."""

import math
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from firmpanel.session import get_core_count
from firmpanel.sources.paths import join_path, hadoop_path, get_folder_size

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_TASK_BYTES = 16 << 20
_materialized: WeakSet[DataFrame] = WeakSet()
_scoped_scratch_dirs: ContextVar[list[str]] = ContextVar("made_in_block")


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(_CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="firmpanel-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique directory path under the scratch root."""
    folder = join_path(get_scratch_root(spark), f"{label}-{uuid.uuid4().hex}")
    _scoped_scratch_dirs.get([]).append(folder)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a path from :func:`new_scratch_path` and delete it on exit."""
    folder = new_scratch_path(spark, label)
    try:
        yield folder
    finally:
        _delete_scratch_dir(spark, folder)


@contextmanager
def cleaning_up(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the block's :func:`new_scratch_path` and :func:`materialize` directories.

    DataFrames built inside the block cannot be used afterwards, so write results elsewhere.
    """
    scratch_dirs: list[str] = []
    token = _scoped_scratch_dirs.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for folder in scratch_dirs:
            _delete_scratch_dir(spark, folder)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the scratch directory, truncating its lineage.

    A DataFrame already materialized by this function is returned unchanged.
    """
    if df not in _materialized:
        get_scratch_root(df.sparkSession)
        df = df.checkpoint()
        checkpoint_rdd = df._jdf.logicalPlan().rdd()
        folder = checkpoint_rdd.getCheckpointFile().get()
        _scoped_scratch_dirs.get([]).append(folder)
        df = _coalesce_small_files(df, folder, checkpoint_rdd.getNumPartitions())
        _materialized.add(df)
    return df


def _coalesce_small_files(
    checkpoint_df: DataFrame, folder: str, n_files: int
) -> DataFrame:
    """Coalesce partitions so each task reads several small files, as a Parquet scan would."""
    n_cores = get_core_count(checkpoint_df.sparkSession)
    if n_files <= 2 * n_cores:
        return checkpoint_df
    n_bytes = get_folder_size(checkpoint_df.sparkSession, folder)
    return checkpoint_df.coalesce(max(math.ceil(n_bytes / _TASK_BYTES), 2 * n_cores))


def _delete_scratch_dir(spark: SparkSession, scratch_dir: str) -> None:
    filesystem, jvm_path = hadoop_path(spark, scratch_dir)
    filesystem.delete(jvm_path, True)
