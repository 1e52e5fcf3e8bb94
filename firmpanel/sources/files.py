"""List and read raw files as DataFrame rows.

A *file table* has a ``name`` and a ``size_bytes`` for each file, plus either a ``uri``
(:func:`list_folder`) or the bytes in a ``content`` column (:func:`to_file_table`). The XML and
archive readers accept both forms.

Spark's built-in file sources skip empty files and names that start with ``_``, which would hide
failed downloads and entire deliveries, and they cannot seek within a file. Directories are
therefore listed and read through Arrow filesystems.
"""

import io
import math
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice
from typing import Any, BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firmpanel.schemas import LONG, STRING, build_schema
from firmpanel.session import get_core_count
from firmpanel.sources.paths import join_path, qualify_path
from firmpanel.sources.scratch import materialize

FileRow = dict[str, Any]

LISTING = build_schema(name=STRING, uri=STRING, size_bytes=LONG, modified_ns=LONG)

# Target input size per decoding task, in bytes on disk.
TASK_BYTES = 32 << 20

_MAX_DRIVER_FOLDERS = 32
_READ_BUFFER_BYTES = 1 << 20
_BATCH_ROWS = 10_000
_URI_PATTERN = re.compile(
    r"(?P<scheme>[\w+.-]+):(?://(?P<authority>[^/]*))?(?P<path>.*)", re.DOTALL
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_filesystem_cache: dict[str, tuple[FileSystem, str]] = {}


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a fully qualified Hadoop URI."""
    scheme, authority, path = _URI_PATTERN.fullmatch(uri).groups(default="")
    if scheme == "file":
        return LocalFileSystem(), path
    filesystem_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    if filesystem_uri not in _filesystem_cache:
        _filesystem_cache[filesystem_uri] = FileSystem.from_uri(filesystem_uri)
    filesystem, base_path = _filesystem_cache[filesystem_uri]
    return filesystem, base_path.rstrip("/") + path


def list_file_metadata(folder_uri: str) -> pa.Table:
    """List file names, sizes and modification times non-recursively, without opening any file."""
    return _list_entries(folder_uri)[0]


def list_folder(spark: SparkSession, folder: str, recursive: bool = False) -> DataFrame:
    """Return a point-in-time listing of ``folder`` as a file table; ``name`` is the relative path.

    The driver lists the tree level by level until it reaches one with too many directories. The
    rest is listed on the executors, and those results are not collected to the driver.
    """
    root = qualify_path(spark, folder)
    files, subfolders = _list_entries(root)
    while recursive and 0 < len(subfolders) <= _MAX_DRIVER_FOLDERS:
        tables, children = zip(*(_list_entries(root, name) for name in subfolders))
        files, subfolders = pa.concat_tables([files, *tables]), list(
            chain.from_iterable(children)
        )
    listing_df = spark.createDataFrame(files.combine_chunks(), LISTING)
    if recursive and subfolders:
        return listing_df.union(_list_on_executors(spark, root, subfolders))
    return listing_df


def _list_on_executors(
    spark: SparkSession, root_uri: str, subfolders: list[str]
) -> DataFrame:
    """List ``subfolders`` recursively, checkpointing so every action and retry sees the same files."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pending = batch["name"].to_pylist()
            while pending:
                files, children = _list_entries(root_uri, pending.pop())
                pending += children
                yield from files.to_batches()

    n_tasks = min(len(subfolders), 2 * get_core_count(spark))
    subfolders_df = spark.createDataFrame(pa.table({"name": subfolders})).repartition(
        n_tasks
    )
    return materialize(subfolders_df.mapInArrow(walk, LISTING))


def _list_entries(root_uri: str, subfolder: str = "") -> tuple[pa.Table, list[str]]:
    """List the files and directories directly in ``subfolder``, with names relative to the root."""
    filesystem, root = resolve_filesystem(root_uri)
    prefix_len = len(join_path(root, ""))
    entries = filesystem.get_file_info(
        FileSelector(join_path(root, subfolder) if subfolder else root)
    )
    files = [info for info in entries if info.is_file]
    names = pa.array((info.path[prefix_len:] for info in files), pa.string())
    columns = [
        names,
        pc.binary_join_element_wise(join_path(root_uri), names, "/"),
        pa.array((info.size for info in files), pa.int64()),
        pa.array((info.mtime_ns for info in files), pa.int64()),
    ]
    folders = [
        info.path[prefix_len:] for info in entries if info.type == FileType.Directory
    ]
    return pa.table(columns, schema=to_arrow_schema(LISTING)), folders


def to_file_table(
    df: DataFrame, name_col: str, content_col: str = "content"
) -> DataFrame:
    """Convert a DataFrame with file contents in a binary column to a file table."""
    return df.select(
        F.col(name_col).alias("name"),
        F.col(content_col).alias("content"),
        F.octet_length(content_col).cast("long").alias("size_bytes"),
    )


class _SeekCheckedFile(io.BufferedReader):
    """Reader that raises ``OSError`` on a seek before the start of the file, as ``zipfile`` expects."""

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        try:
            return super().seek(offset, whence)
        except pa.ArrowInvalid as error:
            raise OSError(str(error)) from error


def open_file(file: FileRow) -> BinaryIO:
    """Open a file table row as a seekable stream. Runs on the executors."""
    if "content" in file:
        return io.BytesIO(file["content"])
    filesystem, path = resolve_filesystem(file["uri"])
    return _SeekCheckedFile(filesystem.open_input_file(path), _READ_BUFFER_BYTES)


def estimate_decode_tasks(files: DataFrame) -> int:
    """Estimate the number of tasks to use for decoding ``files``."""
    if "content" in files.columns:
        n_tasks = files.rdd.getNumPartitions()
    else:
        n_tasks = math.ceil(
            (files.agg(F.sum("size_bytes")).first()[0] or 0) / TASK_BYTES
        )
    return max(n_tasks, get_core_count(files.sparkSession))


def decode_files(
    files: DataFrame, decode: Callable[[FileRow], Iterable[tuple]], schema: StructType
) -> DataFrame:
    """Apply ``decode`` to each file and emit the resulting rows in Arrow batches of bounded size."""
    arrow_schema = to_arrow_schema(schema)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for file in batch.to_pylist()
            for row in decode(file)
        )
        while chunk := list(islice(rows, _BATCH_ROWS)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    return files.mapInArrow(decode_partition, schema)
