"""Read ZIP archives as DataFrames. Members are streamed, never extracted to disk.

Large archives are split into byte ranges, and each task reads the members that start in its
range, so a single delivery can be processed in parallel across the cluster. For archives stored
inline in a binary column, each task receives only those members and the central directory.
"""

import hashlib
import io
import lzma
import zipfile
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType

from firmpanel.functions.names import is_snapshot_archive, source_tag
from firmpanel.schemas import INT, LONG, STRING, build_schema
from firmpanel.sources.documents import (
    DECODED,
    XML_ERRORS,
    document_records,
    build_failure_row,
)
from firmpanel.sources.files import (
    TASK_BYTES,
    FileRow,
    decode_files,
    estimate_decode_tasks,
    open_file,
)

MEMBER = build_schema(archive=STRING, member_index=INT, member=STRING)

# One byte range of an inline archive: the member bytes at offset ``start``, plus the central
# directory.
_ARCHIVE_SLICE = build_schema(
    name=STRING,
    size_bytes=LONG,
    n_ranges=LONG,
    range_index=LONG,
    start=LONG,
    members=BinaryType(),
    directory=BinaryType(),
)

# Exceptions raised for corrupt, encrypted or unsupported ZIP data. Storage errors are deliberately
# excluded: they must fail the task so that Spark retries it, not be logged as a bad member.
_ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    RuntimeError,
    ValueError,
)
_BZIP2_CORRUPTION_MESSAGE = "Invalid data stream"

_SMALL_RANGE_BYTES = 512 << 10
_MAX_SMALL_RANGES = 16
_CHUNK_BYTES = 1 << 20


class UnreadableArchiveError(Exception):
    """Raised when an archive selected for ingestion has no readable ZIP central directory."""


def filter_snapshot_archives(files: DataFrame) -> DataFrame:
    """Keep the downloaded files eligible for ingestion: ``*.zip``, excluding subdirectories."""
    return files.filter(is_snapshot_archive(F.col("name")))


def inspect_downloads(files: DataFrame) -> DataFrame:
    """Report each file's ingestion eligibility, source tag, size and member count.

    ``n_members`` is null if the central directory is unreadable, as in a truncated download.
    """
    schema = build_schema(archive=STRING, size_bytes=LONG, n_members=LONG)
    is_snapshot = is_snapshot_archive(F.col("archive"))
    return decode_files(files, _count_members, schema).select(
        "archive",
        is_snapshot.alias("taken"),
        F.when(is_snapshot, source_tag(F.col("archive"))).alias("source_tag"),
        "size_bytes",
        "n_members",
    )


def list_members(archives: DataFrame) -> DataFrame:
    """List each member with its uncompressed size and SHA-256; both are null if it is unreadable."""
    schema = build_schema(MEMBER, size_bytes=LONG, sha256=STRING)
    return decode_files(_split_into_byte_ranges(archives), _hash_members, schema)


def decode_archives(archives: DataFrame) -> DataFrame:
    """Decode every member, regardless of name, into rows prefixed with the :data:`MEMBER` columns."""
    return decode_files(
        _split_into_byte_ranges(archives),
        _decode_members,
        build_schema(MEMBER, DECODED),
    )


def _split_into_byte_ranges(archives: DataFrame) -> DataFrame:
    """Return one row per byte range of each archive, repartitioned evenly for decoding."""
    size = F.greatest("size_bytes", F.lit(1))
    n_ranges = F.least(F.ceil(size / _SMALL_RANGE_BYTES), F.lit(_MAX_SMALL_RANGES))
    with_n_ranges = archives.withColumn(
        "n_ranges", F.greatest(n_ranges, F.ceil(size / TASK_BYTES))
    )
    if "content" in archives.columns:
        ranges = with_n_ranges.mapInArrow(_slice_inline_archives, _ARCHIVE_SLICE)
    else:
        indices = F.sequence(F.lit(0), F.col("n_ranges") - 1)
        ranges = with_n_ranges.withColumn("range_index", F.explode(indices))
    return ranges.repartition(estimate_decode_tasks(archives))


def _slice_inline_archives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slices = [row for file in batch.to_pylist() for row in _slice_archive(file)]
        yield pa.RecordBatch.from_pylist(slices, to_arrow_schema(_ARCHIVE_SLICE))


def _slice_archive(file: FileRow) -> Iterator[FileRow]:
    """Split an inline archive at the first member of each byte range."""
    content = file["content"]
    boundaries = [0, file["size_bytes"]]
    if file["n_ranges"] > 1:
        archive = _open_archive(file, open_file(file))
        end = archive.start_dir
        offsets = [
            pos
            for entry in archive.infolist()
            if 0 <= (pos := entry.header_offset) < end
        ]
        boundaries = [
            min(
                (pos for pos in offsets if _get_range_index(pos, file) >= index),
                default=end,
            )
            for index in range(file["n_ranges"] + 1)
        ]
    base_row = file | {"directory": content[boundaries[-1] :]}
    for index, (start, end) in enumerate(pairwise(boundaries)):
        yield base_row | {
            "range_index": index,
            "start": start,
            "members": content[start:end],
        }


def _get_range_index(offset: int, file: FileRow) -> int:
    return offset % file["size_bytes"] * file["n_ranges"] // file["size_bytes"]


def _open_range(file: FileRow) -> BinaryIO:
    """Open the archive for a byte range. In an inline slice, other ranges are zero-filled."""
    if "members" not in file:
        return open_file(file)
    stream = io.BytesIO()
    stream.seek(file["size_bytes"] - len(file["directory"]))
    stream.write(file["directory"])
    stream.seek(file["start"])
    stream.write(file["members"])
    return stream


def _open_archive(file: FileRow, stream: BinaryIO) -> zipfile.ZipFile:
    try:
        return zipfile.ZipFile(stream)
    except _ZIP_ERRORS as error:
        raise UnreadableArchiveError(
            f"cannot read archive {file['name']}: {error}"
        ) from error


def _is_corruption_error(error: Exception) -> bool:
    return isinstance(error, _ZIP_ERRORS + XML_ERRORS) or error.args == (
        _BZIP2_CORRUPTION_MESSAGE,
    )


def _open_member(
    archive: zipfile.ZipFile, entry: zipfile.ZipInfo, size: int
) -> BinaryIO:
    if not 0 <= entry.header_offset < size:
        raise zipfile.BadZipFile("the directory points outside the archive")
    return archive.open(entry)


def _members_in_range(file: FileRow) -> Iterator[tuple[tuple, Callable[[], BinaryIO]]]:
    """Yield the key and an opener function for each member that starts in the row's byte range."""
    with _open_range(file) as stream:
        archive = _open_archive(file, stream)
        for index, entry in enumerate(archive.infolist()):
            if _get_range_index(entry.header_offset, file) == file["range_index"]:
                member_key = (file["name"], index, entry.filename)
                yield member_key, partial(
                    _open_member, archive, entry, file["size_bytes"]
                )


def _count_members(file: FileRow) -> Iterator[tuple]:
    with open_file(file) as stream:
        try:
            n_members = len(zipfile.ZipFile(stream).infolist())
        except _ZIP_ERRORS:
            n_members = None
    yield file["name"], file["size_bytes"], n_members


def _hash_members(file: FileRow) -> Iterator[tuple]:
    for member_key, open_member in _members_in_range(file):
        size, digest = 0, hashlib.sha256()
        try:
            with open_member() as stream:
                while chunk := stream.read(_CHUNK_BYTES):
                    size += len(chunk)
                    digest.update(chunk)
            yield (*member_key, size, digest.hexdigest())
        except Exception as error:
            if not _is_corruption_error(error):
                raise
            yield (*member_key, None, None)


def _decode_members(file: FileRow) -> Iterator[tuple]:
    for member_key, open_member in _members_in_range(file):
        try:
            for record in document_records(open_member):
                yield (*member_key, *record, None)
        except Exception as error:
            if not _is_corruption_error(error):
                raise
            yield (*member_key, *build_failure_row(error))
