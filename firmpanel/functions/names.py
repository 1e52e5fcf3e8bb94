"""Column expressions that parse the names of downloaded files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ARCHIVE_SUFFIX = ".zip"


def is_snapshot_archive(name: Column) -> Column:
    """Check whether a path relative to the download directory is a top-level ``*.zip`` file."""
    return name.endswith(ARCHIVE_SUFFIX) & ~name.contains("/")


def source_tag(path: Column) -> Column:
    """The delivery an archive belongs to: ``data-10012024`` for ``data-10012024-v3.zip``.

    It is the file name without ``.zip``, cut before its second dash if it has one.
    """
    stem = F.regexp_replace(F.substring_index(path, "/", -1), r"\.zip\z", "")
    return F.substring_index(stem, "-", 2)
