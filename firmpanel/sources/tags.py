"""Source tag resolution for registers that are not partitioned by source.

Such a register stores the tag in a ``source_tag`` column, or only in file names of the form
``part-0_from_TAG.parquet``. After an append, it can contain both kinds of file.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmpanel.schemas import has_column

_TAGGED_FILE_PATTERN = r"/part-[0-9]+_from_([^/]+)\.parquet$"


def file_path() -> Column:
    """Return the URL-decoded path of each row's input file."""
    return F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )


def resolve_source_tag(df: DataFrame) -> Column:
    """Return the row's ``source_tag``, falling back to the tag in its file name, then null."""
    row_tag = F.col("source_tag") if has_column(df, "source_tag") else F.lit(None)
    return F.coalesce(
        row_tag,
        F.nullif(F.regexp_extract(file_path(), _TAGGED_FILE_PATTERN, 1), F.lit("")),
    )


def with_source_tag_from_filename(df: DataFrame) -> DataFrame:
    """Fill ``source_tag`` from file names so that rewrites preserve it. A no-op for most tables."""
    if any(re.search(_TAGGED_FILE_PATTERN, path) for path in df.inputFiles()):
        return df.withColumn("source_tag", resolve_source_tag(df))
    return df
