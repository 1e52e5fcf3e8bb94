"""Parquet readers for single files and tables partitioned by ``year=/month=``."""

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from firmpanel.schemas import STRING, build_schema
from firmpanel.sources.files import FileRow, decode_files, list_folder, open_file
from firmpanel.sources.paths import exists, is_file, year_partition_path

# Marker files, checksums and uncommitted writes: any path with a segment starting with "_" or ".".
_HIDDEN_PATH_PATTERN = r"(\A|/)[_.]"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from any query plan."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*columns).limit(0)


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as fitted parameters."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def read_table(
    spark: SparkSession, root: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet table, exposing ``key=value`` directories as partition columns.

    An explicit ``schema`` skips schema inference: columns missing from a file are null and
    undeclared columns are dropped. Otherwise, the schemas of all files are merged.
    """
    return _read(spark.read, [str(root)], schema)


def read_or_empty(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Read a table, or return an empty DataFrame if it has not been written yet."""
    return (
        read_table(spark, root, schema)
        if exists(spark, root)
        else create_empty_df(spark, schema)
    )


def read_year_partitions(
    spark: SparkSession,
    root: str,
    years: Iterable[int],
    schema: StructType | None = None,
) -> DataFrame:
    """Read the given year partitions without listing any others.

    A missing year raises an error, so that a mistyped year is not mistaken for one with no issues.
    """
    paths = [year_partition_path(root, year) for year in sorted(set(years))]
    if not paths:
        raise ValueError("no years requested")
    missing = [path for path in paths if not exists(spark, path)]
    if missing:
        raise FileNotFoundError(f"missing year folders: {', '.join(missing)}")
    return _read(spark.read.option("basePath", str(root)), paths, schema)


def read_by_file_schema(
    spark: SparkSession, root: str, columns: Sequence[str], folders: Sequence[str] = ()
) -> list[DataFrame]:
    """Group files by the presence and types of ``columns`` and return one DataFrame per group.

    A single scan cannot read a column that is a string in one file and numeric in another, and
    would hide that a file lacks it. If ``folders`` is given, nothing else under ``root`` is opened.
    Footers are read on executors. File names are collected to the driver only if schemas differ.
    """
    if is_file(spark, root):
        return [spark.read.parquet(str(root))]
    folders = list(folders) or [str(root)]
    listing_df = reduce(
        DataFrame.union, (list_folder(spark, name, recursive=True) for name in folders)
    )
    file_schemas_df = decode_files(
        listing_df.filter(~F.col("name").rlike(_HIDDEN_PATH_PATTERN)),
        partial(_get_file_schema_keys, frozenset(name.lower() for name in columns)),
        build_schema(types=STRING, uri=STRING),
    )
    reader = spark.read.option("basePath", str(root))
    if len(file_schemas_df.select("types").distinct().take(2)) == 1:
        return [reader.parquet(*folders)]
    uris_by_schema: dict[str, list[str]] = {}
    for schema_key, uri in file_schemas_df.collect():
        uris_by_schema.setdefault(schema_key, []).append(
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", uri)
        )
    return [reader.parquet(*uris) for _, uris in sorted(uris_by_schema.items())]


def _get_file_schema_keys(
    columns: frozenset[str], file: FileRow
) -> Iterator[tuple[str, str]]:
    with open_file(file) as stream:
        column_types = {
            field.name.lower(): str(field.type) for field in pq.read_schema(stream)
        }
    yield repr([column_types.get(name) for name in sorted(columns)]), file["uri"]


def _read(
    reader: DataFrameReader, paths: list[str], schema: StructType | None
) -> DataFrame:
    if schema is None:
        df = reader.parquet(*paths, mergeSchema=True)
        if dict(df.dtypes).get("source_tag", "string") == "string":
            return df
        # Partition values such as source_tag=007 were inferred as numeric; reread them as strings.
        tag_field = StructField("source_tag", STRING)
        schema = StructType(
            [
                tag_field if field.name == tag_field.name else field
                for field in df.schema
            ]
        )
    return reader.schema(schema).parquet(*paths).select(*schema.names)
