"""Path and directory utilities, backed by the same Hadoop filesystem that Spark writes to."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join_path(folder: str, *parts: str) -> str:
    """Append path segments to the path or URI ``folder``."""
    return "/".join([str(folder).rstrip("/"), *parts])


def year_partition_path(root: str, year: int) -> str:
    """Return the partition directory for ``year`` in a table partitioned by year."""
    return join_path(root, f"year={year}")


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, resolved against the default filesystem."""
    filesystem, jvm_path = hadoop_path(spark, path)
    return filesystem.makeQualified(jvm_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    filesystem, jvm_path = hadoop_path(spark, path)
    return filesystem.exists(jvm_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    filesystem, jvm_path = hadoop_path(spark, path)
    return filesystem.isFile(jvm_path)


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    filesystem, jvm_path = hadoop_path(spark, folder)
    if not filesystem.exists(jvm_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(jvm_path)
    )


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """Return :func:`list_entry_names` without hidden entries like markers and staging directories."""
    return [
        name
        for name in list_entry_names(spark, folder)
        if not name.startswith(("_", "."))
    ]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    filesystem, jvm_path = hadoop_path(spark, path)
    filesystem.createNewFile(jvm_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory to a path that does not exist yet."""
    filesystem, jvm_path = hadoop_path(spark, target)
    filesystem.mkdirs(jvm_path.getParent())
    if not filesystem.rename(hadoop_path(spark, source)[1], jvm_path):
        raise OSError(f"could not move {source} to {target}")


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    filesystem, jvm_path = hadoop_path(spark, folder)
    return filesystem.getContentSummary(jvm_path).getLength()


def require_disjoint_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise a ``ValueError`` if the output path equals, contains or is inside the input path."""
    source_uri, target_uri = (
        join_path(qualify_path(spark, path), "") for path in (source, target)
    )
    if source_uri.startswith(target_uri) or target_uri.startswith(source_uri):
        raise ValueError(f"output {target} overlaps input {source}")


def require_empty_folder(spark: SparkSession, folder: str) -> None:
    """Fail fast with a ``ValueError`` if the output directory is not empty."""
    if list_entry_names(spark, folder):
        raise ValueError(f"output {folder} is not empty")
