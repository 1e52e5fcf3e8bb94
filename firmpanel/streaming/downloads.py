"""Streaming source for new archives in a download directory.

Spark's file source skips empty files and names that start with ``_``, which would silently drop
deliveries, so a Python data source polls the directory instead. New archives are recorded in
numbered manifests of bounded size, one per batch; the offset is the number of manifests.
Downloads should be renamed to ``.zip`` only once they are complete.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from firmpanel.functions.names import ARCHIVE_SUFFIX
from firmpanel.sources.files import LISTING, list_file_metadata, resolve_filesystem
from firmpanel.sources.paths import qualify_path


class _ArchiveStreamReader(DataSourceStreamReader):
    def __init__(self, folder_uri: str, manifests_uri: str, batch_bytes: int) -> None:
        self._folder_uri = folder_uri
        self._batch_bytes = batch_bytes
        self._filesystem, self._manifests_dir = resolve_filesystem(manifests_uri)
        self._n_manifests = 0
        # Archives in the latest listing, and the subset not yet assigned to a manifest.
        self._listed = pa.array([], pa.string())
        self._waiting = pa.table({})

    def initialOffset(self) -> dict:
        return {"manifests": 0}

    def latestOffset(self) -> dict:
        get_file_info = self._filesystem.get_file_info
        while get_file_info(self._manifest(self._n_manifests)).type == FileType.File:
            self._n_manifests += 1
        if not len(self._waiting):
            self._waiting = self._new_archives()
        if len(self._waiting):
            cumulative_bytes = pc.cumulative_sum(self._waiting["size_bytes"])
            n_archives = max(
                pc.sum(pc.less_equal(cumulative_bytes, self._batch_bytes)).as_py(), 1
            )
            path = self._manifest(self._n_manifests)
            self._filesystem.create_dir(self._manifests_dir)
            pq.write_table(
                self._waiting[:n_archives], f"{path}.part", filesystem=self._filesystem
            )
            self._filesystem.move(f"{path}.part", path)
            self._waiting, self._n_manifests = (
                self._waiting[n_archives:],
                self._n_manifests + 1,
            )
        return {"manifests": self._n_manifests}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [
            InputPartition(manifest_id)
            for manifest_id in range(start["manifests"], end["manifests"])
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        yield from self._read_manifest(partition.value).to_batches()

    def _manifest(self, manifest_id: int) -> str:
        return f"{self._manifests_dir}/{manifest_id}.parquet"

    def _read_manifest(self, manifest_id: int) -> pa.Table:
        return pq.ParquetFile(
            self._manifest(manifest_id), filesystem=self._filesystem
        ).read()

    def _new_archives(self) -> pa.Table:
        """List new archives, oldest first, checking manifests only for names not listed last time."""
        listing = list_file_metadata(self._folder_uri)
        listing = listing.filter(pc.ends_with(listing["name"], ARCHIVE_SUFFIX))
        new_archives = listing.filter(
            pc.invert(pc.is_in(listing["name"], self._listed))
        )
        for manifest_id in range(self._n_manifests):
            if len(new_archives):
                in_manifest = pc.is_in(
                    new_archives["name"], self._read_manifest(manifest_id)["name"]
                )
                new_archives = new_archives.filter(pc.invert(in_manifest))
        self._listed = listing["name"]
        return new_archives.sort_by(
            [("modified_ns", "ascending"), ("name", "ascending")]
        )


class _ArchiveDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "firmpanel_archive_arrivals"

    def schema(self) -> StructType:
        return LISTING

    def streamReader(self, schema: StructType) -> _ArchiveStreamReader:
        options = self.options
        return _ArchiveStreamReader(
            options["folder"], options["manifests"], int(options["batch_bytes"])
        )


def stream_downloads(
    spark: SparkSession, folder: str, manifests_dir: str, batch_bytes: int
) -> DataFrame:
    """Return a stream of file metadata with one row per ``*.zip`` that appears in ``folder``.

    ``manifests_dir`` tracks the archives already seen and should be kept with the checkpoint. A
    backlog is processed in batches of at most ``batch_bytes``; a larger archive gets its own batch.
    """
    spark.dataSource.register(_ArchiveDataSource)
    return (
        spark.readStream.format(_ArchiveDataSource.name())
        .options(
            folder=qualify_path(spark, folder),
            manifests=qualify_path(spark, manifests_dir),
        )
        .option("batch_bytes", batch_bytes)
        .load()
    )
