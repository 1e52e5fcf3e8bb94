"""Lookups over earlier micro-batches, with compaction to limit the number of files read.

Committed batch directories are immutable. Once a partition of a :class:`BatchPartitionedTable` has
a few of them, they are compacted into one *run*, sorted by firm, together with any earlier runs
that are not much larger. Read and write amplification therefore grow only logarithmically with
the size of the history. Runs are hidden from readers of the table.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmpanel.operators.joins import join_lookup
from firmpanel.schemas import LONG, build_schema
from firmpanel.sources.paths import (
    join_path,
    list_entry_names,
    hadoop_path,
    get_folder_size,
)
from firmpanel.sources.scratch import materialize
from firmpanel.sources.sinks import list_partitions, replace_partitions
from firmpanel.sources.tables import create_empty_df
from firmpanel.streaming.batches import BatchPartitionedTable

BATCHES_PER_MERGE = 4

# Up to this many firms are pushed down as an IN filter, so the scan can skip other Parquet pages.
_SMALL_LOOKUP_MAX_FIRMS = 1_000


class _BatchRange(NamedTuple):
    first: int
    last: int

    def __str__(self) -> str:
        return f"{self.first}to{self.last}"


class _PartitionContents(NamedTuple):
    """A selection of runs and uncompacted batches from one partition, both oldest first."""

    runs: list[_BatchRange]
    batches: list[int]


# The path segments of a partition, such as ("year=2024", "month=1").
_Partition = tuple[str, ...]


class BatchHistory:
    """Reads and compacts the committed batches of ``table`` for a running job.

    ``columns`` selects the columns to read; all by default. ``condense`` is applied during
    compaction and may drop superseded rows. The table's partition columns must be integers.
    """

    def __init__(
        self,
        table: BatchPartitionedTable,
        columns: Sequence[str] | None = None,
        condense: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        self._table, self._condense = table, condense
        self._columns = [*(columns or table.schema.names), "batch"]
        self._runs_root = join_path(table.root, "_runs")
        self._made_here: set[tuple[_Partition, _BatchRange]] = set()

    def of_firms_in(self, df: DataFrame, before: int) -> DataFrame:
        """Return rows for the firms and partitions in ``df`` with a batch ID below ``before``."""
        spark = df.sparkSession
        contents_by_partition = {
            key: self._list(spark, key, before) for key in self._partitions_of(df)
        }
        to_compact = [
            key
            for key, contents in contents_by_partition.items()
            if len(contents.batches) >= BATCHES_PER_MERGE
        ]
        if to_compact:
            self._merge(
                spark,
                {
                    key: self._worth_merging(spark, key, contents_by_partition[key])
                    for key in to_compact
                },
            )
            contents_by_partition |= {
                partition: self._list(spark, partition, before)
                for partition in to_compact
            }
        history_df = self._read(spark, contents_by_partition)
        if not any(
            contents.runs or contents.batches
            for contents in contents_by_partition.values()
        ):
            return history_df
        firms_df = materialize(df.select("inn").distinct())
        if (
            len(firm_rows := firms_df.take(_SMALL_LOOKUP_MAX_FIRMS + 1))
            <= _SMALL_LOOKUP_MAX_FIRMS
        ):
            firm_filter = F.col("inn").isin(
                [inn for (inn,) in firm_rows if inn is not None]
            )
            return history_df.filter(
                firm_filter | F.isnull("inn") if (None,) in firm_rows else firm_filter
            )
        return join_lookup(history_df, firms_df, ["inn"], "left_semi")

    def condense(self, df: DataFrame, through: int) -> None:
        """Compact the partitions in ``df`` for :meth:`read`, once batch ``through`` is written.

        A partition is compacted into a single run when its later directories total at least half
        the size of its first. This keeps superseded rows a minority and bounds compaction cost to
        a constant multiple of the data written. A replay of the batch must write the same rows.
        """
        spark, to_compact = df.sparkSession, {}
        for partition in self._partitions_of(df):
            contents = self._list(spark, partition, through + 1)
            paths = [self._run_folder(partition, run) for run in contents.runs]
            paths += [
                self._batch_folder(partition, batch_id) for batch_id in contents.batches
            ]
            sizes = [get_folder_size(spark, path) for path in paths]
            if contents.batches and 2 * sum(sizes[1:]) >= sizes[0]:
                to_compact[partition] = contents
            elif len(contents.batches) >= BATCHES_PER_MERGE:
                to_compact[partition] = self._worth_merging(spark, partition, contents)
        if to_compact:
            self._merge(spark, to_compact)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the whole table from its runs and any batches not yet compacted."""
        partitions = list_partitions(spark, self._table.root, self._table.by)
        return self._read(
            spark, {key: self._list(spark, key, math.inf) for key in partitions}
        )

    def _partitions_of(self, df: DataFrame) -> list[_Partition]:
        partition_cols = self._table.by
        partition_values = (
            df.select(*partition_cols).distinct().collect() if partition_cols else [()]
        )
        return [
            tuple(map("{}={}".format, partition_cols, values))
            for values in partition_values
        ]

    def _list(
        self, spark: SparkSession, partition: _Partition, before: float
    ) -> _PartitionContents:
        def list_partition_values(root: str, column: str) -> list[str]:
            names = list_entry_names(spark, join_path(root, *partition))
            return [
                name.partition("=")[2]
                for name in names
                if name.startswith(f"{column}=")
            ]

        all_runs = [
            _BatchRange(*map(int, value.split("to")))
            for value in list_partition_values(self._runs_root, "run")
        ]
        runs, last_compacted_id = [], -1
        for run in sorted(all_runs, key=lambda run: (run.first, -run.last)):
            if last_compacted_id < run.last < before:
                runs.append(run)
                last_compacted_id = run.last
        batch_ids = sorted(map(int, list_partition_values(self._table.root, "batch")))
        return _PartitionContents(
            runs,
            [
                batch_id
                for batch_id in batch_ids
                if last_compacted_id < batch_id < before
            ],
        )

    def _worth_merging(
        self, spark: SparkSession, partition: _Partition, contents: _PartitionContents
    ) -> _PartitionContents:
        """Select uncompacted batches, then the latest runs while at most twice the running total."""
        total_size = sum(
            get_folder_size(spark, self._batch_folder(partition, batch_id))
            for batch_id in contents.batches
        )
        runs: list[_BatchRange] = []
        for run in reversed(contents.runs):
            run_size = get_folder_size(spark, self._run_folder(partition, run))
            if run_size > 2 * total_size:
                break
            runs = [run, *runs]
            total_size = total_size + run_size
        return _PartitionContents(runs, contents.batches)

    def _merge(
        self, spark: SparkSession, inputs: dict[_Partition, _PartitionContents]
    ) -> None:
        partition_cols = self._table.by
        output_runs = {
            partition: _BatchRange(
                runs[0].first if runs else batch_ids[0], batch_ids[-1]
            )
            for partition, (runs, batch_ids) in inputs.items()
        }
        run_names = F.map_from_arrays(
            F.lit(list(map("/".join, output_runs))),
            F.lit(list(map(str, output_runs.values()))),
        )
        compacted_df = (
            self._condense(self._read(spark, inputs))
            .withColumn("run", run_names[self._table.partition_path()])
            .hint("rebalance", *partition_cols)
            .sortWithinPartitions(*partition_cols, "run", "inn")
        )
        replace_partitions(
            compacted_df, self._runs_root, [*partition_cols, "run"], gather=False
        )
        superseded_runs = {
            (partition, run)
            for partition, contents in inputs.items()
            for run in contents.runs
        }
        # Superseded runs written before the job last started are left in place and skipped on read.
        for partition, run in superseded_runs & self._made_here:
            filesystem, path = hadoop_path(spark, self._run_folder(partition, run))
            filesystem.delete(path, True)
        self._made_here = self._made_here - superseded_runs | set(output_runs.items())

    def _read(
        self,
        spark: SparkSession,
        contents_by_partition: dict[_Partition, _PartitionContents],
    ) -> DataFrame:
        schema = build_schema(self._table.schema, batch=LONG)

        def read_paths(root: str, paths: Iterable[str]) -> DataFrame:
            reader = spark.read.schema(schema).option("basePath", root)
            paths = list(paths)
            df = reader.parquet(*paths) if paths else create_empty_df(spark, schema)
            return df.select(*self._columns)

        entries = contents_by_partition.items()
        run_paths = (
            self._run_folder(key, run)
            for key, contents in entries
            for run in contents.runs
        )
        batch_paths = (
            self._batch_folder(key, batch_id)
            for key, contents in entries
            for batch_id in contents.batches
        )
        return read_paths(self._runs_root, run_paths).unionByName(
            read_paths(self._table.root, batch_paths)
        )

    def _run_folder(self, partition: _Partition, run: _BatchRange) -> str:
        return join_path(self._runs_root, *partition, f"run={run}")

    def _batch_folder(self, partition: _Partition, batch_id: int) -> str:
        return join_path(self._table.root, *partition, f"batch={batch_id}")
