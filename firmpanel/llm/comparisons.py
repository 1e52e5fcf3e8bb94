"""Verify near-duplicate candidates in groups of any size.

Each *probe* in a group must be compared with each member. This comparison matrix is split into
tiles with a bounded number of texts and bytes, which are distributed across tasks. A tile emits
only links between clusters it has not already merged, so its output is smaller than its input.
"""

from collections.abc import Iterator
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmpanel.functions.numbers import clip
from firmpanel.llm.arrays import lengths_to_offsets, split_batches
from firmpanel.llm.probminhash import (
    WeightedSet,
    probability_jaccard,
    build_weighted_shingles,
)
from firmpanel.operators.joins import broadcast_if_small, join_lookup
from firmpanel.sources.scratch import materialize

# Soft limits on the size of each side (probes or members) of a tile.
_SIDE_TEXTS = 128
_SIDE_BYTES = 4 << 20


class _TileEntry(NamedTuple):
    tile: dict
    label: int
    as_probe: bool
    as_member: bool
    shingles: WeightedSet


def verify_candidate_links(
    groups: DataFrame, texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return label links ``(a, b)`` that connect every similar probe-member pair in a group.

    ``groups`` has columns ``group``, ``node``, ``n_bytes``, ``is_probe``, ``is_member``, and a
    ``label`` shared by texts already known to be connected. ``texts`` has ``node`` and ``text``.
    """
    groups = materialize(groups)

    def iter_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[_TileEntry]:
        for batch in split_batches(batches):
            shingles = build_weighted_shingles(batch["text"], shingle_words)
            for index, row in enumerate(batch.drop_columns("text").to_pylist()):
                yield _TileEntry(**row, shingles=shingles[index])

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = (
            list(tile)
            for _, tile in groupby(iter_entries(batches), lambda entry: entry.tile)
        )
        links = (
            link for tile in tiles for link in _find_spanning_links(tile, threshold)
        )
        while chunk := list(islice(links, 10_000)):
            yield pa.record_batch(list(zip(*chunk)), names=["a", "b"])

    return (
        texts.join(broadcast_if_small(_tiles(groups)), "node")
        .repartition("tile")
        # A tile's links depend on row order, so sort to keep task retries deterministic.
        .sortWithinPartitions("tile", "node")
        .drop("node")
        .mapInArrow(verify_partition, "a long, b long")
    )


def _tiles(groups: DataFrame) -> DataFrame:
    """Assign each member to every tile in its column and each probe to every tile in its row."""

    def count_splits(condition: Column) -> Column:
        clipped_bytes = clip(F.col("n_bytes"), _SIDE_BYTES // _SIDE_TEXTS, _SIDE_BYTES)
        return F.ceil(F.sum(F.when(condition, clipped_bytes)) / _SIDE_BYTES)

    def build_tile_key(row: Column, column: Column) -> Column:
        return F.struct("group", row.alias("row"), column.alias("column"))

    def range_if(count_col: str, condition: Column) -> Column:
        return F.when(condition, F.sequence(F.lit(0), F.col(count_col) - 1)).otherwise(
            F.array()
        )

    is_probe = F.col("is_probe")
    is_member = F.col("is_member")
    grid_shapes = groups.groupBy("group").agg(
        count_splits(is_probe).alias("n_rows"),
        count_splits(is_member).alias("n_columns"),
        F.count("*").alias("size"),
    )
    node_row, node_column = (
        F.pmod(F.xxhash64("node"), F.col(n)) for n in ("n_rows", "n_columns")
    )
    member_tiles = F.transform(
        range_if("n_rows", is_member), lambda row: build_tile_key(row, node_column)
    )
    probe_tiles = F.transform(
        range_if("n_columns", is_probe), lambda column: build_tile_key(node_row, column)
    )

    def is_not_member_tile(tile: Column) -> Column:
        return ~is_member | (tile["column"] != node_column)

    return (
        join_lookup(groups, grid_shapes.dropna(), ["group"], counted_in="size")
        .withColumn(
            "tile",
            F.explode(
                F.concat(member_tiles, F.filter(probe_tiles, is_not_member_tile))
            ),
        )
        .select(
            "node",
            "tile",
            "label",
            (is_probe & (F.col("tile.row") == node_row)).alias("as_probe"),
            (is_member & (F.col("tile.column") == node_column)).alias("as_member"),
        )
    )


def _find_spanning_links(
    tile: list[_TileEntry], threshold: float
) -> Iterator[tuple[int, int]]:
    members = [entry for entry in tile if entry.as_member]
    if not members:
        return
    elements, weights = map(
        np.concatenate, zip(*(member.shingles for member in members))
    )
    starts = lengths_to_offsets(
        np.array([len(member.shingles[0]) for member in members])
    )[:-1]
    parents: dict[int, int] = {}

    def find_root(label: int) -> int:
        while label in parents:
            label = parents[label]
        return label

    for probe in (entry for entry in tile if entry.as_probe):
        probe_elements, probe_weights = probe.shingles
        positions = np.searchsorted(probe_elements[:-1], elements)
        overlap = np.minimum(probe_weights[positions], weights) * (
            probe_elements[positions] == elements
        )
        # The weighted overlap of two sets is an upper bound on their similarity.
        for index in np.flatnonzero(np.add.reduceat(overlap, starts) >= threshold):
            member = members[index]
            a = find_root(probe.label)
            b = find_root(member.label)
            if (
                a != b
                and probability_jaccard(probe.shingles, member.shingles) >= threshold
            ):
                parents[b] = a
                yield a, b
