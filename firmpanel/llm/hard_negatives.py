"""Exact hard negative mining for contrastive training.

A useful negative scores nearly as high as a positive, but not so high that it is probably a
mislabelled positive. Both are found by a top-k search within a score range, called a *window*.

Anchors and candidate rows are hash-partitioned by id into blocks of bounded size, so a dominant
label or vector does not cause skew. Each pair of an anchor block and a candidate block forms a
*tile*, which is searched by :mod:`firmpanel.llm.threshold_join`. A tile emits only the top k rows
of each window.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from firmpanel.functions.numbers import coalesce_zero
from firmpanel.llm.arrays import flat_lists
from firmpanel.llm.threshold_join import (
    LabelConstraint,
    Vectors,
    ScoreWindows,
    find_top_k_in_windows,
)
from firmpanel.operators.duplicates import deduplicate
from firmpanel.operators.joins import join_lookup
from firmpanel.schemas import LONG, build_schema
from firmpanel.session import get_shuffle_partitions
from firmpanel.sources.scratch import materialize

# Below this squared norm, the inner product of two vectors cannot overflow a long.
_MAX_SQUARED_NORM = float(1 << 62)
# Memory overhead of a row's id, label and bookkeeping, measured in vector components.
_ROW_OVERHEAD = 16


@dataclass(frozen=True)
class Mining:
    """Settings for hard negative mining.

    A negative must score between ``min_percent`` and ``max_percent`` of its positive's score.
    Each component ``x`` is quantized to ``floor(scale * x)``, so scores are integers and ties are
    exact. Each side of a tile holds about ``block_values`` components; this does not affect results.
    """

    n_positives: int = 5
    n_negatives: int = 3
    min_percent: int = 50
    max_percent: int = 95
    scale: float = 256.0
    block_values: int = 1 << 21

    def __post_init__(self) -> None:
        if not 0 <= self.min_percent < self.max_percent <= 100:
            raise ValueError("the percentages must rise, from 0 to 100")


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: Mining = Mining()
) -> DataFrame:
    """Build training triplets from a table of ``vec_id``, ``embedding`` and ``label``.

    Rows are ranked by inner product with the anchor, with ties broken by the smaller id. An
    anchor's positives are the top-ranked other rows with the same label. For each positive, the
    negatives are the top-ranked rows with a different label whose scores fall within the window; a
    positive that scores below zero has none. Returns ``anchor_id``, ``positive_id``, ``rank``
    (1-based), ``negative_id``, ``positive_score`` and ``negative_score``.

    A row is excluded if its id, label, vector or any component is null, or if a component is not
    finite or so large that scores would overflow. Shorter vectors are zero-padded. Rows are
    deduplicated by id, keeping the lowest by label and vector. Other columns are used only to
    evaluate ``is_anchor``, and empty input returns no rows.
    """
    vectors = materialize(
        deduplicate(_quantize_embeddings(embeddings, is_anchor, config), ["vec_id"])
    )
    anchors = vectors.filter("is_anchor").drop("is_anchor")
    search = _TiledSearch(
        _prune_duplicate_vectors(vectors.drop("is_anchor"), config), config
    )

    non_negative_window = F.array(
        _score_window(F.lit(0), F.lit(np.iinfo(np.int64).max))
    )
    positive_candidates = search.best(
        anchors.withColumn("windows", non_negative_window), True, config.n_positives + 1
    )
    positives = _top_k_per_window(
        positive_candidates.filter(F.col("vec_id") != F.col("anchor_id")),
        config.n_positives,
    )

    one_percent = F.col("score").cast("decimal(21,2)") / 100
    score_bounds = F.ceil(one_percent * config.min_percent), F.floor(
        one_percent * config.max_percent
    )
    windows = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(
            _score_window(*score_bounds, F.struct("vec_id", "score").alias("of"))
        ).alias("windows")
    )
    negative_candidates = search.best(
        anchors.join(windows, "vec_id"), False, config.n_negatives
    )
    return _top_k_per_window(negative_candidates, config.n_negatives).select(
        "anchor_id",
        F.col("window.of.vec_id").alias("positive_id"),
        "rank",
        F.col("vec_id").alias("negative_id"),
        F.col("window.of.score").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, config: Mining
) -> DataFrame:
    scaled = F.transform("embedding", lambda x: x.cast("double") * config.scale)
    # The norm filter also drops invalid vectors: nulls propagate, and Spark orders NaN above
    # every number.
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    return (
        embeddings.dropna(subset=["vec_id"])
        .filter(F.col("label").isNotNull() & (squared_norm < _MAX_SQUARED_NORM))
        .select(
            F.col("vec_id").cast("long"),
            F.col("label").cast("string"),
            F.transform(scaled, lambda x: F.floor(x)).alias("vector"),
            is_anchor.alias("is_anchor"),
        )
    )


def _prune_duplicate_vectors(vectors: DataFrame, config: Mining) -> DataFrame:
    """Keep only the lowest ids among rows with the same label and vector.

    Such duplicates always tie on score, so the rest can never be selected.
    """
    row_number = F.row_number().over(
        Window.partitionBy("label", "vector").orderBy("vec_id")
    )
    max_copies = max(config.n_positives + 1, config.n_negatives)
    return (
        vectors.withColumn("place", row_number)
        .filter(F.col("place") <= max_copies)
        .drop("place")
    )


def _score_window(low: Column, high: Column, *extra_fields: Column) -> Column:
    return F.struct(
        low.cast("long").alias("low"), high.cast("long").alias("high"), *extra_fields
    )


def _top_k_per_window(candidates: DataFrame, k: int) -> DataFrame:
    """Merge the per-tile candidates into the overall top ``k`` rows of each score window."""
    window_spec = Window.partitionBy("anchor_id", "window").orderBy(
        F.desc("score"), "vec_id"
    )
    return candidates.withColumn("rank", F.row_number().over(window_spec)).filter(
        F.col("rank") <= k
    )


class _TiledSearch:
    """Exhaustive top-k search over ``candidates``, partitioned into tiles."""

    def __init__(self, candidates: DataFrame, config: Mining) -> None:
        self._rows = materialize(candidates)
        n_rows, n_dims = self._rows.agg(
            F.count("*"), coalesce_zero(F.max(F.size("vector")))
        ).first()
        self._n_tasks = get_shuffle_partitions(candidates.sparkSession)
        self._block_anchors = config.block_values // (n_dims + _ROW_OVERHEAD) + 1
        self._block_rows = min(self._block_anchors, n_rows // self._n_tasks + 1)
        self._n_pools = 4 * math.ceil((n_rows + 1) / self._block_rows)

    def best(self, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
        """Return the top ``k`` rows per tile for each of the anchors' ``windows``.

        Blocks are paired only within a ``pool``, a hash bucket of labels. A same-label search uses
        many pools; otherwise there is only one.
        """
        pool = F.pmod(F.xxhash64("label"), F.lit(self._n_pools if same_label else 1))
        anchors = materialize(anchors.withColumn("pool", pool))
        candidates = self._rows.withColumn("pool", pool)

        def count_blocks(df: DataFrame, block_size: int, output_col: str) -> DataFrame:
            return df.groupBy("pool").agg(
                F.ceil(F.count("*") / block_size).alias(output_col)
            )

        block_counts = materialize(
            count_blocks(anchors, self._block_anchors, "n_down").join(
                count_blocks(candidates, self._block_rows, "n_across"), "pool"
            )
        )
        window_type = anchors.schema["windows"].dataType.elementType
        return (
            self._in_tiles(anchors, block_counts, own="down", other="across")
            .cogroup(
                self._in_tiles(candidates, block_counts, own="across", other="down")
            )
            .applyInArrow(
                lambda left, right: _search_tile(left, right, same_label, k),
                build_schema(
                    anchor_id=LONG, window=window_type, vec_id=LONG, score=LONG
                ),
            )
        )

    def _in_tiles(
        self, df: DataFrame, block_counts: DataFrame, own: str, other: str
    ) -> GroupedData:
        """Group vectors by tile, assigning tiles to tasks round-robin.

        Each vector is hashed to a block on the ``own`` axis and replicated along the ``other`` axis.
        """
        tile_index = (
            F.col("down") * F.col("n_across") + F.col("across") + F.hash("pool")
        )
        return (
            join_lookup(df, block_counts, ["pool"])
            .withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(f"n_{own}")))
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"n_{other}") - 1)))
            .withColumn("task", F.pmod(tile_index, F.lit(self._n_tasks)).cast("int"))
            .select(
                "task",
                "down",
                "across",
                *(F.col(name).alias(name) for name in df.columns),
            )
            .repartitionById(self._n_tasks, F.col("task"))
            .groupBy("task", "pool", "down", "across")
        )


def _search_tile(
    anchors: pa.Table, candidates: pa.Table, same_label: bool, k: int
) -> pa.Table:
    candidates = candidates.sort_by("vec_id")
    window_lists = anchors["windows"].combine_chunks()
    anchor_indices = window_lists.value_parent_indices().to_numpy()
    windows = window_lists.flatten()
    window_indices, candidate_indices, scores = np.empty((3, 0), np.int64)
    if len(anchors) and len(candidates):
        labels = pc.unique(anchors["label"])
        label_codes = (
            pc.index_in(table["label"], labels).fill_null(-1)
            for table in (anchors, candidates)
        )
        window_indices, candidate_indices, scores = find_top_k_in_windows(
            *_to_aligned_vectors(anchors["vector"], candidates["vector"]),
            LabelConstraint(*(codes.to_numpy() for codes in label_codes), same_label),
            ScoreWindows(
                anchor_indices,
                windows.field("low").to_numpy(),
                windows.field("high").to_numpy(),
            ),
            k,
        )
    return pa.table(
        {
            "anchor_id": anchors["vec_id"].take(anchor_indices[window_indices]),
            "window": windows.take(window_indices),
            "vec_id": candidates["vec_id"].take(candidate_indices),
            "score": scores,
        }
    )


def _to_aligned_vectors(*columns: pa.ChunkedArray) -> list[Vectors]:
    """Zero-pad vectors to a common length and sort dimensions by descending score contribution."""
    n_dims = max(pc.max(pc.list_value_length(column)).as_py() for column in columns)
    matrices = [np.zeros((len(column), n_dims), np.int64) for column in columns]
    for matrix, (values, offsets) in zip(matrices, map(flat_lists, columns)):
        matrix[np.arange(n_dims) < np.diff(offsets)[:, None]] = values.to_numpy()
    weights = np.prod([np.abs(matrix).mean(axis=0) for matrix in matrices], axis=0)
    return [Vectors.of(matrix[:, np.argsort(-weights)]) for matrix in matrices]
