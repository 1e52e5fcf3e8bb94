"""Cluster near-duplicate documents using ProbMinHash, LSH banding and exact verification.

Identical texts are deduplicated first. Texts whose signatures match on a whole band share a
*bucket*. Every similar pair in a bucket ends up in the same cluster, without enumerating pairs:

1. The most central text in a bucket, its *pivot*, is compared with the other members. This
   connects a group of near duplicates of any size in linear time.
2. If a bucket still contains multiple clusters, the members outside its largest cluster are
   compared with the rest. Oversized buckets of this kind (``is_crowd``), such as pages generated
   from one template, are instead searched together by prefix filtering on their rare shingles.
   See :mod:`firmpanel.llm.crowds`.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmpanel.llm.arrays import lengths_to_offsets, chain, to_list_array, split_batches
from firmpanel.llm.comparisons import verify_candidate_links
from firmpanel.llm.components import connected_components, relabel
from firmpanel.llm.crowds import build_prefix_groups
from firmpanel.llm.probminhash import compute_signatures, build_weighted_shingles
from firmpanel.llm.tables import (
    digest,
    doc_id,
    has_duplicate_ids,
    row_key,
    stored,
    row_struct,
    text_or_empty,
)
from firmpanel.operators.joins import broadcast_if_small, join_lookup
from firmpanel.sources.scratch import materialize

# Floating-point tolerance, so that a similarity exactly at the threshold still matches.
_ROUNDING = 1e-9
# A bucket with multiple clusters and more texts than this is considered oversized.
_FEW_TEXTS = 16


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold, shingle size and LSH parameters for near-duplicate detection.

    A pair with similarity ``s`` is missed with probability ``(1 - s ** band_size) ** n_bands``.
    With the defaults, that is 1 in 1,900 at 0.8 and 1 in 230,000 at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_size: int = 7


def cluster_near_duplicates(
    docs: DataFrame, config: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and a ``kept`` flag for each input row.

    A cluster is a connected component of pairs whose exact probability Jaccard index meets the
    threshold. Its ``class_id`` is its lowest ``doc_id`` (nulls last), and exactly one row with
    that id is kept. Null and empty texts are duplicates of each other, as are repeated rows.
    Whitespace-only texts match only exact duplicates. Even very long texts are loaded fully into
    memory, with working arrays of about 12 times their size. Other columns are ignored, and empty
    input yields empty output.
    """
    assignments = _assign_clusters(docs, config)
    return assignments.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    ).select(
        "doc_id",
        "class_id",
        "class_size",
        (F.col("kept") & (F.col("copy") == 1)).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: Similarity = Similarity()
) -> DataFrame:
    """Return the row that :func:`cluster_near_duplicates` keeps per cluster, with all its columns."""
    assignments = _assign_clusters(docs, config)
    duplicates = materialize(
        assignments.filter(~F.col("kept") | (F.col("copies") > 1)).select(
            "row_key", "kept"
        )
    )
    keyed_docs = docs.select(row_struct(), row_key())
    kept_docs = keyed_docs.join(broadcast_if_small(duplicates), "row_key", "left_anti")
    if not (kept_duplicates := duplicates.filter("kept")).isEmpty():
        deduplicated = keyed_docs.join(
            kept_duplicates, "row_key", "left_semi"
        ).dropDuplicates(["row_key"])
        kept_docs = kept_docs.unionByName(deduplicated)
    return kept_docs.select("row.*")


def _assign_clusters(docs: DataFrame, config: Similarity) -> DataFrame:
    """Return the cluster and row count (``copies``) of each distinct (id, text) pair."""
    bucketed_docs = materialize(_with_lsh_buckets(docs, config))
    sort_key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")
    texts = materialize(
        bucketed_docs.groupBy("digest")
        .agg(
            F.min(sort_key).alias("first"),
            F.count("*").alias("n_docs"),
            F.first("n_bytes").alias("n_bytes"),
            F.first("buckets").alias("buckets"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    labelled = texts.select("digest", "first", "n_docs", F.col("node").alias("label"))
    labelled = materialize(
        reduce(relabel, _build_label_mappings(docs, texts, config), labelled)
    )
    clusters = labelled.groupBy("label").agg(
        F.min("first").alias("head"),
        F.sum("n_docs").alias("class_size"),
        F.count("*").alias("size"),
    )
    # Most clusters are singletons, which can be left out of the lookup side of these joins.
    duplicate_clusters = clusters.filter(F.col("class_size") > 1)
    cluster_lookup = join_lookup(
        labelled.drop("first"), duplicate_clusters, ["label"], counted_in="size"
    )
    distinct_rows = bucketed_docs.groupBy("row_key", "doc_id", "digest").agg(
        F.count("*").alias("copies")
    )
    representative = F.coalesce("head", sort_key)
    return join_lookup(
        distinct_rows, cluster_lookup, ["digest"], "left", counted_in="n_docs"
    ).select(
        "row_key",
        "doc_id",
        "copies",
        representative["doc_id"].alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        (F.col("row_key") == representative["row_key"]).alias("kept"),
    )


def _with_lsh_buckets(docs: DataFrame, config: Similarity) -> DataFrame:
    n_bands = config.n_bands
    band_size = config.band_size

    def compute_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, max_bytes=1 << 19, max_rows=256):
            shingles = build_weighted_shingles(batch["text"], config.shingle_words)
            has_words = np.diff(shingles.bounds) > 0
            signatures = compute_signatures(shingles, n_bands * band_size)[has_words]
            bands = signatures.reshape(-1, band_size, n_bands).swapaxes(0, 1)
            buckets = reduce(chain, bands, np.arange(n_bands, dtype=np.uint64)).view(
                np.int64
            )
            bucket_lists = to_list_array(
                buckets.ravel(), lengths_to_offsets(has_words * n_bands)
            )
            yield batch.drop_columns("text").append_column("buckets", bucket_lists)

    text = text_or_empty()
    metadata_cols = (
        digest(text).alias("digest"),
        F.octet_length(text).alias("n_bytes"),
    )
    return docs.select(doc_id(), row_key(), *metadata_cols, text).mapInArrow(
        compute_buckets,
        "doc_id long, row_key binary, digest binary, n_bytes int, buckets array<long>",
    )


def _build_label_mappings(
    docs: DataFrame, texts: DataFrame, config: Similarity
) -> list[DataFrame]:
    """Return the node-to-label mapping of the pivot pass, then the relabelling of the second pass."""
    members = materialize(_find_shared_buckets(texts))
    comparison_kwargs = {
        "texts": materialize(
            _get_candidate_texts(docs, texts.join(members, "node", "left_semi"))
        ),
        "shingle_words": config.shingle_words,
        "threshold": config.threshold - _ROUNDING,
    }
    members = members.withColumns({"label": F.col("node"), "is_member": F.lit(True)})
    is_pivot = F.col("node") == F.col("pivot")
    pivot_groups = members.drop("bucket").distinct().withColumn("is_probe", is_pivot)
    pivot_groups = pivot_groups.withColumnRenamed("pivot", "group")
    pivot_labels = connected_components(
        verify_candidate_links(pivot_groups, **comparison_kwargs)
    )

    unresolved = materialize(
        _find_unresolved_buckets(
            relabel(members.filter(~is_pivot).drop("pivot"), pivot_labels)
        )
    )
    groups = unresolved.filter(~F.col("is_crowd")).drop("is_crowd")
    oversized_members = unresolved.filter("is_crowd").select("node", "n_bytes", "label")
    if not oversized_members.isEmpty():
        oversized_members = stored(oversized_members.distinct())
        # Prefix filtering already covers any bucket whose texts are all in oversized buckets.
        remaining_groups = (
            groups.join(oversized_members, "node", "left_anti")
            .select("group")
            .distinct()
        )
        groups = join_lookup(groups, remaining_groups, ["group"], "left_semi")
        groups = groups.unionByName(
            build_prefix_groups(oversized_members, **comparison_kwargs)
        )
    return [
        pivot_labels,
        connected_components(verify_candidate_links(groups, **comparison_kwargs)),
    ]


def _find_shared_buckets(texts: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple texts, each with its bucket's ``pivot``.

    The pivot is the member with the largest total bucket size, so the buckets of a near-duplicate
    group usually select the same pivot.
    """
    members = texts.select("node", "n_bytes", F.explode("buckets").alias("bucket"))
    bucket_sizes = members.groupBy("bucket").count().filter(F.col("count") > 1)
    members_with_sizes = join_lookup(
        members, bucket_sizes, ["bucket"], counted_in="count"
    )
    centrality = F.sum("count").over(Window.partitionBy("node")).alias("centrality")
    members = materialize(members_with_sizes.select(*members.columns, centrality))
    pivots = members.groupBy("bucket").agg(
        F.max(F.struct("centrality", "node"))["node"].alias("pivot"),
        F.count("*").alias("count"),
    )
    return join_lookup(members, pivots, ["bucket"], counted_in="count").drop(
        "centrality", "count"
    )


def _get_candidate_texts(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    candidate_keys = broadcast_if_small(candidates.select("first.row_key", "node"))
    candidate_texts = (
        docs.select(row_key(), text_or_empty())
        .join(candidate_keys, "row_key")
        .select("node", "text")
    )
    return (
        candidate_texts.dropDuplicates(["node"])
        if has_duplicate_ids(docs)
        else candidate_texts
    )


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return multi-label buckets as groups, with members outside the most common label as probes."""
    label_stats = members.groupBy("bucket", "label").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("content")
    )
    unresolved = (
        label_stats.groupBy("bucket")
        .agg(
            F.max(F.struct("size", "label")).alias("main"),
            F.sum("size").alias("size"),
            F.bit_xor("content").alias("content"),
        )
        .filter(F.col("main.size") < F.col("size"))
        # Deduplicate buckets, since different bands often produce the same set of texts.
        .groupBy("main", "size", "content")
        .agg(F.min("bucket").alias("bucket"))
    )
    return join_lookup(members, unresolved, ["bucket"], counted_in="size").select(
        F.col("bucket").alias("group"),
        *members.drop("bucket").columns,
        (F.col("label") != F.col("main.label")).alias("is_probe"),
        (F.col("size") > _FEW_TEXTS).alias("is_crowd"),
    )
