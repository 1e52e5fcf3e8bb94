"""Nearest-centroid language identification, with several centroids per language.

Each text is represented as an L2-normalised TF-IDF vector of hashed character bigrams and trigrams.
Each language's training vectors are clustered by spherical k-means, so a language that is written
in two scripts or registers gets a centroid for each.

A text is *rejected* if it is too far from its nearest centroid. Short texts have low similarity to
every centroid: with ``n`` n-grams, the typical squared cosine for a text in the language is
``n / (n + spread)``, where ``spread`` is fitted per language. The acceptance threshold is scaled
down accordingly, so a very short text is rejected only if it has almost nothing in common with any
language.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmpanel.functions.numbers import coalesce_zero
from firmpanel.llm.arrays import (
    lengths_to_offsets,
    flat_lists,
    to_list_array,
    offsets_to_parent_indices,
    split_batches,
)
from firmpanel.llm.centroids import Centroids, count_ngrams
from firmpanel.llm.tables import (
    cache_per_worker,
    row_struct,
    text_or_empty,
    with_exclusive_prefix_sum,
)
from firmpanel.operators.joins import get_broadcast_budget, join_lookup
from firmpanel.sources.scratch import materialize

UNDETERMINED = "und"

_BYTES_PER_WEIGHT = 8
_BATCH_LIMITS = {"max_bytes": 1 << 16, "max_rows": 64}
_PREDICTION_SCHEMA = (
    "struct<distance: double, lang: string, cosine: double, adjusted: double>"
)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: the ``idf`` of each feature and a materialized table of ``centroids``.

    Each centroid row has a ``lang``, its ``spread``, and a sparse vector of ``features`` and
    ``weights``.
    """

    idf: np.ndarray
    centroids: DataFrame


def fit_language_model(
    docs: DataFrame,
    samples_per_language: int = 1000,
    centroids_per_language: int = 4,
    feature_bits: int = 17,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, skipping rows with a null label or no letters.

    Each language is fitted on at most ``samples_per_language`` distinct, untruncated texts, sampled
    by lowest hash, so neither duplicates nor row order affect the model. N-grams are hashed to
    ``2 ** feature_bits`` features, regardless of the number of languages.
    """
    labelled = docs.select(F.col("lang").cast("string"), text_or_empty())
    labelled = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    labelled = labelled.withColumn("draw", F.shiftrightunsigned(F.xxhash64("text"), 1))
    cutoffs = _compute_sampling_cutoffs(labelled, samples_per_language)
    sample = join_lookup(labelled, cutoffs, ["lang"]).filter(
        F.col("draw") <= F.col("cutoff")
    )
    vectors = materialize(
        _vectorize_texts(sample.dropDuplicates(["lang", "draw"]), feature_bits)
    )
    idf = _compute_idf(vectors, feature_bits)

    def fit_centroids(group: pa.Table) -> pa.Table:
        return _fit_spherical_kmeans(group.sort_by("draw"), idf, centroids_per_language)

    schema = "lang string, spread double, features array<int>, weights array<float>"
    return LanguageModel(
        idf, materialize(vectors.groupBy("lang").applyInArrow(fit_centroids, schema))
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_cosine: float = 0.5
) -> DataFrame:
    """Add or replace ``lang_pred``, its cosine similarity ``score`` and a ``rejected`` flag.

    Predictions use only ``text``, without truncation. A text is rejected if its score is below
    ``min_cosine``, a threshold that is relaxed for short texts; ``lang_pred`` is still the nearest
    language. Null texts, texts without letters and all texts under an empty model are labelled
    ``und`` with score 0 and rejected. Ties are broken by language, in code point order. Each text
    is loaded into memory in full, with working arrays of about 65 times its size. All rows are
    preserved, including duplicates.

    If the centroids exceed the broadcast budget, they are split into chunks and the documents are
    scored in one pass per chunk, with the same result.
    """
    best = F.col("best")
    scored = docs.select(
        row_struct(), F.lit(None).cast(_PREDICTION_SCHEMA).alias("best")
    )
    for chunk_index, chunk in enumerate(_split_centroids(model.centroids)):
        scored = materialize(scored) if chunk_index else scored
        scored = scored.withColumn(
            "best",
            F.least(best, _find_nearest_centroid(docs.sparkSession, chunk, model)),
        )
    prediction_cols = {
        "lang_pred": F.coalesce(best["lang"], F.lit(UNDETERMINED)),
        "score": coalesce_zero(best["cosine"]),
        "rejected": F.coalesce(best["adjusted"] < min_cosine, F.lit(True)),
    }
    input_cols = {
        name: F.col("row")[name]
        for name in docs.columns
        if name.lower() not in prediction_cols
    }
    return scored.select(
        *(column.alias(name) for name, column in (input_cols | prediction_cols).items())
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_cosine: float = 0.5
) -> DataFrame:
    """Drop the rows that :func:`identify_languages` rejects, leaving the columns unchanged."""
    predictions = identify_languages(
        docs.select(row_struct(), "text"), model, min_cosine
    )
    return predictions.filter(~F.col("rejected")).select("row.*")


def _split_centroids(centroids: DataFrame) -> Iterator[pa.Table]:
    """Split the centroids, sorted by language, into chunks for broadcasting.

    A chunk exceeds the broadcast budget by at most one centroid.
    """
    row_bytes = _BYTES_PER_WEIGHT * F.size("weights")
    budget = get_broadcast_budget(centroids.sparkSession)
    total_bytes = centroids.agg(coalesce_zero(F.sum(row_bytes))).first()[0]
    chunks = [centroids]
    if total_bytes > budget:
        with_offsets = materialize(
            with_exclusive_prefix_sum(centroids, "offset", row_bytes, ["lang"])
        )
        offset = F.col("offset")
        starts = range(0, total_bytes, budget)
        chunks = [
            with_offsets.filter(offset.between(start, start + budget - 1))
            for start in starts
        ]
    return (table.sort_by("lang") for chunk in chunks if len(table := chunk.toArrow()))


def _find_nearest_centroid(
    spark: SparkSession, chunk: pa.Table, model: LanguageModel
) -> Column:
    get_centroids = cache_per_worker(
        spark, (chunk, model.idf), lambda payload: Centroids(*payload)
    )

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def find_nearest(texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"text": texts})], **_BATCH_LIMITS)
        return pa.concat_arrays(
            [get_centroids().nearest(batch["text"]) for batch in batches]
        )

    return find_nearest(F.coalesce(F.col("row.text").cast("string"), F.lit("")))


def _compute_sampling_cutoffs(labelled: DataFrame, n_samples: int) -> DataFrame:
    """Compute a per-language hash ``cutoff`` that selects close to ``n_samples`` distinct texts.

    Uses a log-scale histogram with eight bins per power of two to avoid sorting a language's rows.
    """
    cumulative_window = Window.partitionBy("lang").orderBy("bin")
    return (
        labelled.select("lang", "draw")
        .distinct()
        .groupBy("lang", F.floor(8 * F.log2(F.col("draw") + 1.0)).alias("bin"))
        .agg(
            F.count("*").alias("size"),
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
        )
        .withColumn("fits", F.sum("size").over(cumulative_window) <= n_samples)
        .groupBy("lang")
        .agg(
            F.coalesce(F.max(F.when(F.col("fits"), F.col("high"))), F.min("low")).alias(
                "cutoff"
            )
        )
    )


def _vectorize_texts(sample: DataFrame, feature_bits: int) -> DataFrame:
    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, **_BATCH_LIMITS):
            features, counts = count_ngrams(batch["text"], feature_bits)
            rows, columns = np.nonzero(counts)
            offsets = lengths_to_offsets(np.count_nonzero(counts, axis=1))
            yield (
                batch.select(["lang", "draw"])
                .append_column(
                    "features",
                    to_list_array(features[columns].astype(np.int32), offsets),
                )
                .append_column("counts", to_list_array(counts[rows, columns], offsets))
                .filter(np.diff(offsets) > 0)
            )

    schema = "lang string, draw long, features array<int>, counts array<long>"
    return sample.mapInArrow(vectorize_batches, schema)


def _compute_idf(vectors: DataFrame, feature_bits: int) -> np.ndarray:
    feature_counts = (
        vectors.select(F.explode("features").alias("feature"))
        .groupBy("feature")
        .count()
    )
    features, counts = (
        column.to_numpy() for column in feature_counts.toArrow().columns
    )
    doc_frequencies = np.bincount(features, counts, minlength=1 << feature_bits)
    return (1 + np.log((1 + vectors.count()) / (1 + doc_frequencies))).astype(
        np.float32
    )


def _fit_spherical_kmeans(
    sample: pa.Table, idf: np.ndarray, n_clusters: int
) -> pa.Table:
    """Run spherical k-means on one language's sample until total cosine similarity converges."""
    (features, offsets), (counts, _) = flat_lists(sample["features"]), flat_lists(
        sample["counts"]
    )
    features, counts, doc_indices = (
        features.to_numpy(),
        counts.to_numpy(),
        offsets_to_parent_indices(offsets),
    )
    weights = counts * idf[features]
    weights /= np.sqrt(np.bincount(doc_indices, weights**2))[doc_indices]
    assignments = np.arange(len(sample)) % n_clusters
    total_cosine = 0.0
    while True:
        cluster_ids, assignments = np.unique(assignments, return_inverse=True)
        sums = np.bincount(
            assignments[doc_indices] * len(idf) + features,
            weights,
            len(cluster_ids) * len(idf),
        )
        centroids = sums.reshape(len(cluster_ids), len(idf))
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
        cosines = np.array(
            [
                np.bincount(doc_indices, weights * centroid[features])
                for centroid in centroids
            ]
        )
        assignments = cosines.argmax(axis=0)
        max_cosines = cosines.max(axis=0)
        if max_cosines.sum() <= total_cosine * (1 + 1e-5):
            break
        total_cosine = max_cosines.sum()
    spread = max(
        np.median(np.bincount(doc_indices, counts) * (max_cosines**-2 - 1)), 0.0
    )
    nonzero_indices = np.nonzero(centroids)
    centroid_offsets = lengths_to_offsets(np.count_nonzero(centroids, axis=1))
    return pa.table(
        {
            "lang": pa.repeat(sample["lang"][0], len(cluster_ids)),
            "spread": np.full(len(cluster_ids), spread),
            "features": to_list_array(
                nonzero_indices[1].astype(np.int32), centroid_offsets
            ),
            "weights": to_list_array(
                centroids[nonzero_indices].astype(np.float32), centroid_offsets
            ),
        }
    )
