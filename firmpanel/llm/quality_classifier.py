"""A fastText-style quality classifier using supervised subword embeddings (Joulin et al., 2017).

A document is represented by the mean embedding of its hashed word and character n-grams, which a
softmax layer maps to probabilities of good and bad. The embeddings and output layer are trained
jointly with stochastic gradient descent (SGD). In each epoch, parallel tasks train on one shard of
the examples each, and their weights are averaged (McDonald et al., 2010).

Only model weights are collected to the driver or broadcast, and their size depends only on the
hyperparameters.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmpanel.llm.arrays import flat_lists, split_batches
from firmpanel.llm.subwords import SubwordConfig
from firmpanel.llm.tables import doc_id, row_struct, text_or_empty
from firmpanel.operators.joins import broadcast_if_small
from firmpanel.sources.scratch import materialize

BAD, GOOD = LABELS = (0, 1)


@dataclass(frozen=True)
class Training:
    """Training hyperparameters. At most ``max_examples`` texts are used, without truncation.

    A model takes ``4 * dimensions`` bytes per bucket, 8 MiB in total by default. Training uses
    ``n_shards`` tasks regardless of cluster size, so the same examples always give the same model.

    Each epoch repeats a shard until it has run at least ``min_steps`` steps. With a single pass
    over a small training set, the model ranks texts well but its scores stay near the class prior.
    """

    max_examples: int = 20_000
    subwords: SubwordConfig = SubwordConfig()
    dimensions: int = 8
    n_epochs: int = 4
    min_steps: int = 500
    learning_rate: float = 0.2
    n_shards: int = 4
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """Model parameters stored in one flat ``weights`` array. The properties are views into it."""

    subwords: SubwordConfig
    dimensions: int
    weights: np.ndarray

    @property
    def bias(self) -> np.ndarray:
        """Output layer bias, one value per label."""
        return self.weights[: len(LABELS)]

    @property
    def output(self) -> np.ndarray:
        """Output layer weights, one row per label."""
        return self.weights[len(LABELS) :].reshape(-1, self.dimensions)[: len(LABELS)]

    @property
    def embeddings(self) -> np.ndarray:
        """Embedding matrix, one row per hash bucket."""
        return self.weights[len(LABELS) :].reshape(-1, self.dimensions)[len(LABELS) :]


class _TrainingExample(NamedTuple):
    shard: int
    progress: float
    label: int
    bag: tuple[np.ndarray, np.ndarray]


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, config: Training = Training()
) -> QualityModel:
    """Train on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``quality``).

    If there are more than ``max_examples`` labels, those with the lowest hashes are sampled. Null
    ids, other label values and labels without a matching document are dropped. If several texts
    share an id, the lexicographically smallest is used. Examples are deduplicated by text and
    label. Other columns, row order and partitioning do not affect the result. With no examples,
    every text scores 0.5.
    """
    examples = materialize(_build_training_examples(docs, labels, config))
    model = _init_model(config)
    for epoch in range(config.n_epochs):
        model = _train_epoch(model, examples, epoch, config)
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace ``score``, the predicted probability that the document is good.

    The score depends only on the full ``text``, so identical texts get the same score. Null, empty
    and blank texts have no n-grams and are scored by the bias alone. Even very long texts are
    loaded fully into memory, with working arrays of about 25 times their size. All rows are kept,
    and empty input yields empty output.
    """
    # The output layer is linear, so it can be applied per bucket before averaging.
    log_odds = docs.sparkSession.sparkContext.broadcast(
        model.embeddings @ (model.output[GOOD] - model.output[BAD])
    )
    subwords = model.subwords
    intercept = float(model.bias[GOOD] - model.bias[BAD])

    def predict_proba(texts: pa.Array) -> np.ndarray:
        log_odds_sums, ngram_counts = np.zeros((2, len(texts)))
        for buckets, offsets in subwords.buckets(texts):
            non_empty = np.flatnonzero(np.diff(offsets))
            ngram_log_odds = log_odds.value.take(buckets)
            log_odds_sums[non_empty] += np.add.reduceat(
                ngram_log_odds, offsets[non_empty], dtype=float
            )
            ngram_counts += np.diff(offsets)
        return np.exp(
            -np.logaddexp(0, -intercept - log_odds_sums / np.maximum(ngram_counts, 1))
        )

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"text": texts})], max_bytes=1 << 17)
        return pa.array(
            np.concatenate([[], *(predict_proba(batch["text"]) for batch in batches)])
        )

    return docs.withColumn("score", score(F.make_valid_utf8(text_or_empty())))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with their columns unchanged."""
    scored = score_quality(docs.select(row_struct(), "text"), model)
    return scored.filter(F.col("score") >= min_score).select("row.*")


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, config: Training
) -> DataFrame:
    """Return one epoch's shuffled examples by ``shard``, each with its ``progress`` through the epoch."""
    text_hash = F.xxhash64("text", F.lit(config.seed))
    shard_window = Window.partitionBy("shard")
    n_rounds = F.greatest(
        F.ceil(config.min_steps / F.count("*").over(shard_window)), F.lit(1)
    )
    step_index = (
        F.row_number().over(shard_window.orderBy("round", text_hash, "label")) - 1
    )
    return (
        docs.select(doc_id(), text_or_empty())
        .join(broadcast_if_small(_sample_labels(docs, labels, config)), "doc_id")
        .groupBy("doc_id", F.col("label").cast("int").alias("label"))
        .agg(F.make_valid_utf8(F.min("text")).alias("text"))
        .select(
            F.pmod(text_hash, F.lit(config.n_shards)).cast("int").alias("shard"),
            "label",
            "text",
        )
        .repartitionById(config.n_shards, F.col("shard"))
        .distinct()
        .withColumn("n_rounds", n_rounds)
        .withColumn("round", F.explode(F.sequence(F.lit(1), "n_rounds")))
        .select(
            "shard",
            (step_index / F.count("*").over(shard_window)).alias("progress"),
            "label",
            "text",
        )
        .sortWithinPartitions("shard", "progress")
    )


def _sample_labels(docs: DataFrame, labels: DataFrame, config: Training) -> DataFrame:
    """Return the valid labels with the lowest hashes, prefiltering to sort only about twice as many."""
    valid_labels = materialize(
        labels.select(doc_id(), F.col("quality").cast("double").alias("label"))
        .filter(F.col("label").isin(*LABELS))
        .distinct()
        .join(docs.select(doc_id()).distinct(), "doc_id", "left_semi")
    )
    id_hash = F.xxhash64("doc_id", F.lit(config.seed))
    sample_fraction = (2 * config.max_examples + 100) / max(valid_labels.count(), 1)
    candidates = valid_labels.filter(id_hash / 2.0**64 + 0.5 <= sample_fraction)
    return candidates.orderBy(id_hash, "label").limit(config.max_examples)


def _init_model(config: Training) -> QualityModel:
    """Initialize a model with zero embeddings, so n-grams unseen in training carry no signal."""
    n_vectors = len(LABELS) + (1 << config.subwords.bucket_bits)
    weights = np.zeros(len(LABELS) + n_vectors * config.dimensions, np.float32)
    model = QualityModel(config.subwords, config.dimensions, weights)
    stddev = config.dimensions**-0.5
    model.output[:] = np.random.default_rng(config.seed).normal(
        0, stddev, model.output.shape
    )
    return model


def _train_epoch(
    model: QualityModel, examples: DataFrame, epoch: int, config: Training
) -> QualityModel:
    """Train a copy of ``model`` on each shard for one epoch and return the averaged model."""
    initial_weights = examples.sparkSession.sparkContext.broadcast(model.weights)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, shard_examples in groupby(
            _read(batches, config.subwords), attrgetter("shard")
        ):
            local_model = QualityModel(
                config.subwords, config.dimensions, initial_weights.value.copy()
            )
            for example in shard_examples:
                lr_decay = 1 - (epoch + example.progress) / config.n_epochs
                sgd_step(
                    local_model,
                    *example.bag,
                    example.label,
                    config.learning_rate * lr_decay,
                )
            yield pa.record_batch({"shard": [shard], "weights": [local_model.weights]})

    shard_models = examples.mapInArrow(
        train_partition, "shard long, weights array<float>"
    ).toArrow()
    initial_weights.destroy()
    if not len(shard_models):
        return model
    weights = flat_lists(shard_models.sort_by("shard")["weights"])[0].to_numpy()
    return QualityModel(
        model.subwords, model.dimensions, weights.reshape(len(shard_models), -1).mean(0)
    )


def _read(
    batches: Iterable[pa.RecordBatch], subwords: SubwordConfig
) -> Iterator[_TrainingExample]:
    for batch in split_batches(batches, max_bytes=1 << 17):
        columns = (batch[name].to_pylist() for name in ("shard", "progress", "label"))
        yield from map(_TrainingExample, *columns, subwords.bags(batch["text"]))


def sgd_step(
    model: QualityModel,
    buckets: np.ndarray,
    frequencies: np.ndarray,
    label: int,
    learning_rate: float,
) -> None:
    """Update ``model`` in place with one SGD step on a single example's cross-entropy loss.

    The embedding update is divided by the sum of the squared relative ``frequencies``, so the
    step size of a document's mean embedding is independent of its number of n-grams.
    """
    vectors = model.embeddings.take(buckets, axis=0)
    mean_embedding = frequencies @ vectors
    logits = model.output @ mean_embedding + model.bias
    grad_logits = np.exp(logits - np.logaddexp.reduce(logits))
    grad_logits[label] -= 1
    if len(buckets):
        step_sizes = frequencies * (learning_rate / (frequencies @ frequencies))
        model.embeddings[buckets] = vectors - np.outer(
            step_sizes, grad_logits @ model.output
        )
    model.output[:] -= learning_rate * np.outer(grad_logits, mean_embedding)
    model.bias[:] -= learning_rate * grad_logits
