"""Tests for the quality classifier: features, gradient, and accuracy on held-out documents."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from firmpanel.llm.quality_classifier import (
    QualityModel,
    Training,
    sgd_step,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from firmpanel.llm.queries import quality_scores, read_labels
from firmpanel.llm.subwords import SubwordConfig
from firmpanel.llm.tables import WORD_PATTERN
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, table


def make_labeled_rows(doc_ids):
    """Yield labeled synthetic texts, corrupting those with even IDs in one of three ways."""
    for doc_id in doc_ids:
        text = generate_text(doc_id, 40 + doc_id % 50)
        corrupted_texts = [
            text.upper(),
            text.replace(" ", "## "),
            f"{generate_text(doc_id, 3)} " * 20,
        ]
        yield doc_id, text if doc_id % 2 else corrupted_texts[doc_id % 3], doc_id % 2


def make_training_dfs(spark, rows):
    labels_df = table(
        spark, [(row[0], row[2]) for row in rows], "doc_id long, quality int"
    )
    return documents(spark, [row[:2] for row in rows]), labels_df


def reference_forward_pass(model, text):
    """Return the probability of label 1 using mean pooling, the output layer and softmax."""
    buckets = np.concatenate(
        [bucket_ids for bucket_ids, _ in model.subwords.buckets(pa.array([text or ""]))]
    )
    mean_embedding = model.embeddings[buckets].sum(axis=0, dtype=float) / max(
        len(buckets), 1
    )
    exp_logits = np.exp(model.output @ mean_embedding + model.bias)
    return float(exp_logits[1] / exp_logits.sum())


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality_model(
        *make_training_dfs(spark, list(make_labeled_rows(range(400))))
    )


def test_ngram_bags_do_not_cross_document_boundaries():
    def count_ngrams(text):
        words = re.findall(WORD_PATTERN, text)
        ngram_counts = Counter()
        for width in (1, 2):
            word_ngrams = list(zip(*(words[shift:] for shift in range(width))))
            ngram_counts.update(
                [*word_ngrams, *[width] * (len(word_ngrams) - len(set(word_ngrams)))]
            )
        for word in (f" {word} " for word in words):
            ngram_counts.update(
                word[i : i + n] for n in (3, 4, 5) for i in range(len(word) - n + 1)
            )
        return ngram_counts

    texts = [
        "a b a b",
        "",
        "Straße\t漢字😀\n\nstraße,",
        " \r",
        "x",
        "a b",
        generate_text(1, 20),
    ]
    subwords = SubwordConfig(bucket_bits=24)
    buckets_by_text = {}
    for text, (buckets, frequencies) in zip(
        texts, subwords.bags(pa.array(texts)), strict=True
    ):
        ngram_counts, buckets_by_text[text] = count_ngrams(text), set(buckets)
        assert sorted(frequencies * ngram_counts.total()) == pytest.approx(
            sorted(ngram_counts.values())
        )
    assert buckets_by_text["a b"] < buckets_by_text["a b a b"]


def test_sgd_step_matches_numerical_gradient():
    subwords = SubwordConfig(bucket_bits=8)
    text = "one two two"
    learning_rate = 1e-3
    weights = np.random.default_rng(0).normal(size=2 + 258 * 3)
    buckets, frequencies = next(subwords.bags(pa.array([text])))
    updated_model = QualityModel(subwords, 3, weights.copy())
    sgd_step(updated_model, buckets, frequencies, 1, learning_rate)

    def compute_loss(params):
        return -np.log(reference_forward_pass(QualityModel(subwords, 3, params), text))

    deltas = 1e-6 * np.eye(len(weights))
    gradient = (
        np.array(
            [
                compute_loss(weights + delta) - compute_loss(weights - delta)
                for delta in deltas
            ]
        )
        / 2e-6
    )
    QualityModel(subwords, 3, gradient).embeddings[:] /= frequencies @ frequencies
    assert (weights - updated_model.weights) / learning_rate == pytest.approx(
        gradient, abs=1e-5
    )


def test_classifies_unseen_documents(spark, model):
    rows = list(make_labeled_rows(range(1000, 1200)))
    docs_df = make_training_dfs(spark, rows)[0]
    filtered_df = drop_low_quality(docs_df, model, 0.5)
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(
        filtered_df.select("doc_id", "score"),
        [(row[0], "extra") for row in rows if row[2]],
    )


def test_small_imbalanced_training_set_gives_confident_scores(spark):
    imbalanced_rows = [
        row for row in make_labeled_rows(range(60)) if row[2] or row[0] < 12
    ]
    fitted_model = fit_quality_model(*make_training_dfs(spark, imbalanced_rows))
    assert all(
        abs(reference_forward_pass(fitted_model, text) - label) < 0.3
        for _, text, label in imbalanced_rows
    )


def test_edge_case_scores_match_reference(spark, model):
    rng = random.Random(0)
    mixed_rows = [
        (n, " ".join(rng.choices([generate_text(n, 5), "NO##"], k=n % 9)))
        for n in range(30)
    ]
    rows = mixed_rows + make_edge_case_rows()
    scores_df = score_quality(documents(spark, rows), model).select(
        "doc_id", "text", "score"
    )
    assert_rows_equal(
        scores_df,
        [(*row, reference_forward_pass(model, row[1])) for row in rows],
        tolerance=1e-5,
    )


def test_duplicates_invalid_labels_and_partitioning_do_not_change_the_model(
    spark, model
):
    rows = list(make_labeled_rows(range(400)))
    duplicate_rows = [(row[0] + 5000, *row[1:]) for row in rows[:50]]
    invalid_rows = [
        (None, generate_text(1, 9), 0),
        (7000, generate_text(2, 9), None),
        (7001, generate_text(3, 9), 2),
    ]
    docs_df, labels_df = make_training_dfs(
        spark, invalid_rows + rows[::-1] + duplicate_rows + rows[:9]
    )
    orphan_label_df = table(spark, [(8000, 1)], "doc_id long, quality int")
    retrained_model = fit_quality_model(
        docs_df.repartition(7), labels_df.union(orphan_label_df)
    )
    assert np.array_equal(retrained_model.weights, model.weights)


def test_training_respects_max_examples(spark):
    rows = [(n, chr(0x4E00 + n), 1) for n in range(300)]
    fitted_model = fit_quality_model(
        *make_training_dfs(spark, rows), Training(max_examples=9, n_epochs=1)
    )
    assert (
        sum(
            reference_forward_pass(fitted_model, row[1])
            != reference_forward_pass(fitted_model, "")
            for row in rows
        )
        == 9
    )


def test_empty_tables_and_labeled_empty_texts(spark, model):
    assert score_quality(documents(spark, []), model).count() == 0
    single_epoch_config = Training(n_epochs=1)
    assert (
        reference_forward_pass(
            fit_quality_model(*make_training_dfs(spark, []), single_epoch_config),
            "any words",
        )
        == 0.5
    )
    blank_text_model = fit_quality_model(
        *make_training_dfs(spark, [(1, None, 0), (2, " ", 0)]), single_epoch_config
    )
    assert reference_forward_pass(blank_text_model, "") < 0.5


def test_held_out_recall_on_sample_corpus(spark, large_tables):
    scores_df = quality_scores(spark, large_tables).filter("held_out")
    labeled_df = scores_df.join(read_labels(spark, large_tables), "doc_id")
    accuracy = F.avg((F.col("predicted") == F.col("quality")).cast("int"))
    recall = dict(labeled_df.groupBy("quality").agg(accuracy).collect())
    assert recall[0] > 0.9 and recall[1] > 0.98


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    def compute_scores(dir_name, rows):
        for df, table_name in zip(
            make_training_dfs(spark, rows), ["documents", "labels"]
        ):
            df.write.parquet(str(tmp_path / dir_name / f"{table_name}.parquet"))
        return sorted(collect_rows(quality_scores(spark, str(tmp_path / dir_name))))

    rows = list(make_labeled_rows(range(60)))
    held_out_mask = [zlib.crc32(str(row[0]).encode()) % 5 == 0 for row in rows]
    baseline_scores = compute_scores("true", rows)
    assert [row[1] for row in baseline_scores] == held_out_mask
    assert all(
        predicted == (score >= 0.3) for _, _, score, predicted in baseline_scores
    )
    flipped_rows = [
        (*row[:2], row[2] ^ is_held_out)
        for row, is_held_out in zip(rows, held_out_mask)
    ]
    assert compute_scores("flipped", flipped_rows) == baseline_scores
