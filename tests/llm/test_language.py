"""Tests for language identification: held-out accuracy, rejection and edge cases."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from firmpanel.llm.centroids import count_ngrams
from firmpanel.llm.language import (
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from firmpanel.llm.queries import predicted_languages, read_documents
from firmpanel.operators.joins import BROADCAST_SETTING
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpus import documents, make_edge_case_rows
from tests.settings import sql_settings

# Synthetic languages. The last two syllable sets are the same language in two scripts.
SYLLABLES = [
    ("aa", "th er on an re he in ed nd ha"),
    ("bb", "en er ch ei te ie ge un sch be"),
    ("cc", "ko ra mi ja vo li na še du či"),
    ("cc", "ко ра ми ја во ли на ше ду чи"),
]


def generate_language_text(syllables, seed, n_words):
    rng = random.Random(seed)
    words = (
        rng.choices(syllables.split(), k=rng.randint(1, 4)) for _ in range(n_words)
    )
    return " ".join(map("".join, words))


def labelled(seeds, n_words):
    return [
        (
            n,
            generate_language_text(SYLLABLES[n % 4][1], n, n_words),
            SYLLABLES[n % 4][0],
        )
        for n in seeds
    ]


@pytest.fixture(scope="module")
def training(spark):
    invalid_rows = [
        (-1, None, "dd"),
        (-2, "12 34", "dd"),
        (-3, "unlabelled words", None),
    ]
    return documents(spark, labelled(range(200), 80) + invalid_rows, "lang string")


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training, samples_per_language=40)


@pytest.mark.parametrize("n_words", [6, 100, 5000])
def test_identifies_and_accepts_held_out_texts_of_any_length(spark, model, n_words):
    rows = labelled(range(1000, 1020), n_words)
    predictions_df = identify_languages(
        documents(spark, [row[:2] for row in rows]), model
    )
    expected = [(doc_id, lang, False) for doc_id, _, lang in rows]
    assert_rows_equal(
        predictions_df.select("doc_id", "lang_pred", "rejected"), expected
    )


def test_fits_separate_centroid_per_script(spark, model):
    predictions_df = identify_languages(
        documents(spark, labelled([2, 3], 2000), "lang string"), model
    )
    assert all(row.score > 0.9 for row in predictions_df.collect())


def test_rejects_unknown_languages(spark, model):
    syllable_sets = enumerate(
        ["λο γα με τι σου", "xu qi zy wop fy", SYLLABLES[0][1]], 1
    )
    docs_df = documents(
        spark,
        [
            (n, generate_language_text(syllables, n, 60))
            for n, syllables in syllable_sets
        ],
    )
    identified_df = drop_unidentified(docs_df, model)
    assert identified_df.columns == docs_df.columns
    assert_rows_equal(identified_df.select("doc_id", "score"), [(3, "extra")])


def test_edge_case_rows(spark, model):
    rows = [*make_edge_case_rows(), (1, "12 + 3 ½ 😀")]
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in ("aa", "bb", "cc") and 0 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0.0, True)


def test_model_is_invariant_to_duplicates_and_partitioning(training, model):
    refit_model = fit_language_model(
        training.union(training).repartition(5), samples_per_language=40
    )
    assert np.array_equal(refit_model.idf, model.idf)
    assert sorted(collect_rows(refit_model.centroids)) == sorted(
        collect_rows(model.centroids)
    )


def test_counts_ngrams_independently_for_each_text_in_batch():
    texts = ["Ab, ab!", "", "12", "x", "Še ДУ 漢字", " the  then "]
    for text, counts in zip(texts, count_ngrams(pa.array(texts), 22)[1]):
        normalized = re.sub(r"[\W\d]+", " ", f" {text.lower()} ")
        expected = Counter(
            normalized[i : i + n]
            for n in (2, 3)
            for i in range(len(normalized) - n + 1)
        )
        assert sorted(counts[counts > 0]) == sorted(expected.values())


@pytest.mark.parametrize(
    "budget", ["67108864", "6000"], ids=["whole model", "in parts"]
)
def test_predictions_match_brute_force_cosine_similarity(spark, model, budget):
    centroid_rows = sorted(model.centroids.collect())
    centroids = [dict(zip(row.features, row.weights)) for row in centroid_rows]

    def predict(text):
        features, (counts,) = count_ngrams(pa.array([text]), 17)
        tfidf = {
            feature: n * float(model.idf[feature])
            for feature, n in zip(features, counts)
        }
        dot_products = [
            sum(x * centroid.get(feature, 0) for feature, x in tfidf.items())
            for centroid in centroids
        ]
        return centroid_rows[np.argmax(dot_products)].lang, float(
            max(dot_products) / math.hypot(*tfidf.values())
        )

    rows = [
        (
            n,
            generate_language_text(
                " ".join(s for _, s in SYLLABLES[n % 3 :]), n, 1 + n
            ),
        )
        for n in range(100)
    ]
    with sql_settings(spark, {BROADCAST_SETTING: budget}):
        predictions_df = identify_languages(documents(spark, rows), model)
    assert_rows_equal(
        predictions_df.select("doc_id", "lang_pred", "score"),
        [(n, *predict(t)) for n, t in rows],
    )


def test_feature_count_is_independent_of_language_count(spark, model):
    def make_text(lang_index, seed):
        return generate_language_text(
            " ".join(chr(0x4E00 + 5 * lang_index + n) for n in range(5)), seed, 30
        )

    rows = [(n, make_text(n, 0), str(n)) for n in range(200)]
    large_model = fit_language_model(documents(spark, rows, "lang string"))
    assert len(large_model.idf) == len(model.idf) == 1 << 17
    predictions_df = identify_languages(
        documents(spark, [(n, make_text(n, 1)) for n in range(200)]), large_model
    )
    assert_rows_equal(
        predictions_df.select("doc_id", "lang_pred"), [(n, str(n)) for n in range(200)]
    )


def test_breaks_ties_by_language_code_point_order(spark):
    docs_df = documents(
        spark, [(1, "same words", lang) for lang in ("é", "b", "Z")], "lang string"
    )
    predictions_df = identify_languages(
        documents(spark, [(1, "words"), (2, "λόγος")]), fit_language_model(docs_df)
    )
    assert_rows_equal(predictions_df.select("lang_pred"), [("Z",), ("Z",)])


def test_empty_tables(spark, model):
    assert identify_languages(documents(spark, []), model).count() == 0
    empty_model = fit_language_model(documents(spark, [], "lang string"))
    predictions_df = identify_languages(documents(spark, [(1, "words")]), empty_model)
    assert_rows_equal(
        predictions_df.select("lang_pred", "score", "rejected"), [("und", 0.0, True)]
    )


def test_held_out_accuracy_on_sample_corpus(spark, sample_tables):
    predictions_df = predicted_languages(spark, sample_tables).filter("held_out")
    accuracy, rejection_rate = (
        predictions_df.join(read_documents(spark, sample_tables), "doc_id")
        .agg(F.avg(F.expr("int(lang_pred = lang)")), F.avg(F.expr("int(rejected)")))
        .first()
    )
    assert accuracy > 0.95 and rejection_rate < 0.08
