"""Tests for hard negative mining against brute-force Python scoring of every anchor-row pair."""

import math
import random
from operator import mul

import numpy as np
import pytest
from pyspark.sql import functions as F

from firmpanel.llm.hard_negatives import Mining, mine_hard_negatives
from firmpanel.llm.threshold_join import (
    LabelConstraint,
    Vectors,
    ScoreWindows,
    find_candidate_pairs,
    find_top_k_in_windows,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpus import table

CONFLICTING_COLUMN_NAMES = (
    "vector is_anchor pool task place rank score window windows anchor_id".split()
)


def brute_force_hard_negatives(rows, anchor_stride):
    quantized = [
        (vec_id, [math.floor(256 * x) for x in embedding], label)
        for vec_id, embedding, label in rows
    ]
    for anchor_id, anchor_vec, anchor_label in (
        row for row in quantized if row[0] % anchor_stride == 0
    ):
        scored = sorted(
            (-sum(map(mul, anchor_vec, vec)), vec_id, label)
            for vec_id, vec, label in quantized
        )
        ranked = [
            (vec_id, -score, label == anchor_label)
            for score, vec_id, label in scored
            if vec_id != anchor_id
        ]
        negatives = [row for row in ranked if not row[2]]
        for positive_id, positive_score, _ in [row for row in ranked if row[2]][:5]:
            in_window = [
                row
                for row in negatives
                if 50 * positive_score <= 100 * row[1] <= 95 * positive_score
            ]
            for rank, (negative_id, negative_score, _) in enumerate(in_window[:3], 1):
                yield anchor_id, positive_id, rank, negative_id, positive_score, negative_score


def run_mining(spark, rows, anchor_stride, config=Mining()):
    vectors_df = table(spark, rows, "vec_id long, embedding array<double>, label int")
    vectors_df = vectors_df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    ).repartition(3)
    return mine_hard_negatives(vectors_df, F.col("vec_id") % anchor_stride == 0, config)


def test_vectors_with_widely_varying_norms(spark):
    rng = random.Random(0)
    rows = [
        (n, [rng.gauss(0, 0.1 + n % 7) / (1 + dim) for dim in range(13)], n % 6)
        for n in range(-100, 400)
    ]
    expected = list(brute_force_hard_negatives(rows, 5))
    assert len(expected) > 1000
    assert_rows_equal(run_mining(spark, rows, 5), expected)


def test_ties_and_skewed_vectors_and_labels_with_small_blocks(spark, tight_broadcasts):
    rng = random.Random(1)

    def random_vector():
        return (
            [1 / 128] * 3
            if rng.random() < 0.4
            else [rng.randint(-2, 3) / 256 for _ in "xyz"]
        )

    rows = [
        (n, random_vector(), rng.choice([0, 0, 1, 2, 100 + n % 40])) for n in range(600)
    ]
    assert_rows_equal(
        run_mining(spark, rows, 4, Mining(block_values=600)),
        brute_force_hard_negatives(rows, 4),
    )


def test_score_window_bounds_are_inclusive(spark):
    scores = {1: 1000, 2: 951, 3: 950, 4: 500, 5: 499}
    rows = [
        (0, [1 / 256], 0),
        *((n, [score / 256], int(n > 1)) for n, score in scores.items()),
    ]
    assert_rows_equal(
        run_mining(spark, rows, 50), [(0, 1, 1, 3, 1000, 950), (0, 1, 2, 4, 1000, 500)]
    )


def test_edge_case_rows(spark):
    valid_rows = [
        (0, [1.0, 0.0], 0),
        (1, [1.0], 0),
        (2, [-1.0, 0.5], 0),
        (3, [0.0, 0.0], 0),
        (4, [], 1),
        (5, [0.75, 3.0, 2.0], 1),
        (6, [-0.75, 0.0], 1),
        (9, [0.6, 2_000_000.3], 2),
        (10, [0.0, 3_000_000.7], 2),
        (11, [0.1, 2_500_000.1], 3),
    ]
    invalid_rows = [
        (None, [0.8], 1),
        (12, None, 1),
        (15, [0.8], None),
        (18, [0.8, None], 1),
    ]
    invalid_rows += [
        (21 + n, [0.8, x], 1) for n, x in enumerate([math.nan, -math.inf, 1e300])
    ]
    duplicate_id_rows = [*valid_rows[:3], (5, [0.9], 7)]
    expected = list(brute_force_hard_negatives(valid_rows, 3))
    assert (0, 3, 1, 4, 0, 0) in expected and max(row[-1] for row in expected) > 1 << 53
    assert_rows_equal(
        run_mining(spark, valid_rows + invalid_rows + duplicate_id_rows, 3), expected
    )


@pytest.mark.parametrize("rows", [[], [(0, [], 0), (1, [], 0), (2, [], 1)]])
def test_empty_table_and_empty_vectors(spark, rows):
    assert_rows_equal(run_mining(spark, rows, 50), brute_force_hard_negatives(rows, 50))


def test_bounds_prune_most_pairs_without_false_negatives():
    matrix = np.random.default_rng(0).normal(0, 32, (2000, 64)).astype(np.int64)
    scores = matrix[:50] @ matrix.T
    thresholds = np.sort(scores)[np.arange(50), -np.arange(1, 51)]
    candidates = set(
        zip(
            *find_candidate_pairs(
                Vectors.of(matrix[:50]), thresholds, Vectors.of(matrix)
            )
        )
    )
    assert set(zip(*np.nonzero(scores >= thresholds[:, None]))) <= candidates
    assert len(candidates) < 0.1 * scores.size


def test_lowers_thresholds_until_top_k_is_found_far_below_upper_bound():
    anchors = Vectors.of(np.array([[100, 0]]))
    candidates = Vectors.of(np.array([[1, 900], [2, 0], [0, 1]]))
    constraint = LabelConstraint(np.zeros(1), np.zeros(3), same=True)
    windows = ScoreWindows(*np.array([[0], [0], [10**9]]))
    assert find_top_k_in_windows(
        anchors, candidates, constraint, windows, 2
    ).T.tolist() == [[0, 1, 200], [0, 0, 100]]


def test_rejects_inverted_score_window():
    with pytest.raises(ValueError, match="must rise"):
        Mining(min_percent=96)
