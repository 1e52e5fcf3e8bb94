"""Tests for spelling variants against an all-pairs Python reference. Misspellings are synthetic."""

import random
from collections import Counter
from itertools import combinations, product
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from firmpanel.llm.arrays import lengths_to_offsets
from firmpanel.llm.automata import build_minimal_acceptor, find_one_edit_pairs
from firmpanel.llm.spelling import (
    Variants,
    partition_vocabulary,
    find_spelling_variants,
    extract_word_occurrences,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpus import documents, table

WORD_LISTS = st.lists(
    st.sets(st.text("ab\0😀", max_size=4), min_size=1, max_size=30).map(sorted),
    min_size=1,
    max_size=4,
)


def are_one_edit_apart(a, b):
    prefix_len = len(commonprefix([a, b]))
    return a != b and any(
        a[prefix_len + i :] == b[prefix_len + j :] for i, j in [(1, 1), (1, 0), (0, 1)]
    )


def brute_force_corrections(counts, min_length=5):
    counts = {
        word: n for word, n in counts.items() if n >= 3 and len(word) >= min_length
    }
    neighbors = {
        word: [other for other in counts if are_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbor = {
        word: min(candidates, key=lambda w: (-counts[w], w))
        for word, candidates in neighbors.items()
        if candidates
    }
    corrections = {
        word: other
        for word, other in top_neighbor.items()
        if counts[other] >= 2 * counts[word]
    }
    for word, n in counts.items():
        root = word
        while root in corrections:
            root = corrections[root]
        yield word, corrections.get(word), root, n, len(neighbors[word]), counts.get(
            corrections.get(word)
        )


def make_words_df(spark, counts):
    return table(spark, [(word,) for word in Counter(counts).elements()], "word string")


def build_acceptor(word_lists):
    words = [word for word_list in word_lists for word in word_list]
    return words, build_minimal_acceptor(
        pa.array(words), lengths_to_offsets(np.array([*map(len, word_lists)]))[:-1]
    )


@settings(deadline=None)
@given(WORD_LISTS)
def test_acceptor_has_one_state_per_suffix_set(word_lists):
    suffix_sets = {
        frozenset(other[i:] for other in word_list if other.startswith(word[:i]))
        for word_list in word_lists
        for word in word_list
        for i in range(len(word) + 1)
    }
    assert len(build_acceptor(word_lists)[1].degrees) == len(suffix_sets) + 1


@settings(deadline=None)
@given(WORD_LISTS)
def test_finds_each_one_edit_pair_within_a_list_exactly_once(word_lists):
    words, acceptor = build_acceptor(word_lists)
    list_ids = [
        list_id for list_id, word_list in enumerate(word_lists) for _ in word_list
    ]
    expected = [
        (a, b, len(commonprefix([words[a], words[b]])))
        for a, b in combinations(range(len(words)), 2)
        if list_ids[a] == list_ids[b] and are_one_edit_apart(words[a], words[b])
    ]
    actual = find_one_edit_pairs(acceptor).T.tolist()
    assert (
        sorted((*sorted(pair), edit_position) for *pair, edit_position in actual)
        == expected
    )
    assert all(len(words[left]) >= len(words[right]) for left, right, _ in actual)


@pytest.mark.parametrize(("min_length", "partition_words"), [(5, 20_000), (1, 12)])
def test_dense_vocabulary_matches_brute_force_at_any_partition_size(
    spark, min_length, partition_words
):
    rng = random.Random(0)
    words = ("".join(rng.choices("abé", k=rng.randint(1, 7))) for _ in range(1500))
    counts = {word: rng.choice([2, 3, 3, 4, 6, 6, 12, 25, 50]) for word in words}
    expected = list(brute_force_corrections(counts, min_length))
    assert (
        sum(correction not in (None, root) for _, correction, root, *_ in expected) > 30
    )
    config = Variants(min_length, partition_words=partition_words)
    assert_rows_equal(
        find_spelling_variants(make_words_df(spark, counts), config), expected
    )


def test_shared_prefix_and_suffix_do_not_skew_partitions(spark):
    rows = [
        (f"commonbeginning{''.join(infix)}end", 3)
        for infix in product("abcde", repeat=5)
    ]
    partitioned_df = partition_vocabulary(
        table(spark, rows, "word string, n long"), Variants(partition_words=100)
    )
    assert (
        partitioned_df.groupBy("partition").count().agg(F.max("count")).first()[0]
        <= 100
    )


def test_resolves_corrections_ties_and_chains_from_documents(spark):
    counts = {
        "Colour": 24,
        "COLOR": 12,
        "colon": 12,
        "coloz": 6,
        "kolóz": 3,
        "koloz": 3,
    }
    counts["clour"] = 2
    rows = list(enumerate(f"{word}, 1" for word in Counter(counts).elements()))
    assert_rows_equal(
        find_spelling_variants(extract_word_occurrences(documents(spark, rows))),
        [
            ("colour", None, "colour", 24, 1, None),
            ("color", "colour", "colour", 12, 3, 24),
            ("colon", None, "colon", 12, 2, None),
            ("coloz", "colon", "colon", 6, 3, 12),
            ("koloz", "coloz", "colon", 3, 2, 6),
            ("kolóz", None, "kolóz", 3, 1, None),
        ],
    )


def test_word_extraction_lowercases_only_ascii_and_keeps_null_ids_and_duplicates(spark):
    rows = [(1, "ÉCOLE×Ÿz_Ab"), (2, None), (3, ""), (None, "Twice"), (None, "Twice")]
    expected = [(1, "École×"), (1, "z"), (1, "ab"), (None, "twice"), (None, "twice")]
    assert_rows_equal(extract_word_occurrences(documents(spark, rows)), expected)


def test_very_long_null_and_empty_words(spark):
    counts = {
        "z" * 3000: 8,
        "z" * 2999: 3,
        "z" * 1500 + "y" + "z" * 1499: 4,
        "q" * 50_000: 3,
    }
    variants_df = find_spelling_variants(
        make_words_df(spark, counts | {None: 5, "": 3})
    )
    assert_rows_equal(variants_df, brute_force_corrections(counts))


def test_empty_table(spark):
    assert (
        find_spelling_variants(extract_word_occurrences(documents(spark, []))).count()
        == 0
    )
