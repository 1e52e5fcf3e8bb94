"""Tests for resampling sources to target mixture weights."""

import math
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from firmpanel.llm.mixing import (
    Recipe,
    assign_round_robin_weights,
    mix_sources,
    plan_mix,
    compute_sampling_rates,
)
from firmpanel.llm.queries import read_documents, source_mix
from firmpanel.llm.tables import WORD_PATTERN
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpus import documents, make_edge_case_rows, table


def make_weights_df(spark, rows):
    return table(spark, rows, "source string, weight double")


def test_assigns_round_robin_weights_in_code_point_order_with_nulls_last(spark):
    sources = ["src10", "src2", None, "Z", "ａ", "😀", "", "src2"]
    weights_df = assign_round_robin_weights(
        table(spark, [(s,) for s in sources], "source string"), (1, 2, 3)
    )
    sorted_sources = ["", "Z", "src10", "src2", "ａ", "😀", None]
    assert_rows_equal(
        weights_df, zip(sorted_sources, [1.0, 2.0, 3.0, 1.0, 2.0, 3.0, 1.0])
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = [("a", 10), ("b", 100), ("c", 400), ("c", 490), ("d", 0), ("unweighted", 0)]
    weights_df = make_weights_df(spark, [(source, 1.0) for source in "abcd"])
    # Equal shares of 250 exceed the caps of a and d. The other two then get 485 each, which caps b too.
    assert_rows_equal(
        compute_sampling_rates(
            table(spark, sizes, "source string, size long"), weights_df
        ),
        [
            ("a", 10, 30.0, 3.0),
            ("b", 100, 300.0, 3.0),
            ("c", 890, 670.0, 670 / 890),
            ("d", 0, 0.0, 0.0),
            ("unweighted", 0, 0.0, 0.0),
        ],
    )


def test_unreachable_total_caps_every_weighted_source(spark):
    sizes_df = table(
        spark, [("a", 10), ("b", 20), ("c", 5)], "source string, size long"
    )
    rates_df = compute_sampling_rates(
        sizes_df,
        make_weights_df(spark, [("a", 1.0), ("b", 9.0)]),
        Recipe(total_share=5),
    )
    assert_rows_equal(
        rates_df.select("source", "target"), [("a", 30.0), ("b", 60.0), ("c", 0.0)]
    )


def test_copy_counts_match_sampling_rate_and_are_deterministic(spark, tight_broadcasts):
    rows = [
        (n, "w " * (1 + n % 9), ["hot", "hot", "hot", "b", None][n % 5])
        for n in range(6000)
    ]
    docs_df = documents(spark, rows, "source string")
    weights_df = make_weights_df(spark, [("hot", 1.0), ("b", 2.0), (None, 3.0)])
    plan_rows = plan_mix(docs_df, weights_df).collect()
    for source in ("hot", "b", None):
        source_rows = [row for row in plan_rows if row.source == source]
        assert {row.copies for row in source_rows} == {
            math.floor(source_rows[0].rate),
            math.ceil(source_rows[0].rate),
        }
        assert sum(row.size * row.copies for row in source_rows) == pytest.approx(
            source_rows[0].target, rel=0.08
        )

    def count_copies(df, config):
        return Counter(
            mix_sources(df, weights_df, config).toArrow()["doc_id"].to_pylist()
        )

    planned_copies = Counter({row.doc_id: row.copies for row in plan_rows})
    assert count_copies(docs_df.repartition(7), Recipe()) == planned_copies
    assert count_copies(docs_df, Recipe(seed=1)) != planned_copies


def test_samples_long_and_short_documents_at_same_rate(spark):
    rows = [
        (n, "w " * (50 if n % 21 else 2000), f"s{n // 21}") for n in range(300 * 21)
    ]
    docs_df = documents(spark, rows, "source string")
    plan_df = plan_mix(
        docs_df, assign_round_robin_weights(docs_df, (1,)), Recipe(total_share=0.3)
    )
    for _, sampled_fraction, n_docs in (
        plan_df.groupBy("size").agg(F.avg("copies"), F.count("*")).collect()
    ):
        assert sampled_fraction == pytest.approx(
            0.3, abs=3 * math.sqrt(0.3 * 0.7 / n_docs)
        )


def test_source_mix_matches_python_reference(spark, sample_tables):
    def hash_to_unit_interval(doc_id, text):
        """Hash a document to [0, 1). Spark's xxhash64 starts with seed 42, and each value's hash seeds the next."""
        row_hash = xxhash.xxh64_intdigest(text.encode(), hash_long(doc_id, 42))
        return (hash_long(0, hash_long(row_hash, 42)) >> 11) / (1 << 53)

    def hash_long(value, seed):
        return xxhash.xxh64_intdigest(value.to_bytes(8, "little"), seed)

    docs = read_documents(spark, sample_tables).collect()
    totals = Counter()
    sizes = [len(re.findall(WORD_PATTERN, doc.text)) for doc in docs]
    for doc, size in zip(docs, sizes):
        totals[doc.source] += size
    weights = {source: 1 + i % 3 for i, source in enumerate(sorted(totals))}
    low, high = 0.0, float(totals.total())
    for _ in range(100):
        scale = (low + high) / 2
        targets = {
            source: min(scale * weights[source], 3.0 * totals[source])
            for source in totals
        }
        low, high = (
            (scale, high) if sum(targets.values()) < totals.total() else (low, scale)
        )
    expected = []
    for doc, size in zip(docs, sizes):
        base_copies, fraction = divmod(targets[doc.source] / totals[doc.source], 1)
        copies = int(base_copies) + (
            hash_to_unit_interval(doc.doc_id, doc.text) < fraction
        )
        word_counts = totals[doc.source], targets[doc.source], size * copies
        expected.append((doc.doc_id, size, *word_counts, doc.source, copies))
    assert_rows_equal(source_mix(spark, sample_tables), expected)


def test_edge_case_rows_from_single_source_pass_through_unchanged(spark):
    docs_df = documents(
        spark, [(*row, None) for row in make_edge_case_rows()], "source string"
    )
    assert_rows_equal(
        mix_sources(docs_df, assign_round_robin_weights(docs_df, (1, 2, 3))),
        collect_rows(docs_df),
    )


@pytest.mark.parametrize("rows", [[], [(1, None, "a"), (2, " ", "b")]])
def test_input_without_words_yields_empty_mix(spark, rows):
    docs_df = documents(spark, rows, "source string")
    assert (
        mix_sources(docs_df, assign_round_robin_weights(docs_df, (1, 2, 3))).count()
        == 0
    )
